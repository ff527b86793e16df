"""Language and quality models on made-up texts, judged on texts they have not seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.llm import language_id, quality

# Made-up vocabularies; each stands for a language.
WORDS = {"aa": "tiro valen moku sapri denol".split(), "bb": "schrag umft ekkel wohn ützt".split()}


def text(rng, lang, n):
    return " ".join("".join(rng.sample(WORDS[lang], 2)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(0)
    rows = [(i, text(rng, lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(500, None, "aa"), (501, "x", None), (502, "", "bb")]
    return language_id.train_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_of_new_texts(spark, dictionaries):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.choice([8, 60, 3_000])), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, want string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, dictionaries).collect()}
    assert set(dictionaries) == {"aa", "bb"}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows)


def test_languages_of_odd_rows(odd_docs, no_docs, dictionaries):
    found = {r.doc_id: r for r in language_id.identify_languages(odd_docs, dictionaries).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 12, 13, 14}
    assert all(r.score == 0 and not r.confident for r in found.values() if r.lang_pred == "und")
    assert language_id.identify_languages(no_docs, dictionaries).count() == 0
    assert language_id.train_dictionaries(no_docs) == {}
    assert language_id.classify("some words", ()) == ("und", 0.0, 0.0)


def test_narrow_margins_are_rejected(spark, dictionaries):
    docs = spark.createDataFrame([(1, "qqq zzz")], "doc_id long, text string")
    row = language_id.identify_languages(docs, dictionaries, least_margin=0.9).first()
    assert row.lang_pred in dictionaries and not row.confident


def test_quality_of_new_texts(spark):
    rng = random.Random(2)

    def row(i):
        good = i % 3 > 0
        words = text(rng, "aa", rng.randrange(20, 200)).split()
        return i, " ".join(words if good else [w + "$%#" for w in words]), int(good)
    docs = spark.createDataFrame([row(i) for i in range(300)], "doc_id long, text string, label int")
    known = quality.document_statistics(docs).join(docs.select("doc_id", "label"), "doc_id")
    model = quality.train_quality(known.where("doc_id < 200"))
    scored = quality.score_quality(known.select("doc_id", "x"), model).join(docs, "doc_id")
    assert scored.where("doc_id >= 200 and predicted != label").count() == 0
    assert scored.where(F.col("predicted") != (F.col("score") >= 0.5).cast("int")).count() == 0


def test_quality_of_odd_rows(odd_docs, no_docs):
    x = quality.document_statistics(odd_docs)
    for labels in ((), (1,), (0, 1, 7)):
        known = x.withColumn("label", F.element_at(F.array(*map(F.lit, labels or (None,))), (F.col("doc_id") % max(1, len(labels)) + 1).cast("int")))
        rows = quality.score_quality(x, quality.train_quality(known)).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.score_quality(quality.document_statistics(no_docs), quality.fit_moments({})).count() == 0


def test_scores_are_gaussian_log_density_differences():
    rng = np.random.default_rng(0)
    d = len(quality.STATISTICS)
    x = {c: rng.normal(c, 1 + c, (500, d)) for c in (0, 1)}
    model = quality.fit_moments({c: (500.0, v.sum(0), v.T @ v) for c, v in x.items()})
    point, logs = rng.normal(0.5, 1, (1, d)), []
    for c in (0, 1):
        cov = np.cov(x[c].T, bias=True) + quality.FLOOR * np.eye(d)
        cov = (1 - quality.SHRINKAGE) * cov + quality.SHRINKAGE * np.diag(np.diag(cov))
        away = point[0] - x[c].mean(0)
        logs.append(-0.5 * (away @ np.linalg.inv(cov) @ away + np.linalg.slogdet(cov)[1]))
    assert model.score(point)[0] == pytest.approx(1 / (1 + np.exp(logs[0] - logs[1])), rel=1e-6)
