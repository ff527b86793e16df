"""The queries over whole tables, row by row against plain Python."""

import hashlib
import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from test_line_dedup import brute as plain_lines
from test_personal_data import spans
from test_tokens import crc, whole

from strandline.llm import language_id, queries

# Made-up vocabularies, one per language, and made-up personal data.
WORDS = {"aa": "tiro valen moku sapri denol".split(), "bb": "schrag umft ekkel wohn ützt".split()}
PERSONAL = ["", "a.b@c.example", "call +1 (672) 555-0196", "4111 1111 1111 1111", "10.0.0.255 10.0.0.256"]
LINE = "A line that many of the documents share, word for word"


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """``(folder, documents, pages, vectors)``: small made-up tables, written and as rows."""
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(7)

    def text(i):
        if i % 20 == 19:
            return rng.choice([None, "", "12 34"])
        words = [*rng.choices(WORDS["ab"[i % 2] * 2], k=rng.randrange(30, 400)), PERSONAL[i % 5]]
        if i % 3 == 0:
            words = [w + "$%#" for w in words]
        return " ".join(words) + ("\n" + LINE if i % 4 == 0 else "")
    docs = [(i, text(i), "ab"[i % 2] * 2 if i % 7 else None, f"s{i % 9 // 4}") for i in range(120)]
    docs += [(200 + i, t and t.upper(), lang, "s0") for i, t, lang, _ in docs[:5]]
    html = ["<p>" + "made up " * (10 + i % 4) + "é</p>" if i % 5 else None for i in range(40)]
    pages = [(i, f"http://a.example/{i}", h) for i, h in enumerate(html)]
    vectors = [(i, np.random.default_rng(i).normal(size=8).round(3).tolist()) for i in range(0, 3_000, 10)]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string"),
            ("labels", [(i, int(i % 3 > 0)) for i in range(0, 110)], "doc_id long, quality int"),
            ("pages", pages, "page_id long, url string, html string"),
            ("embeddings", vectors, "vec_id long, embedding array<double>")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, docs, pages, vectors


def test_languages(spark, tables):
    folder, docs, *_ = tables
    training = spark.read.parquet(f"{folder}/documents.parquet").where(
        F.col("doc_id").isin([i for i, *_ in docs if crc32(str(i).encode()) % 4 != 2]))
    known = {lang: zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
             for lang, content in language_id.train_dictionaries(training).items()}
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert len(found) == len(docs) and set(known) == {"aa", "bb"}
    for i, text, *_ in docs:
        r = found[i]
        assert r.held_out == (crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        if not any(c.isalpha() for c in text or ""):
            assert r.lang_pred == "und"
            continue
        words = language_id.level_text(text)
        sizes = {lang: sum(len(zstandard.ZstdCompressor(dict_data=d).compress(words[k:k + 2048]))
                           for k in range(0, len(words), 2048)) for lang, d in known.items()}
        assert r.lang_pred == min(sizes, key=sizes.get)


def test_personal_data(spark, tables):
    folder, docs, *_ = tables
    found = {r.doc_id: r for r in queries.document_personal_data(spark, folder).collect()}
    assert len(found) == len(docs)
    for i, text, *_ in docs:
        want, r = spans(text), found[i]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in want)
        kinds = Counter(kind for _, _, kind, _ in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        assert (r.base_sha256, r.spans) == (sha(listed), listed)  # these texts hold no account number


def test_archived_pages(spark, tables):
    folder, _, pages, _ = tables
    want = []
    for i, _, html in pages:
        payload, first = (html or "").encode(), min(j for j, _, h in pages if h == html)
        again = len(payload) >= 100 and first < i
        want.append((i, len(payload), sha(payload), "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, queries.archived_pages(spark, folder).collect())) == want


def test_packed_and_stored_tokens(spark, tables, tokenizer):
    folder, docs, *_ = tables
    ids = {i: whole(tokenizer, text, 1) for i, text, *_ in docs}
    held = Counter()
    for r in queries.packed_documents(spark, folder).collect():
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])
        assert 0 <= r.offset < r.offset + r.length <= 2048
        held[r.doc_id] += r.length
    assert held == {i: len(x) for i, x in ids.items()}
    start, want = 0, []
    for i in sorted(ids):
        want.append((i, start, len(ids[i]), crc([*ids[i][:-1], 2])))
        start += len(ids[i])
    assert sorted(map(tuple, queries.tokenized_documents(spark, folder).collect())) == want


def test_copies_and_lines(spark, tables):
    folder, docs, *_ = tables
    groups = {}
    for i, text, *_ in docs:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        groups.setdefault(lower, []).append(i)
    want = sorted((i, max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, queries.document_copies(spark, folder).collect())) == want
    lines = [(i, n, dropped, sha(text)) for i, text, n, dropped in plain_lines([d[:2] for d in docs])]
    assert sum(r[2] for r in lines) > 20
    assert sorted(map(tuple, queries.documents_without_common_lines(spark, folder).collect())) == lines


def test_nearest_vectors(spark, tables):
    folder, *_, vectors = tables
    whole_numbers = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    want = []
    for q in range(0, 3_000, 100):
        scores = sorted((-sum(x * y for x, y in zip(whole_numbers[q], v)), i) for i, v in whole_numbers.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, folder).collect())) == want


def test_copies_drawn_per_document(spark, tables):
    folder, docs, *_ = tables
    size, want = Counter(), Counter()
    for _, text, _, source in docs:
        size[source] += max(1, len(text or ""))
    lifted = {s: math.sqrt(n) for s, n in size.items()}
    seed = xxhash.xxh64_intdigest((0).to_bytes(4, "little"), 42)
    for i, _, _, source in docs:
        mean = sum(size.values()) * lifted[source] / sum(lifted.values()) / size[source]
        draw = (xxhash.xxh64_intdigest(i.to_bytes(8, "little"), seed) % 2**53) / 2**53
        copies, chance = 0, math.exp(-mean)
        while draw >= chance:
            draw -= chance
            copies += 1
            chance *= mean / copies
        want[i] = copies
    assert Counter(r.doc_id for r in queries.mixed_documents(spark, folder).collect()) == +want


def test_quality_learns_nothing_from_held_out_labels(spark, tables, tmp_path):
    folder, docs, *_ = tables
    found = queries.document_quality(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: crc32(str(i).encode()) % 3 == 1 for i, *_ in docs}
    assert all(r.predicted == (r.score >= 0.5) for r in found)
    judged = [r for r in found if r.held_out and r.doc_id < 110 and r.doc_id % 20 != 19]
    assert len(judged) > 20 and all(r.predicted == (r.doc_id % 3 > 0) for r in judged)
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    turned = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, 1 - F.col("quality")).otherwise(F.col("quality"))
    spark.read.parquet(f"{folder}/labels.parquet").withColumn("quality", turned).write.parquet(f"{tmp_path}/labels.parquet")
    again = {r.doc_id: r.score for r in queries.document_quality(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({r.doc_id: r.score for r in found})
