"""Every operator on rows without an id beside large ids, repeated rows, and clashing column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strandline.llm import (
    exact_dedup, language_id, line_dedup, mixing, order_minhash, packing, personal_data, quality,
    token_files, vector_search, warc,
)

BIG = 2**60  # floats can't tell its neighbours apart
IDS = [BIG + 1, None, BIG + 3, BIG + 3, None, 5]
HELPERS = ["part", "place", "n", "ids", "at", "base", "x", "found", "digest", "keep_id", "group_size", "seen", "lost",
           "draw", "rep", "size", "keys", "body", "key", "class_id", "kept", "score", "copy", "_mix", "_copy"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts, one per id, in one partition; row 3 repeats row 2."""
    texts = [f"document of {'the' if i is None else i} number with words and more words" for i in IDS]
    return (spark.createDataFrame(list(zip(IDS, texts, ["en"] * 6, ["a"] * 6)),
                                  "doc_id long, text string, lang string, source string").coalesce(1)
            .select("*", *(F.lit("clash").alias(c) for c in HELPERS)))


OPERATORS = {
    "language": lambda d, t: language_id.identify_languages(d, language_id.train_dictionaries(d)),
    "near duplicates": lambda d, t: order_minhash.near_duplicates(d),
    "personal data": lambda d, t: personal_data.find_personal_data(d),
    "packing": lambda d, t: packing.pack_documents(d, t),
    "exact copies": lambda d, t: exact_dedup.deduplicate(d),
    "quality": lambda d, t: quality.score_quality(quality.document_statistics(d), quality.fit_moments({})),
    "lines": lambda d, t: line_dedup.drop_repeated_lines(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_ids_come_back_as_they_were(docs, tokenizer, name):
    found = OPERATORS[name](docs, tokenizer)
    assert Counter(r.doc_id for r in found.select("doc_id").collect()) == Counter(IDS)


def test_token_files_put_rows_without_an_id_first(docs, tokenizer):
    read = token_files.read_documents(token_files.write_token_files(docs, tokenizer)).orderBy("start").collect()
    assert [r.doc_id for r in read] == [-2**63, -2**63, 5, BIG + 1, BIG + 3, BIG + 3]


def test_mixing_draws_equal_ids_alike(docs):
    drawn = Counter(r.doc_id for r in mixing.mix_sources(docs, epochs=20.0).collect())
    assert set(drawn) == set(IDS) and drawn[None] % 2 == drawn[BIG + 3] % 2 == 0


def test_exact_copies_without_an_id(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "A"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(rows).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 3, 2, False), (3, 3, 2, True), (None, None, 2, True), (None, None, 2, True)], key=str)


def test_pages_without_an_id_are_responses(spark):
    html = "<p>" + "made up " * 20 + "</p>"
    rows = [(None, html), (BIG + 3, html), (BIG + 1, html), (None, "short"), (BIG + 1, html)]
    pages = spark.createDataFrame([(i, None, h, "clash") for i, h in rows],
                                  "page_id long, url string, html string, refers_to string").coalesce(1)
    read = warc.read_pages(warc.normalise_archives(warc.write_archives(pages))).collect()
    found = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in read]
    n = len(html)
    assert sorted(found, key=str) == sorted(
        [(None, n, "response", None), (None, 5, "response", None), (BIG + 3, n, "revisit", BIG + 1),
         (BIG + 1, n, "response", None), (BIG + 1, n, "response", None)], key=str)


def test_each_vector_is_found_once(spark):
    rows = [(BIG + i, [float(i), 1.0]) for i in range(20)]
    rows += rows + [(None, [99.0, 99.0]), (BIG + 4, [50.0, 50.0])]  # the second vector of an id isn't used
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1)
    found = vector_search.top_k(vectors, vectors.where(F.col("vec_id") == BIG + 2), k=3).collect()
    assert sorted(map(tuple, found)) == [(BIG + 2, r, BIG + 20 - r, 2 * (20 - r) + 1) for r in (1, 2, 3)]
