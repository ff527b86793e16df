"""WARC archives, exact vector search and source mixing."""

import gzip
import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.llm import mixing, vector_search, warc
from strandline.llm.storage import open_input


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: repeats, short and null ones, and text that looks like a record."""
    long = "<p>" + "é" * 60 + "</p>"
    tricky = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc" * 4
    html = [long, None, "", "short", "short", long, tricky, long, tricky, "z" * 3_000_000]
    rows = [(2**60 + i, f"http://a.example/{i}\r\nX: y" if i % 3 else None, h, "x") for i, h in enumerate(html)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)


def test_pages_survive_the_archive(pages):
    made = warc.write_archives(pages)
    for row in made.collect():  # one gzip stream each
        with open_input(row.archive) as f:
            assert gzip.decompress(f.read()).startswith(b"WARC/1.1\r\n")
    got = {r.page_id: r for r in warc.read_pages(warc.normalise_archives(made)).collect()}
    rows = pages.collect()
    assert len(got) == len(rows)
    for r in rows:
        payload = (r.html or "").encode()
        first = min(x.page_id for x in rows if (x.html or "") == (r.html or ""))
        again = len(payload) >= 100 and first != r.page_id
        g = got[r.page_id]
        assert (g.payload_bytes, g.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (g.record_type, g.refers_to) == (("revisit", first) if again else ("response", None))
        assert g.payload is None if again else bytes(g.payload) == payload


def test_cut_archives_and_empty_tables(pages):
    assert warc.read_pages(warc.normalise_archives(warc.write_archives(pages.limit(0)))).count() == 0
    raw = warc.record(1, None, b"abc", "", None, "")
    assert list(warc.split_records(iter([raw[:50], raw[50:] + raw]))) == [raw, raw]
    with pytest.raises(ValueError, match="ends within"):
        list(warc.split_records(iter([raw[:-10]])))


@pytest.mark.parametrize("blocks", [(10**6, 10**6), (300, 20)])
def test_search_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_search, "SCAN_BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[1])
    rng = np.random.default_rng(4)
    v = rng.normal(size=(1_500, 16))
    v[200:700] = v[100]  # a third are equal, so scores tie
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(1_500, None), (1_600, [float("nan")] * 16), (1_700, [None] + [1.0] * 15), (1_800, [1.0, 2.0]), (1_900, [])]
    df = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.top_k(df, df.where("vec_id % 50 = 0")).collect()
    w = np.floor(v * 1_024).astype("i8")
    want = []
    for q in range(0, 1_500, 50):
        order = sorted((-int(s), i) for i, s in enumerate(w @ w[q]) if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == want


def test_search_without_rows(spark):
    none = vector_search.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vector_search.top_k(none, none).count() == 0


def test_poisson_tables_invert_the_distribution():
    for mean in (0.0, 0.3, 2.0, 5_000.0):
        least, cumulative = mixing.poisson_table(mean)
        p = np.diff(cumulative, prepend=0)
        k = least + np.arange(len(p))
        assert cumulative[-1] == pytest.approx(1) and p @ k == pytest.approx(mean)
        assert p @ (k - mean) ** 2 == pytest.approx(mean)


def test_sources_reach_their_targets(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").when(F.col("id") % 20 == 0, "small").alias("source"),
        F.lit("ten signs.").alias("text"), F.lit("old").alias("copy"))
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 2.0, None: 1.0})
    counts = Counter(r.source for r in mixed.select("source").collect())
    assert counts["big"] == pytest.approx(7_500, rel=0.05) and counts["small"] == pytest.approx(15_000, rel=0.05)
    assert counts[None] == pytest.approx(7_500, rel=0.05)
    copies = {(r.doc_id, r.copy) for r in mixed.collect()}
    assert len(copies) == sum(counts.values()) and min(c for _, c in copies) == 1
    again = mixing.mix_sources(docs.repartition(7), {"big": 1.0, "small": 2.0, None: 1.0})
    assert {(r.doc_id, r.copy) for r in again.collect()} == copies
    places = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert abs(np.corrcoef(places, range(len(places)))[0, 1]) < 0.05


def test_mixing_odd_rows(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs, epochs=50.0).select("doc_id").distinct().count() > 5
    assert mixing.mix_sources(odd_docs, copy_column=None).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_mixed_rows_keep_columns_named_like_helpers(spark):
    names = ["_row", "_mix", "_draw", "_copies", "_copy", "_order", "rate", "least"]
    docs = spark.range(200).selectExpr("id as doc_id", "concat('s', id % 3) as source", "'text' as text",
                                       *(f"id * 2 as `{n}`" for n in names))
    plain = mixing.mix_sources(docs.select("doc_id", "source", "text")).collect()
    mixed = mixing.mix_sources(docs).collect()
    assert [(r.doc_id, r.copy) for r in mixed] == [(r.doc_id, r.copy) for r in plain] and len(mixed) > 100
    assert all(r[n] == 2 * r.doc_id for r in mixed for n in names)
