"""How the words of each source differ from those of other sources in its language.

Each language has a matrix of its sources against its terms, which is mostly empty: few
sources use a rare term. It is cut into blocks of terms, and every block becomes a quadtree
(K-squared tree) that knows which quadrants hold any count. All pairs of sources go through the
tree together. Where both are empty, every term adds the same amount, so only the number of
such terms is noted; single terms are compared only where one of the two has a count.

Rates are whole billionths, and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.llm.storage import written

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_CELLS = 1 << 18  # sources x terms of a block
TASK_TERMS = 500_000  # counts that a task holds before it hands them on
WALK = 1 << 20  # quadrant pairs that are looked at together
# Letters A-Z in lower case; all other ASCII characters that are not letters part terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, lower-cased, and of non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``, with one row more per source whose ``term`` is null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, documents) in counts.items():
                terms = [None, *n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
                     pa.array([0, *map(documents.__getitem__, n)], pa.int64())],
                    ["lang", "source", "term", "n", "documents"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                n, documents = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                terms = terms_of(text.as_py())
                n.update(terms)
                documents.update(set(terms))
            if sum(len(n) for n, _ in counts.values()) > TASK_TERMS:
                yield from rows()
        yield from rows()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return (texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def rate(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, at least 1; null when there are no terms."""
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", scaled, F.nullif(total + 2 * terms, F.lit(0)).cast("decimal(20,0)"))


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds to the divergence of two sources with the rates ``p`` and ``q``."""
    return (p - q) ** 2 // (p + q)


def quadrants(filled: np.ndarray) -> list[np.ndarray]:
    """Which quadrants of a matrix hold anything: single cells first, then of side 2, 4, and so on."""
    levels = [filled]
    while max(levels[-1].shape) > 1:
        below = np.pad(levels[-1], [(0, n % 2) for n in levels[-1].shape])
        levels.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])
    return levels


def compare_rows(rates: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows a < b of a matrix, the columns where both are empty and the summed difference in others."""
    n_rows, n_columns = filled.shape
    empty, total = np.zeros((n_rows, n_rows), "i8"), np.zeros((n_rows, n_rows), "i8")
    if not n_columns:
        return empty, total
    levels = quadrants(filled)
    both_empty = [np.zeros((len(q), len(q)), "i8") for q in levels]
    # Pairs of quadrants in the same columns, of which one at least holds something.
    walk = [(len(levels) - 1, np.zeros((3, 1), "i8"))]
    halves = np.indices((2, 2, 2)).reshape(3, 8, 1)
    while walk:
        level, at = walk.pop()
        if at.shape[1] > WALK:
            walk += [(level, at[:, :WALK]), (level, at[:, WALK:])]
            continue
        if not level:
            a, b, column = at[:, at[0] < at[1]]
            np.add.at(total, (a, b), difference(rates[a, column], rates[b, column]))
            continue
        level -= 1
        a, b, column = (2 * at[:, None] + halves).reshape(3, -1)
        held = levels[level]
        inside = (a <= b) & (b < held.shape[0]) & (column < held.shape[1])
        a, b, column = a[inside], b[inside], column[inside]
        any_held = held[a, column] | held[b, column]
        width = np.minimum((column + 1) << level, n_columns) - (column << level)
        np.add.at(both_empty[level], (a[~any_held], b[~any_held]), width[~any_held])
        walk.append((level, np.stack([a, b, column])[:, any_held]))
    for level, noted in enumerate(both_empty):
        row = np.arange(n_rows) >> level
        empty += noted[row[:, None], row]
    return empty, total


def compare_block(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """The pairs of sources over one block of terms."""
    sources = sources.sort_values("source", ignore_index=True)
    row = pd.Index(sources["source"]).get_indexer(counts["source"])
    column, terms = pd.factorize(counts["term"])
    idle = sources["idle"].to_numpy("i8")
    rates = np.repeat(idle[:, None], len(terms), axis=1)
    filled = np.zeros(rates.shape, bool)
    rates[row, column], filled[row, column] = counts["rate"], True
    empty, total = compare_rows(rates, filled)
    a, b = np.triu_indices(len(sources), 1)
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": sources["lang"].iloc[0] if len(sources) else "", "source": names[a], "item": names[b],
                         "value": total[a, b] + empty[a, b] * difference(idle[a], idle[b])})


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for the sources of ``docs`` (``lang, source, text``).

    Terms found in ``LEAST_DOCUMENTS`` documents of a language count. Part ``pair`` compares a
    source with every other of its language, the most different first. Part ``term`` lists up
    to ``TOP_TERMS`` terms that a source uses more than its language does. Equal values are
    ranked by ``item``. Null texts, languages and sources are empty ones. Other columns are
    ignored; an empty table gives no rows.
    """
    counts = written(term_counts(docs), "term-counts")
    of_term = Window.partitionBy("lang", "term")
    kept = written(counts.where("term IS NOT NULL")
                   .withColumn("documents", F.sum("documents").over(of_term)).withColumn("lang_n", F.sum("n").over(of_term))
                   .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept-terms")
    vocabulary = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
                  .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total")))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
               .join(vocabulary, "lang", "left").fillna(0))
    n_sources = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    sources = written(sources.join(n_sources, "lang").select(
        "lang", "source", "total", "terms", "lang_total",
        F.coalesce(rate(F.lit(0), F.col("total"), F.col("terms")), F.lit(1)).alias("idle"),
        (F.col("terms") * F.col("sources") / BLOCK_CELLS + 1).cast("int").alias("blocks")), "sources")

    rates = written(kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"),
        rate(F.col("n"), F.col("total"), F.col("terms")).alias("rate"),
        rate(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_rate")), "rates")
    in_blocks = sources.select("lang", "source", "idle", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = (rates.drop("lang_rate").groupBy("lang", "block").cogroup(in_blocks.groupBy("lang", "block"))
             .applyInPandas(compare_block, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = written(pairs, "pairs")
    turned = pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    p, q = F.col("rate"), F.col("lang_rate")
    above = rates.where(p > q).select("lang", "source", F.col("term").alias("item"),
                                      F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.unionByName(turned).select("*", F.lit("pair").alias("part"), rank).select(columns)
            .unionByName(above.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= TOP_TERMS)
                         .select(columns)))
