"""Exact top-k search by inner product with a vector-approximation file.

The approximation of a vector is one byte per component: the cell that the component
falls in. A scan over the cells bounds every score from above and below; only vectors
whose upper bound reaches the k-th lower bound stay candidates. The exact vectors are then
read in the order of their bounds until no unread one can reach the k-th score.

Queries meet the cells in a grid of blocks: each task scans one bounded block of cells for
one bounded block of queries, and the exact vectors never enter the grid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.llm.storage import written

CELLS = 256
SCAN_BLOCK = 65_536  # approximations scanned by a task
QUERY_BLOCK = 1_024  # queries it scans them for


def integer_vectors(vectors: DataFrame, scale: int = 1024, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """``vec_id, dims, v``: the floor of each component times ``scale``.

    Vectors that are null or hold a null or non-finite component are left out, and so are
    rows without an id.
    """
    v = F.col("v")
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                           F.col(vector_column).cast("array<double>").alias("v"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
            .select("vec_id", F.size("v").alias("dims"),
                    F.transform("v", lambda x: F.floor(x * scale)).alias("v")))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """``vectors`` with one row per id: of several, the one with the first vector in order.

    Only ids are shuffled to find those that repeat; while these are few, no other vector moves.
    """
    repeated = written(vectors.groupBy("vec_id").count().where("count > 1").select("vec_id"), "repeated-ids")
    first = (vectors.join(repeated, "vec_id", "left_semi").groupBy("vec_id")
             .agg(F.min(F.struct("dims", "v")).alias("first")).select("vec_id", "first.dims", "first.v"))
    return vectors.join(repeated, "vec_id", "left_anti").unionByName(first)


def approximations(vectors: DataFrame) -> tuple[DataFrame, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """``vec_id, dims, cells``, written to shared storage, and the grid of the cells.

    Cells divide the range of each component over the whole table evenly. The grid gives,
    by number of dimensions, where the first cell of each component begins and how wide
    its cells are; these are two numbers per component.
    """
    ranges = (vectors.select("dims", F.posexplode("v").alias("at", "x")).groupBy("dims", "at")
              .agg(F.min("x").alias("low"), F.max("x").alias("high"))
              .groupBy("dims").agg(F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("r")))
    grids = {r["dims"]: (np.array([x["low"] for x in r["r"]], "f8"),
                         np.array([(x["high"] - x["low"]) / CELLS for x in r["r"]], "f8"))
             for r in ranges.collect()}
    grids[0] = (np.zeros(0), np.zeros(0))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells, lows, widths = [], [], []
            for v, dims in zip(batch["v"], batch["dims"]):
                low, width = grids[dims]
                cell = np.minimum((np.asarray(v, "f8") - low) / np.maximum(width, 1e-300), CELLS - 1)
                cells.append(cell.astype("u1").tobytes())
            yield pd.DataFrame({"vec_id": batch["vec_id"], "dims": batch["dims"], "cells": cells})

    return written(vectors.mapInPandas(cut, "vec_id long, dims int, cells binary"), "cells"), grids


def scan_cells(cells: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
               low: np.ndarray, width: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """Candidates of each query in one block, with the bounds of their scores.

    A score lies within ``reach`` of the product with the middles of the cells. Vectors
    that ``k`` others certainly beat are left out.
    """
    middles = low + (cells + 0.5) * width
    most = np.abs(middles).max(0, initial=0) + width
    for start in range(0, len(queries), 32):  # bounds the matrix of products
        some = queries[start:start + 32]
        products = some @ middles.T
        reaches = np.abs(some) @ width / 2 + np.abs(some) @ most * 1e-9 + 1
        for query_id, product, reach in zip(query_ids[start:start + 32], products, reaches):
            others = np.flatnonzero(ids != query_id)
            product = product[others]
            if len(product) > k:
                near = product >= np.partition(product, -k)[-k] - 2 * reach
                product, others = product[near], others[near]
            yield pd.DataFrame({"query_id": query_id, "vec_id": ids[others],
                                "lower": product - reach, "upper": product + reach})


def _exact(candidates: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, vec_id, score``: the exact inner products of candidates."""
    score = F.aggregate(F.zip_with("q", "v", lambda x, y: x * y), F.lit(0).cast("long"), lambda s, x: s + x)
    return (candidates.select("query_id", "vec_id").join(vectors.select("vec_id", "v"), "vec_id")
            .join(queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")), "query_id")
            .select("query_id", "vec_id", score.alias("score")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables are results of ``integer_vectors``; queries are compared with vectors of
    as many dimensions. Returns ``query_id, rank, vec_id, score``, rank from 1, ties to the
    smaller id, fewer rows where there are fewer vectors. A query's own id is no answer.
    An id that comes in several rows is one vector, see ``one_per_id``. Without queries or
    vectors the result is empty.
    """
    vectors, queries = one_per_id(vectors), one_per_id(queries)
    # Of equal vectors only the k + 1 smallest ids can be answers: the others lose every tie.
    copies = Window.partitionBy("v").orderBy("vec_id")
    vectors = written(vectors.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
                      .drop("n"), "vectors")
    queries = written(queries, "queries")
    cells, grids = approximations(vectors)
    scan_blocks = 1 + cells.count() // SCAN_BLOCK
    query_blocks = 1 + queries.count() // QUERY_BLOCK

    def block(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    grid = ["dims", "scan_block", "query_block"]
    scanned = cells.withColumn("scan_block", block(scan_blocks)).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", block(query_blocks)).withColumn("scan_block", every(scan_blocks))

    def scan(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "lower": [], "upper": []})]
        if len(held) and len(asked):
            dims = int(held["dims"].iloc[0])
            rows = np.frombuffer(b"".join(held["cells"]), "u1").reshape(len(held), dims)
            q = np.array(asked["v"].tolist(), "f8").reshape(len(asked), dims)
            found = list(scan_cells(rows, held["vec_id"].to_numpy(), q, asked["vec_id"].to_numpy(),
                                    *grids[dims], k))
        return pd.concat(found)

    candidates = written(scanned.groupBy(*grid).cogroup(asked.groupBy(*grid)).applyInPandas(
        scan, "query_id long, vec_id long, lower double, upper double"), "candidates")

    def kth(rows, column, name):
        best = Window.partitionBy("query_id").orderBy(F.desc(column))
        return (rows.withColumn("n", F.row_number().over(best)).where(F.col("n") == k)
                .select("query_id", F.col(column).alias(name)))

    # Exact vectors are read for the best bounds first, then for all that may still win.
    order = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    left = (candidates.join(kth(candidates, "lower", "least"), "query_id", "left")
            .where(F.col("least").isNull() | (F.col("upper") >= F.col("least")))
            .withColumn("n", F.row_number().over(order)))
    first = written(_exact(left.where(F.col("n") <= 2 * k), vectors, queries), "first-scores")
    rest = (left.where(F.col("n") > 2 * k).join(kth(first, "score", "certain"), "query_id", "left")
            .where(F.col("certain").isNull() | (F.col("upper") >= F.col("certain"))))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(_exact(rest, vectors, queries))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
