"""Mixing sources to target weights by Poisson replication.

A source that should fill the share w of the corpus but holds the share s is repeated
w / s times on average. Each document draws its own number of copies from the Poisson
distribution with that mean, by inverting the distribution at a hash of its id, so a rerun
draws the same. The copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.storage import written


def poisson_table(mean: float) -> tuple[int, list[float]]:
    """``(least, cumulative)``: the chance of at most ``least + k`` copies for each k.

    It spans twelve standard deviations on either side of the mean; what lies outside has
    no weight in double precision.
    """
    if mean <= 0:
        return 0, [1.0]
    spread = 12 * mean ** 0.5 + 20
    least = max(0, int(mean - spread))
    k = np.arange(least, int(mean + spread) + 1)
    logs = k * np.log(mean) - mean - np.array([lgamma(x + 1.0) for x in k])
    return least, np.cumsum(np.exp(logs)).tolist()


def repetition_rates(docs: DataFrame, source: F.Column, size: F.Column,
                     weights: dict[str, float] | None = None, power: float = 0.5,
                     epochs: float = 1.0) -> DataFrame:
    """``source, rate, least, cumulative`` per source, written to shared storage.

    Targets are ``weights`` (sources that it leaves out get none), or each source's share
    of the corpus raised to ``power``; below 1 this lifts small sources. They are scaled
    to one over the sources present. ``epochs`` is the mixed size over the corpus size.
    """
    sizes = docs.groupBy(source.alias("source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(power))
    else:
        target = F.lit(0.0)
        for name, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight)).otherwise(target)
    sizes = written(sizes.withColumn("target", target), "source-sizes")
    total, targets = sizes.agg(F.sum("size"), F.sum("target")).first()  # two numbers
    rate = F.lit(epochs * (total or 0.0) / (targets or 1.0)) * F.col("target") / F.greatest("size", F.lit(1.0))

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [poisson_table(r) for r in batch["rate"]]
            yield batch.assign(least=[f[0] for f in found], cumulative=[f[1] for f in found])

    return written(sizes.select("source", rate.alias("rate")).mapInPandas(
        tables, "source string, rate double, least long, cumulative array<double>"), "source-rates")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5,
                epochs: float = 1.0, seed: int = 0, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text",
                copy_column: str | None = "copy") -> DataFrame:
    """``docs`` with each row as often as it was drawn, in random order.

    ``copy_column`` numbers the copies of a row from 1; it replaces a column of that name,
    and None leaves it out. Sizes are counted in characters, so targets are shares of the
    text. A null source is a source of its own. Empty and null texts count as one
    character. Rows with equal ids draw alike. An empty table gives no rows.

    The table of sources joins by broadcast only while Spark finds its files small;
    beyond that by shuffle, where a source with many rows is split.
    """
    size = F.greatest(F.coalesce(F.length(text_column), F.lit(0)), F.lit(1))
    rates = repetition_rates(docs, F.col(source_column).cast("string"), size, weights, power, epochs)
    rates = rates.select(F.struct("source", "rate", "least", "cumulative").alias("_mix"))
    # The input row travels in one column, so none of its columns can clash with those made here.
    rows = docs.select(F.struct(*docs.columns).alias("_row"))
    row_id, source = F.col("_row")[id_column], F.col("_row")[source_column].cast("string")
    draw = F.xxhash64(F.lit(seed), row_id).bitwiseAND(F.lit(2**53 - 1)) / F.lit(float(2**53))
    copies = F.col("_mix.least") + F.size(F.filter("_mix.cumulative", lambda p: p <= F.col("_draw")))
    drawn = (rows.join(rates, source.eqNullSafe(F.col("_mix.source")))
             .withColumn("_draw", draw).withColumn("_copies", copies).where(F.col("_copies") > 0)
             .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
             .withColumn("_order", F.xxhash64(F.lit(seed), F.lit("order"), row_id, F.col("_copy"))))
    columns = [F.col("_row")[c].alias(c) for c in docs.columns if c != copy_column]
    if copy_column:
        columns.append(F.col("_copy").alias(copy_column))
    return drawn.repartition("_order").sortWithinPartitions("_order").select(*columns)
