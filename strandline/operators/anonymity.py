"""Releasing people in groups of at least k, so that no combination of values singles one out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What is released of a person, and the columns that each coarser level still shows.
RELEASED = ("nation", "gender", "city", "latitude", "longitude")
LEVELS = (RELEASED, ("nation", "gender", "city"), ("nation", "gender"), ("nation",))


def whole_degrees(degrees: Column, most: int) -> Column:
    """Degrees rounded down; NULL unless they are a number from ``-most`` to ``most``."""
    return F.when(degrees.between(-most, most), F.floor(degrees).cast("int"))


def group_people(people: DataFrame, k: int) -> DataFrame:
    """Groups of people who share all released values: ``RELEASED``, ``people``, ``released``.

    People are grouped by the columns of each level in turn. A group of ``k`` or more is
    released; the others lose the columns that the next level lacks and are grouped again.
    Those that stay too few have ``released`` false and must be withheld.

    Each level groups the few rows of the one before it, not the people.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    groups = people.select("nation", "gender", "city", whole_degrees(F.col("latitude"), 90).alias("latitude"),
                           whole_degrees(F.col("longitude"), 180).alias("longitude"),
                           F.lit(1).alias("people"), F.lit(False).alias("released"))
    for level in LEVELS:
        shown = [F.col(c) if c in level else F.when(F.col("released"), F.col(c)).alias(c) for c in RELEASED]
        groups = (groups.select(*shown, "people", "released").groupBy(*RELEASED, "released")
                  .agg(F.sum("people").alias("people"))
                  .withColumn("released", F.col("released") | (F.col("people") >= k)))
    return groups.groupBy(*RELEASED, "released").agg(F.sum("people").alias("people"))
