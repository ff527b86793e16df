"""Landed user records: messages parsed with the nine-field schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.json import (
    CORRUPT_COLUMN, decode_value, parse_user_value, parse_user_value_with_corrupt, user_fields,
)
from strandline.schemas import USER_COLUMNS

LINEAGE = ("topic", "partition", "offset", "timestamp")


def decode_messages(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, json_str``: the value as text, never failing."""
    return messages.select("topic", "partition", "offset",
                           decode_value(F.col("value")).alias("json_str"))


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = LINEAGE) -> DataFrame:
    """One row per message: the ``keep`` source columns and the nine parsed fields."""
    parsed = parse_user_value(F.col("value")).alias("_u")
    return messages.select(*keep, parsed).select(*keep, *user_fields(F.col("_u")))


def parse_messages_with_corrupt(messages: DataFrame,
                                keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parsed messages plus ``corrupt_record``, the text of records not parsed cleanly."""
    parsed = parse_user_value_with_corrupt(F.col("value")).alias("_u")
    return messages.select(*keep, parsed).select(
        *keep, *user_fields(F.col("_u")),
        F.col("_u").getField(CORRUPT_COLUMN).alias("corrupt_record"))


def canonical_double(c: Column) -> Column:
    """A double with every NaN and both zeros made identical, for equality keys."""
    return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)


def record_key_columns() -> list[Column]:
    """The nine columns as an equality key: NULL matches NULL, NaN matches NaN."""
    return [canonical_double(F.col(c)).alias(c) if c in ("latitude", "longitude")
            else F.col(c) for c in USER_COLUMNS]
