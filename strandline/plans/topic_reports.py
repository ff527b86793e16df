"""Reports on the message log itself: partitions, offsets and producer clocks.

Offsets are only ordered within a topic partition, and one partition may hold a
third of the log, so nothing here sorts a whole partition in one task. Offsets are
cut into blocks of ``BLOCK`` consecutive values; since an offset occurs once per
partition, a block holds at most ``BLOCK`` rows. Work inside a block is an ordinary
window; work across blocks runs over one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.plans.messages import all_messages

BLOCK = 1 << 16
PART = ["topic", "partition"]


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, share of its topic, offset and time ranges."""
    p = all_messages(spark, tables_dir).groupBy(*PART).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"))
    # One row per partition, so the window over a topic is small.
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    return p.select(*PART, "messages", share.alias("share"), "min_offset", "max_offset",
                    "min_timestamp", "max_timestamp")


PARTITION_SKEW_REPORT_SQL = """
SELECT topic, "partition", count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM topic_messages GROUP BY topic, "partition"
"""


def _blocked(df: DataFrame, block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("offset") / F.lit(block)).cast("long"))


def offset_holes(spark: SparkSession, tables_dir: str, block: int = BLOCK) -> DataFrame:
    """Holes between neighbouring offsets of each topic partition."""
    m = _blocked(all_messages(spark, tables_dir).select(*PART, "offset"), block)
    in_block = Window.partitionBy(*PART, "_block").orderBy("offset")
    inner = (m.withColumn("_next", F.lead("offset").over(in_block))
             .where(F.col("_next") > F.col("offset") + 1)
             .select(*PART, F.col("offset").alias("a"), F.col("_next").alias("b")))
    blocks = m.groupBy(*PART, "_block").agg(F.min("offset").alias("lo"),
                                            F.max("offset").alias("hi"))
    across = Window.partitionBy(*PART).orderBy("_block")
    between = (blocks.withColumn("a", F.lag("hi").over(across))
               .where(F.col("lo") > F.col("a") + 1)
               .select(*PART, "a", F.col("lo").alias("b")))
    gaps = inner.unionByName(between)
    return gaps.select(*PART, (F.col("a") + 1).alias("gap_start"), (F.col("b") - 1).alias("gap_end"),
                       (F.col("b") - F.col("a") - 1).alias("missing"))


OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM topic_messages)
WHERE nxt > "offset" + 1
"""


def late_arrivals(spark: SparkSession, tables_dir: str, block: int = BLOCK) -> DataFrame:
    """Messages created before some message at a lower offset of the same partition.

    The greatest earlier timestamp is the larger of two maxima: over the earlier
    blocks (a running maximum over block summaries) and over earlier rows of the
    same block (a window bounded by the block size).
    """
    m = _blocked(all_messages(spark, tables_dir).select(*PART, "offset", "timestamp"), block)
    blocks = m.groupBy(*PART, "_block").agg(F.max("timestamp").alias("_bmax"))
    across = (Window.partitionBy(*PART).orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = blocks.select(*PART, "_block", F.max("_bmax").over(across).alias("_carry"))
    in_block = (Window.partitionBy(*PART, "_block").orderBy("offset")
                .rowsBetween(Window.unboundedPreceding, -1))
    rows = m.join(carry, [*PART, "_block"]).withColumn(
        "_before", F.greatest(F.col("_carry"), F.max("timestamp").over(in_block)))
    lag = F.unix_micros("_before") - F.unix_micros("timestamp")
    return (rows.where(F.col("timestamp") < F.col("_before"))
            .select(*PART, "offset", "timestamp", lag.alias("lag_us")))


LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", timestamp, epoch_us(prev_max) - epoch_us(timestamp) AS lag_us
FROM (SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM topic_messages)
WHERE timestamp < prev_max
"""
