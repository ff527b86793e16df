"""Streaming aggregates and streaming deduplication with checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.landed import record_key_columns
from strandline.schemas import TIMESTAMP_FORMAT, USER_COLUMNS

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")

SPREAD = 16  # tasks that share the copies of one record in streaming deduplication


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) instead of the heap.

    Applies to queries started on a new checkpoint; large key sets such as every
    distinct record then spill to disk rather than filling executor memory.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def utc_hour(ts) -> F.Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Running message count and payload bytes per topic and UTC hour; no lateness limit."""
    return messages.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("bytes"))


def append_updates(output: str):
    """``foreachBatch`` function appending each batch's updated totals, tagged by batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("timestampFormat", TIMESTAMP_FORMAT).parquet(f"{output}/batch_id={batch_id}"))
    return write


def latest_totals(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last emitted totals per key from an update log written by ``append_updates``."""
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[
        F.col("_v").getField(v).alias(v) for v in values])


def nation_hour_counts(rows: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Records per nation and hour of message time; an hour closes after the watermark.

    Records arriving after their hour has closed are dropped, as a watermark does.
    """
    return (rows.withWatermark("timestamp", watermark)
            .groupBy(F.window("timestamp", "1 hour").alias("w"), "nation")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                    "nation", "records"))


def distinct_records(rows: DataFrame) -> DataFrame:
    """Each distinct nine-column record once (NULL = NULL, NaN = NaN), across batches.

    The set of records seen is checkpointed streaming state, so restarts never write
    a record twice. The state keeps a digest per record, not its text.

    Copies go first to one of ``SPREAD`` places by the task that read them, and only the
    first one at each place goes on to be compared with the others, so a record that fills
    a large part of the stream doesn't fill one task.
    """
    records = rows.select(*record_key_columns())
    digest = F.sha2(F.to_json(F.struct(*USER_COLUMNS), {"ignoreNullFields": "false"}), 256)
    tagged = records.withColumn("_digest", digest).withColumn("_place", F.spark_partition_id() % SPREAD)
    return (tagged.dropDuplicates(["_digest", "_place"]).dropDuplicates(["_digest"])
            .drop("_digest", "_place"))
