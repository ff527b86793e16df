"""Landing jobs: the recorded topic streamed into NDJSON folders.

The recorded ``topic_messages`` table stands in for the broker: it is read with the
file stream source, which gives the same columns as Spark's Kafka source
(``strandline.sources.topic.kafka_stream`` for a live topic). Outputs and
checkpoints go to new folders under the session's shared work folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strandline.operators.landed import LINEAGE, parse_messages
from strandline.plans.messages import topic_messages, topic_path
from strandline.schemas import DEFAULT_TOPIC, MESSAGE_SCHEMA, USER_COLUMNS, USER_SCHEMA
from strandline.session import new_run_folder
from strandline.sinks.ndjson import append_ndjson
from strandline.sources.landed import read_landed_users, read_ndjson
from strandline.sources.topic import file_topic_stream
from strandline.streaming import landing as S
from strandline.streaming.metrics import reports_frame

LINEAGE_SCHEMA = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in LINEAGE]
                              + USER_SCHEMA.fields)


# Size of topic files that one micro-batch lands. A backlog of any size drains in batches
# like this, and a crash repeats the last one only.
BATCH_BYTES = 64 << 30
FILES_PER_DAY = 16  # files that one micro-batch writes for a day at most


def run_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    """New output and checkpoint folders for one run of ``job``."""
    root = new_run_folder(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def land_topic_folder(spark: SparkSession, sources, output: str, checkpoint: str,
                      topic: str = DEFAULT_TOPIC, lineage: bool = False,
                      partition_by: tuple[str, ...] = (), extra=None,
                      max_bytes_per_trigger: int = BATCH_BYTES) -> list[tuple]:
    """Land one topic of recorded messages from ``sources`` into ``output``.

    Every message gives one row; malformed ones land as ``{}``. Drains the backlog
    present at start in batches of ``max_bytes_per_trigger``, then stops; a rerun with the
    same checkpoint lands only new messages, a rerun after a crash what no batch has
    committed. ``extra`` maps column names to expressions added to every row.
    """
    stream = file_topic_stream(spark, sources, topic, max_bytes_per_trigger=max_bytes_per_trigger)
    rows = S.user_rows(stream, lineage=lineage)
    for name, col in (extra or {}).items():
        rows = rows.withColumn(name, col)
    return S.land_files(rows, output, checkpoint, partition_by)


def landed_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Land the topic with a fresh checkpoint and read the output folder back."""
    out, ckpt = run_folders(spark, "land")
    land_topic_folder(spark, topic_path(tables_dir), out, ckpt, topic)
    return read_landed_users(spark, out)


def landing_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of a fresh landing run: rows written, path and UTC time."""
    out, ckpt = run_folders(spark, "land")
    reports = land_topic_folder(spark, topic_path(tables_dir), out, ckpt)
    return reports_frame(spark, reports)


def landed_users_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A landed folder read with the fixed schema, committed files only."""
    return landed_topic(spark, tables_dir)


def landed_with_lineage(spark: SparkSession, tables_dir: str,
                        topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Landed rows carrying topic, partition, offset and timestamp of their message."""
    out, ckpt = run_folders(spark, "land-lineage")
    land_topic_folder(spark, topic_path(tables_dir), out, ckpt, topic, lineage=True)
    return read_ndjson(spark, out, LINEAGE_SCHEMA)


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def land_topic_by_day(spark: SparkSession, sources, output: str, checkpoint: str,
                      files_per_day: int = FILES_PER_DAY,
                      max_bytes_per_trigger: int = BATCH_BYTES) -> list[tuple]:
    """Land a topic into one folder per UTC date of the message timestamp.

    Rows are shuffled by date and one of ``files_per_day`` numbers before they are written, so
    a batch gives each day that many files at most, whatever the number of its tasks, and
    no day's rows pass through a single task.
    """
    stream = file_topic_stream(spark, sources, max_bytes_per_trigger=max_bytes_per_trigger)
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(files_per_day))
    rows = (parse_messages(stream.withColumn("_day", utc_date(F.col("timestamp"))).withColumn("_part", part)
                           .repartition("_day", "_part"), keep=("_day",))
            .withColumnRenamed("_day", "ingest_date"))
    return S.land_files(rows, output, checkpoint, partition_by=("ingest_date",))


def landed_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing split into one folder per UTC date of the message timestamp."""
    out, ckpt = run_folders(spark, "land-by-day")
    land_topic_by_day(spark, topic_path(tables_dir), out, ckpt)
    schema = T.StructType([T.StructField("ingest_date", T.DateType())] + USER_SCHEMA.fields)
    return read_ndjson(spark, out, schema)


def streamed_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The raw messages of one topic, streamed from the earliest offset into Parquet."""
    root = new_run_folder(spark, "read-topic")
    q = (file_topic_stream(spark, topic_path(tables_dir), topic).writeStream
         .format("parquet").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start(f"{root}/out"))
    q.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/out")


def landed_vs_topic(topic: DataFrame, landed: DataFrame) -> DataFrame:
    """Per partition: messages, landed rows, offsets never landed and extra copies."""
    t = topic.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("m"))
    lnd = landed.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    j = t.join(lnd, ["partition", "offset"], "full")
    return j.groupBy("partition").agg(
        F.sum(F.coalesce("m", F.lit(0))).cast("long").alias("messages"),
        F.sum(F.coalesce("n", F.lit(0))).cast("long").alias("landed"),
        F.count(F.when(F.col("m").isNotNull() & F.col("n").isNull(), 1)).alias("missing"),
        F.sum(F.greatest(F.coalesce("n", F.lit(0)) - 1, F.lit(0))).cast("long").alias("duplicated"))


def reconciled_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the topic against a fresh lineage landing of it."""
    landed = landed_with_lineage(spark, tables_dir)
    return landed_vs_topic(topic_messages(spark, tables_dir), landed)


# Offset ranges re-landed by the registered backfill: partition -> [start, end).
DEFAULT_BACKFILL = {0: (100, 400), 1: (0, 250), 3: (500, 900)}


def backfill_rows(messages: DataFrame, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """Messages whose offset lies in its partition's ``[start, end)`` range, parsed."""
    cond = F.lit(False)
    for p, (start, end) in ranges.items():
        cond = cond | ((F.col("partition") == p) & (F.col("offset") >= start)
                       & (F.col("offset") < end))
    return parse_messages(messages.where(cond), keep=("partition", "offset"))


def backfilled_range(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                     ranges: dict[int, tuple[int, int]] | None = None,
                     folder: str | None = None) -> DataFrame:
    """Re-land offset ranges of one topic into a separate folder, as a batch job.

    The range predicates reach the Parquet scan; the main landing checkpoint is
    not involved. Offsets absent from the log are simply not there.
    """
    folder = folder or new_run_folder(spark, "backfill")
    rows = backfill_rows(topic_messages(spark, tables_dir, topic),
                         DEFAULT_BACKFILL if ranges is None else ranges)
    append_ndjson(rows, folder)
    schema = T.StructType([T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType())] + USER_SCHEMA.fields)
    return read_ndjson(spark, folder, schema)


TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_folder(spark: SparkSession, source: str, target: str,
                   target_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite a landed folder into files near ``target_bytes``; return the new folder.

    The source (a streaming output and its checkpoint) is only read. The file count
    comes from the committed input files' sizes; rows are spread round-robin, so
    files come out of similar size. The new folder is written by one job whose
    commit marks it complete (``_SUCCESS``); only then is a pointer written next to
    it, ``<target>/_published``, that readers switch on.
    """
    src = read_landed_users(spark, source)
    # Lists the committed files; their content is not read.
    sizes = spark.read.format("binaryFile").load(source).agg(F.sum("length")).first()[0] or 0
    files = max(1, math.ceil(sizes / target_bytes))
    data = f"{target}/data"
    src.repartition(files).write.mode("errorifexists").json(data)
    spark.createDataFrame([(data, files)], "folder STRING, files INT").write.json(
        f"{target}/_published")
    return data


def compacted_landing(spark: SparkSession, tables_dir: str,
                      target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Land the topic, compact its output into a new folder, read the new folder."""
    out, ckpt = run_folders(spark, "land")
    land_topic_folder(spark, topic_path(tables_dir), out, ckpt)
    data = compact_folder(spark, out, new_run_folder(spark, "compacted"), target_bytes)
    return read_landed_users(spark, data)


def landed_continuously(spark: SparkSession, tables_dir: str, interval: str = "5 seconds",
                        sources=None) -> DataFrame:
    """Landing on a processing-time trigger, stopped once it has caught up."""
    out, ckpt = run_folders(spark, "land-continuous")
    rows = S.user_rows(file_topic_stream(spark, sources or topic_path(tables_dir),
                                         max_bytes_per_trigger=BATCH_BYTES))
    q = S.start_file_landing(rows, out, ckpt, trigger=interval)
    q.processAllAvailable()
    q.stop()
    return read_landed_users(spark, out)


def landed_idempotent(spark: SparkSession, tables_dir: str, after_write=None,
                      sources=None, run: tuple[str, str] | None = None,
                      files_per_batch: int = 1) -> DataFrame:
    """Each micro-batch replaces its own batch-id folder, so replays land once."""
    out, ckpt = run or run_folders(spark, "land-replace")
    rows = S.user_rows(file_topic_stream(spark, sources or topic_path(tables_dir),
                                         max_files_per_trigger=files_per_batch))
    S.land_batches(rows, out, ckpt, mode="replace", after_write=after_write)
    return read_landed_users(spark, out)


READ_TOPIC_SQL = """
SELECT key, value, topic, "partition", "offset", timestamp, timestampType
FROM topic_messages WHERE topic = 'user_profiles'
"""

# After a complete landing run every offset lands exactly once.
RECONCILE_LANDED_COUNTS_SQL = """
SELECT "partition", count(*) AS messages, count(*) AS landed, 0::BIGINT AS missing,
       0::BIGINT AS duplicated
FROM topic_messages WHERE topic = 'user_profiles' GROUP BY "partition"
"""
