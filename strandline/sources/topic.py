"""Message topics: a Kafka topic, or Parquet files holding Kafka source rows.

Both give the columns of Spark's Kafka source (``MESSAGE_SCHEMA``), so the landing
jobs are the same for a live broker and for a recorded topic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.schemas import DEFAULT_TOPIC, MESSAGE_SCHEMA


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None, **options: str) -> DataFrame:
    """Stream one Kafka topic from the earliest offset, tolerating expired offsets.

    ``startingOffsets`` applies only to a new checkpoint; offsets lost to retention
    are skipped (``failOnDataLoss=false``). ``max_offsets_per_trigger`` caps a
    micro-batch and ``min_partitions`` splits large topic partitions across tasks.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def _stream_path(path: str) -> str:
    """A glob naming ``path`` itself, so a single Parquet file can be streamed.

    The file source refuses a plain file path; a one-character class in the last
    name matches the same file or folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def file_topic_stream(spark: SparkSession, paths: str | Iterable[str],
                      topic: str | None = DEFAULT_TOPIC,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream recorded messages from Parquet files or folders, one topic or all.

    Each path is one file source; several are unioned, as partitions of one log. A limit,
    by number or by size of files, holds for each source and micro-batch; a batch always
    takes one file at least. A limit on the number goes before one on the size.
    """
    streams = []
    for p in _as_list(paths):
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        elif max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        streams.append(reader.parquet(_stream_path(p)))
    df = streams[0]
    for s in streams[1:]:
        df = df.unionByName(s)
    return df if topic is None else df.where(F.col("topic") == topic)


def file_topic_batch(spark: SparkSession, paths: str | Iterable[str],
                     topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Read recorded messages as a batch DataFrame, one topic or all."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(*_as_list(paths))
    return df if topic is None else df.where(F.col("topic") == topic)


def kafka_range_options(bootstrap_servers: str, topic: str,
                        ranges: dict[int, tuple[int, int]]) -> dict[str, str]:
    """Reader options for the messages of ``topic`` in ``[start, end)`` per partition."""
    import json
    parts = sorted(ranges)
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "assign": json.dumps({topic: parts}),
        "startingOffsets": json.dumps({topic: {str(p): ranges[p][0] for p in parts}}),
        "endingOffsets": json.dumps({topic: {str(p): ranges[p][1] for p in parts}}),
        "failOnDataLoss": "false",
    }


def kafka_offset_range(spark: SparkSession, bootstrap_servers: str, topic: str,
                       ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """A batch read of offset ranges of a live topic, for backfills.

    Only the assigned partitions are read, each from its inclusive start to its
    exclusive end; offsets lost to retention are skipped.
    """
    return (spark.read.format("kafka")
            .options(**kafka_range_options(bootstrap_servers, topic, ranges)).load())
