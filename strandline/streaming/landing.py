"""Landing a message stream as NDJSON: the file sink and per-batch writers.

``land_files`` uses Spark's streaming file sink: each batch's files are listed in
the sink's log when the batch commits, so a replayed batch never lands twice and
readers of the folder see committed files only. ``land_batches`` writes each
micro-batch itself (``foreachBatch``): either replacing the folder of its batch id
(a replay after a crash rewrites the same rows) or appending, as a plain append
does, so that a replayed batch lands twice.

All writers count the rows of every batch while writing them and log one line per
batch with its id, output path and UTC time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from strandline.operators.landed import LINEAGE, parse_messages
from strandline.schemas import TIMESTAMP_FORMAT, USER_COLUMNS
from strandline.streaming.metrics import batch_listener, observe_rows

LOG = logging.getLogger(__name__)


def user_rows(messages: DataFrame, lineage: bool = False) -> DataFrame:
    """Parsed user rows of a message stream, with or without the lineage columns."""
    rows = parse_messages(messages, keep=LINEAGE)
    return rows if lineage else rows.select(*USER_COLUMNS)


def _trigger(writer, trigger: str | None):
    """``None`` or ``"availableNow"`` drains the backlog then stops; else an interval."""
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_file_landing(rows: DataFrame, output: str, checkpoint: str,
                       trigger: str | None = None, partition_by: tuple[str, ...] = (),
                       query_name: str | None = None, counts: dict[str, Column] | None = None):
    """Start a streaming NDJSON file sink with per-batch row counts; return the query.

    ``counts`` names further aggregates that are logged for every batch.

    The sink skips batch ids that its folder already has, so a folder belongs to the
    checkpoint that first landed in it and another one is refused.
    """
    spark = rows.sparkSession
    claim_output(spark, output, checkpoint)
    listener = batch_listener(spark)
    w = (observe_rows(rows, **(counts or {})).writeStream.format("json").outputMode("append")
         .option("checkpointLocation", checkpoint)
         .option("timestampFormat", TIMESTAMP_FORMAT))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    q = _trigger(w, trigger).start(output)
    listener.watch(str(q.runId), output)
    return q


def land_files(rows: DataFrame, output: str, checkpoint: str,
               partition_by: tuple[str, ...] = (), counts: dict[str, Column] | None = None) -> list[tuple]:
    """Drain the stream's backlog into NDJSON files, then stop; return batch reports."""
    q = start_file_landing(rows, output, checkpoint, None, partition_by, counts=counts)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return batch_listener(rows.sparkSession).wait_for(q)


def missing_path(exc: AnalysisException) -> bool:
    """True when a read failed only because the folder does not exist (or is empty)."""
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text


def claim_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Tie ``output`` to one checkpoint: refuse to pair it with any other.

    Batch ids restart at 0 with a new checkpoint, so writing by batch id into a
    folder that another checkpoint filled would replace its rows or skip the new ones.
    The file system lets only one of several jobs that start together create the
    marker; the others find it there and fail.
    """
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{output}/_checkpoint/owner.json")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        out = fs.create(marker, False)
    except Py4JJavaError as exc:
        if not fs.exists(marker):
            raise
        owner = spark.read.schema("checkpoint STRING").json(marker.toString()).first()
        if owner is None:
            raise ValueError(f"{output} is being claimed by another job, or one died while it "
                             f"claimed it and left {marker.toString()} empty") from exc
        if owner["checkpoint"] != checkpoint:
            raise ValueError(f"{output} belongs to checkpoint {owner['checkpoint']}, not {checkpoint}") from exc
        return
    out.write(bytearray(json.dumps({"checkpoint": checkpoint}).encode()))
    out.close()


def batch_writer(output: str, mode: str = "replace",
                 after_write: Callable[[int], None] | None = None,
                 reports: list | None = None, partition_by: tuple[str, ...] = ()):
    """A ``foreachBatch`` function writing each micro-batch as NDJSON.

    ``mode="replace"`` writes ``<output>/batch_id=<id>`` and overwrites an earlier
    attempt of the same batch; ``mode="append"`` appends to ``output`` like a plain
    batch write. ``after_write(batch_id)`` runs after the files are written and
    before the batch commits.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"rows_{batch_id}")
        counted = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
        target = f"{output}/batch_id={batch_id}" if mode == "replace" else output
        w = counted.write.mode("overwrite" if mode == "replace" else "append").option(
            "timestampFormat", TIMESTAMP_FORMAT)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.json(target)
        rows = obs.get.get("rows", 0)
        now = datetime.now(timezone.utc)
        LOG.warning("batch %s: wrote %s row(s) to %s at %s", batch_id, rows, output,
                    now.isoformat())
        if reports is not None:
            reports.append((batch_id, rows, output, now))
        if after_write is not None:
            after_write(batch_id)
    return write


def land_batches(rows: DataFrame, output: str, checkpoint: str, mode: str = "replace",
                 trigger: str | None = None,
                 after_write: Callable[[int], None] | None = None) -> list[tuple]:
    """Land a stream with ``batch_writer``; drain then stop (or run on an interval)."""
    spark = rows.sparkSession
    if mode == "replace":
        claim_output(spark, output, checkpoint)
    reports: list[tuple] = []
    w = (rows.writeStream.foreachBatch(batch_writer(output, mode, after_write, reports))
         .option("checkpointLocation", checkpoint))
    q = _trigger(w, trigger).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return reports


def land_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, output: str,
                     checkpoint: str, lineage: bool = False,
                     max_offsets_per_trigger: int | None = None,
                     min_partitions: int | None = None) -> list[tuple]:
    """Land a live Kafka topic: earliest offsets, lost offsets skipped, drain then stop.

    ``min_partitions`` splits large topic partitions over more read tasks;
    ``max_offsets_per_trigger`` caps each micro-batch.
    """
    from strandline.sources.topic import kafka_stream
    messages = kafka_stream(spark, bootstrap_servers, topic,
                            max_offsets_per_trigger=max_offsets_per_trigger,
                            min_partitions=min_partitions)
    return land_files(user_rows(messages, lineage=lineage), output, checkpoint)
