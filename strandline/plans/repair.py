"""Repairing a landed output that lost files, holds replayed batches and has no checkpoint."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strandline.operators.landed import LINEAGE
from strandline.plans.landing import BATCH_BYTES, LINEAGE_SCHEMA
from strandline.schemas import DEFAULT_TOPIC, TIMESTAMP_FORMAT
from strandline.sources.landed import read_ndjson
from strandline.sources.topic import file_topic_stream
from strandline.streaming import landing as S

LOG = logging.getLogger(__name__)

MESSAGE_ID = ["topic", "partition", "offset"]
REPAIRED_SCHEMA = T.StructType([*LINEAGE_SCHEMA.fields, T.StructField("restored", T.BooleanType())])


def read_damaged(spark: SparkSession, output: str) -> DataFrame:
    """What is left of an output with lineage: files that its log names but that are gone are skipped."""
    return (spark.read.schema(LINEAGE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT)
            .option("ignoreMissingFiles", "true").json(output).select(*LINEAGE_SCHEMA.fieldNames()))


def repair_landing(spark: SparkSession, damaged: DataFrame, sources, root: str,
                   topic: str = DEFAULT_TOPIC) -> dict[str, int]:
    """Write every message that ``damaged`` or the topic still has once; return what was mended.

    ``damaged`` holds landed rows with lineage; it is only read. One copy of each goes to
    ``<root>/kept``. The topic's other messages land in ``<root>/landed`` under a new
    checkpoint, ``<root>/checkpoint``, which thereby covers the whole topic: later runs of
    ``land_topic_folder`` with these two folders add only what has arrived since. Give each
    repair a new ``root``; one that failed can be left and done again in another.

    Returns the messages ``restored`` and the copies ``dropped``.
    """
    before, after = Observation("landed_rows"), Observation("kept_rows")
    rows = F.count(F.lit(1)).alias("rows")
    (damaged.select(*LINEAGE_SCHEMA.fieldNames()).observe(before, rows).dropDuplicates(MESSAGE_ID)
     .observe(after, rows).write.option("timestampFormat", TIMESTAMP_FORMAT).json(f"{root}/kept"))
    held = read_ndjson(spark, f"{root}/kept", LINEAGE_SCHEMA).select(*MESSAGE_ID)
    stream = file_topic_stream(spark, sources, topic, max_bytes_per_trigger=BATCH_BYTES)
    missing = S.user_rows(stream.join(held, MESSAGE_ID, "left_anti"), lineage=True)
    reports = S.land_files(missing.withColumn("restored", F.lit(True)), f"{root}/landed", f"{root}/checkpoint")
    mended = {"restored": sum(r[1] for r in reports), "dropped": before.get["rows"] - after.get["rows"]}
    LOG.warning("repaired into %s: %s message(s) restored, %s copies dropped", root, *mended.values())
    return mended


def read_repaired(spark: SparkSession, root: str) -> DataFrame:
    """A repaired output and what has landed there since; ``restored`` marks what the damaged one lacked."""
    parts = [read_ndjson(spark, f"{root}/{part}", REPAIRED_SCHEMA) for part in ("kept", "landed")]
    return parts[0].unionByName(parts[1]).select(
        *LINEAGE, *(c for c in LINEAGE_SCHEMA.fieldNames() if c not in LINEAGE),
        F.coalesce("restored", F.lit(False)).alias("restored"))
