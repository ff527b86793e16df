"""A columnar copy of a landed folder for SQL readers, split by nation.

Each refresh streams the landed files that are new since the last one into Parquet, under a
checkpoint of its own. The file sink commits a refresh as one batch in its log, and readers
go by that log: they see the table before or after a refresh, never in between, and a
refresh that crashed is finished by the next one without adding a row twice.

Folders carry a key made from the nation, not its text, so any spelling, the empty string
and NULL keep their exact value, which the files hold as an ordinary column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from strandline.schemas import TIMESTAMP_FORMAT, USER_COLUMNS, USER_SCHEMA
from strandline.streaming.landing import claim_output, missing_path

TABLE_SCHEMA = T.StructType([*USER_SCHEMA.fields, T.StructField("nation_key", T.StringType())])


def nation_key(nation: Column) -> Column:
    """The folder key of a nation; equal only for equal texts."""
    return F.when(nation.isNull(), F.lit("none")).otherwise(F.concat(F.lit("n"), F.md5(nation)))


def refresh_query_table(spark: SparkSession, landed: str, table: str, checkpoint: str,
                        files_per_nation: int = 4) -> None:
    """Add the rows that landed since the last refresh to the folder ``table``.

    A nation's rows are written by up to ``files_per_nation`` tasks, so a frequent nation
    has no single writer and a rare one no file per landed file. A landed folder that
    doesn't exist yet holds nothing to add.
    """
    claim_output(spark, table, checkpoint)
    rows = (spark.readStream.schema(USER_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(landed)
            .withColumn("nation_key", nation_key(F.col("nation")))
            .repartition("nation_key", F.spark_partition_id() % files_per_nation))
    query = (rows.writeStream.format("parquet").partitionBy("nation_key")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
    query.awaitTermination()


def read_query_table(spark: SparkSession, table: str, *nations: str | None) -> DataFrame:
    """The table's nine columns; with ``nations``, only their rows, from their folders."""
    try:
        rows = spark.read.schema(TABLE_SCHEMA).parquet(table)
    except AnalysisException as exc:
        if not missing_path(exc):
            raise
        return spark.createDataFrame([], USER_SCHEMA)
    if nations:
        keys = spark.createDataFrame([(n,) for n in nations], "nation string").select(
            nation_key(F.col("nation"))).collect()
        rows = rows.where(F.col("nation_key").isin([k[0] for k in keys]))
    return rows.select(*USER_COLUMNS)
