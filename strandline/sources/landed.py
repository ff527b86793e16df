"""Reading landed NDJSON folders back as typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from strandline.schemas import TIMESTAMP_FORMAT, USER_SCHEMA


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType = USER_SCHEMA) -> DataFrame:
    """Rows of an NDJSON folder with a fixed schema, never an inferred one.

    For the output folder of a streaming file sink only the files its log commits
    are read, so files of failed or uncommitted attempts are ignored. Absent keys
    and lines ``{}`` give NULLs and extra keys are ignored. A folder that does not
    exist yet holds no rows.
    """
    try:
        df = (spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
              .json(path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def ndjson_files(spark: SparkSession, path: str) -> list[str]:
    """The files of an NDJSON folder; none when it does not exist."""
    try:
        return spark.read.schema(USER_SCHEMA).json(path).inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return []


def read_landed_users(spark: SparkSession, path: str) -> DataFrame:
    """The nine-column user records of a landed folder."""
    return read_ndjson(spark, path, USER_SCHEMA)
