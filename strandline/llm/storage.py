"""Tables and binary files in the shared folder that the session names.

Executors come and go, so what a later step reads again is written to storage that all
of them reach. Binary files are written by tasks under names of their own and count only
once a committed table lists them: a task that is lost leaves an unlisted file, and its
second attempt writes another.
"""

from __future__ import annotations

import uuid

import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.session import new_run_folder


def written(df: DataFrame, job: str, codec: str = "zstd") -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back from there."""
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(rows: DataFrame, function, columns: str) -> DataFrame:
    """``rows.mapInPandas`` for rows with a ``doc_id``, which the result has as its first column.

    pandas turns whole numbers beside a null into floats, which merges large ids; so ids
    travel as text and come back in their own type.
    """
    kind = rows.schema["doc_id"].dataType
    found = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        function, f"doc_id string, {columns}")
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))


def new_file(folder: str, name: str, suffix: str) -> str:
    """A file path in ``folder`` that no other task and no other attempt uses."""
    return f"{folder}/{name}-{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    """A binary output stream for a path or URI; its folder is made where needed."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A seekable binary input file for a path or URI."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)
