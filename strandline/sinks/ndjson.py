"""Newline-delimited JSON folders (any Hadoop URI, object stores included)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandline.schemas import TIMESTAMP_FORMAT


def append_ndjson(df: DataFrame, path: str) -> None:
    """Append rows as NDJSON files under ``path``; NULL fields are left out of lines.

    Appending never replaces files already there, so two runs leave every row twice.
    Timestamps keep microseconds.
    """
    df.write.mode("append").option("timestampFormat", TIMESTAMP_FORMAT).json(path)
