"""Concatenate and cut: documents packed into fixed windows without padding between them.

All token sequences, each closed by an end id, are joined into one stream and cut every
``window`` tokens. A document's place in the stream needs the tokens of all documents
before it. Two passes give it: the first encodes each document once, with its place
within its partition, and sums the partitions; the second adds the prefix sum over the
partition totals and cuts. Only the last window of the corpus is not full.

The one table that is broadcast holds a row for each written partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.storage import map_batches, written
from strandline.llm.tokens import id_bytes, text_encoder


def partition_bases(spark, totals: DataFrame) -> DataFrame:
    """``part, base``: tokens in all partitions before each, from ``part, total``."""
    rows, base = [], 0
    for part, total in sorted(tuple(r) for r in totals.select("part", "total").collect()):
        rows.append((part, base))
        base += total
    return spark.createDataFrame(rows, "part int, base long")


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``doc_id, part, place, n, ids`` per document, written to shared storage.

    ``place`` counts the tokens before it in its partition ``part``; ``ids`` holds its
    ids with ``end_id`` last, as little-endian unsigned 32-bit integers.
    """
    end = id_bytes([end_id])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, place = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encoder.encode(t) + end for t in batch["text"]]
            sizes = pd.Series([len(i) // 4 for i in ids], dtype="int64")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": part,
                                "place": place + sizes.cumsum() - sizes, "n": sizes, "ids": ids})
            place += int(sizes.sum())

    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return written(map_batches(columns, encode, "part int, place long, n long, ids binary"), "encoded")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document that lies in one sequence of ``window`` tokens.

    Returns ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids`` (the piece's ids as little-endian unsigned 32-bit integers), ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` (place in that sequence).

    A null or empty text is the end id alone. Repeated rows are packed as often as they
    come, each whole, and so are rows without an id. An empty table gives no rows. Other
    columns are ignored.
    """
    encoded = encoded_documents(docs, tokenizer, end_id, id_column, text_column)
    totals = encoded.groupBy("part").agg(F.sum("n").alias("total"))
    bases = partition_bases(docs.sparkSession, totals)
    at = F.col("at")

    def piece(sequence):
        start = F.greatest(sequence * window, at) - at
        stop = F.least((sequence + 1) * window, at + F.col("n")) - at
        return F.struct(
            start.alias("start"), (stop - start).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"), (at + start - sequence * window).alias("offset"))

    first, last = F.floor(at / window), F.floor((at + F.col("n") - 1) / window)
    return (encoded.join(F.broadcast(bases), "part")
            .withColumn("at", F.col("base") + F.col("place"))
            .select("doc_id", F.col("n").alias("doc_tokens"),
                    F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens",
                    "piece.sequence_id", "piece.offset"))
