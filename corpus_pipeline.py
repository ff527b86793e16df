"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and is written out before the
next begins, so a failed run resumes from whole tables and no plan grows over stages.
Documents that have no id, or share one, get new ids, so that none of them is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm import exact_dedup, mixing, order_minhash, packing, queries
from strandline.llm.storage import written
from strandline.sources.tables import read_table


def _with_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with a different id in every row, and the largest id given.

    Rows without an id and rows that share one get ids above all others.
    """
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    unclear = F.col("doc_id").isNull() | (F.col("n") > 1)
    found = ids.agg(F.max("doc_id").alias("largest"), F.count_if(unclear).alias("unclear")).first()
    largest = -1 if found["largest"] is None else found["largest"]
    if not found["unclear"]:
        return docs, largest
    shared = ids.where(unclear).select(F.col("doc_id").alias("_shared"))
    same = F.col("doc_id").eqNullSafe(F.col("_shared"))
    new = docs.join(shared, same, "left_semi").withColumn(
        "doc_id", F.lit(largest + 1).cast("long") + F.monotonically_increasing_id())
    return docs.join(shared, same, "left_anti").unionByName(written(new, "new-ids")), largest


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without those that ``decisions`` (``doc_id``, ``keep``) rejects."""
    rejected = written(decisions.where(~F.col("keep")).select(F.col("doc_id").alias("_rejected")), "rejected")
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, doesn't reject."""
    docs, largest = _with_ids(docs)
    scores = queries.quality_of(spark, docs, sf_dir, F.col("doc_id") <= largest)  # new ids have no labels
    return _without(docs, scores.select("doc_id", (F.col("predicted") == 1).alias("keep")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs, _ = _with_ids(docs)
    return _without(docs, exact_dedup.deduplicate(docs).withColumnRenamed("kept", "keep"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    docs, _ = _with_ids(docs)
    return _without(docs, order_minhash.near_duplicates(docs).withColumnRenamed("kept", "keep"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out at random, so that small sources gain weight."""
    return mixing.mix_sources(docs, copy_column=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2,048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
