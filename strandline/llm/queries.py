"""The operators over whole tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm import (
    exact_dedup, language_id, line_dedup, mixing, order_minhash, packing, personal_data, quality,
    source_divergence, token_files, vector_search, warc,
)
from strandline.llm.storage import written
from strandline.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, which keeps held-out rows apart from training rows."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models of the other folds than fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    dictionaries = language_id.train_dictionaries(docs.where(~held_out))
    return language_id.identify_languages(docs, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "confident")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return order_minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the basic spans, all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("found", lambda s: s["rank"] < personal_data.BASE)
    return found.select(
        "doc_id", *(count(k.name) for k in personal_data.KINDS[:personal_data.BASE]),
        F.sha2(personal_data.span_list(basic), 256).alias("base_sha256"),
        personal_data.span_list(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a WARC archive, normalised, and read back by its index."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"))
    return warc.read_pages(warc.normalise_archives(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every document, of those with equal texts."""
    return exact_dedup.deduplicate(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = vector_search.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as bit-packed token files and read back."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return token_files.read_documents(files)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with small sources lifted by the square root of their share."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def quality_of(spark: SparkSession, docs: DataFrame, tables_dir: str, training: Column) -> DataFrame:
    """Quality scores of ``docs``, learned from the labels of those that are ``training`` rows."""
    statistics = written(quality.document_statistics(docs), "statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train_quality(statistics.where(training).join(labels, "doc_id"))
    return quality.score_quality(statistics, model)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model of the other folds than fold 1 of 3."""
    held_out = fold(F.col("doc_id"), 3) == 1
    return quality_of(spark, read_table(spark, tables_dir, "documents"), tables_dir, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of each source differ from those of the others in its language."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that it shares with others, as counts and a digest."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
