"""Jobs over the recorded message topic (table ``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strandline.operators import landed as L
from strandline.schemas import DEFAULT_TOPIC
from strandline.sources.tables import table_path
from strandline.sources.topic import file_topic_batch


def topic_path(tables_dir: str) -> str:
    return table_path(tables_dir, "topic_messages")


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded message of every topic."""
    return file_topic_batch(spark, topic_path(tables_dir), topic=None)


def topic_messages(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The recorded messages of one topic (the filter reaches the Parquet scan)."""
    return file_topic_batch(spark, topic_path(tables_dir), topic=topic)


def landed_records(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The landed user records: one per message of the topic, lineage kept."""
    return L.parse_messages(topic_messages(spark, tables_dir, topic))


def decoded_message_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's value as UTF-8 text, bad bytes replaced."""
    return L.decode_messages(all_messages(spark, tables_dir))


def parsed_user_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every topic parsed with the nine-field user schema."""
    return L.parse_messages(all_messages(spark, tables_dir),
                            keep=("topic", "partition", "offset"))


def parsed_with_corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed user_profiles messages with the text of each unclean record."""
    return L.parse_messages_with_corrupt(topic_messages(spark, tables_dir))
