"""Jobs that answer for personal data: what is stored about whom, and what may be released."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strandline.functions.json import allow_duplicate_json_keys, decode_value, let, parse_user_value
from strandline.functions.text import email_key
from strandline.operators.anonymity import RELEASED, group_people
from strandline.operators.identity import PLACE
from strandline.operators.responses import results_array
from strandline.plans.landed_reports import unified_people
from strandline.plans.messages import all_messages
from strandline.plans.stream_jobs import bad_message_reason
from strandline.session import new_run_folder
from strandline.sources.http import recorded_text
from strandline.sources.tables import read_table

LOG = logging.getLogger(__name__)


def result_emails(body: Column) -> Column:
    """The ``email`` text of every result of an answer body; NULL when it has no results array."""
    def email_of(result):
        email = F.try_variant_get(result, "$.email", "variant")
        return F.when(F.schema_of_variant(email) == "STRING", F.try_variant_get(email, "$", "string"))
    return let(results_array(body), lambda results: F.transform(results, email_of))


def _record(*ids: str) -> Column:
    return F.concat_ws("/", *(F.col(c).cast("string") for c in ids))


def stored_emails(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Per source: ``record``, ``seen_at``, its ``emails`` as written, and whether it is ``unreadable``.

    A record is unreadable when it has content that isn't what the source should hold: an
    answer with a results array, or a message with a JSON object. The key of such a message
    still counts.
    """
    allow_duplicate_json_keys(spark)

    def answers(rows: DataFrame, record: Column, seen_at: str) -> DataFrame:
        found = rows.select(record.alias("record"), F.col(seen_at).alias("seen_at"),
                            (F.length("body") > 0).alias("has_body"), result_emails(F.col("body")).alias("emails"))
        return found.select("record", "seen_at", "emails", (F.col("has_body") & F.col("emails").isNull())
                            .alias("unreadable"))

    exchanges = read_table(spark, tables_dir, "http_exchanges").withColumn(
        "body", recorded_text("body", "content_encoding", "content_type"))
    profiles = read_table(spark, tables_dir, "profiles")
    value = F.col("value")
    return {
        "fetch_attempts": answers(read_table(spark, tables_dir, "fetch_attempts"), _record("attempt_id"), "started_at"),
        "http_exchanges": answers(exchanges, _record("request_id", "attempt", "hop"), "called_at"),
        "profiles": profiles.select(_record("profile_id").alias("record"), F.col("received_at").alias("seen_at"),
                                    F.array("email").alias("emails"), F.lit(False).alias("unreadable")),
        "topic_messages": all_messages(spark, tables_dir).select(
            _record("topic", "partition", "offset").alias("record"), F.col("timestamp").alias("seen_at"),
            F.array(parse_user_value(value).getField("email"), decode_value(F.col("key"))).alias("emails"),
            bad_message_reason(value).isNotNull().alias("unreadable")),
    }


def index_personal_data(spark: SparkSession, tables_dir: str, folder: str) -> tuple[DataFrame, dict[str, int]]:
    """Write which records hold which e-mail address; return that index and the unreadable rows by source.

    The index has one row per normalised address and record. Its files are sorted by address,
    so a question about one person reads few row groups of each. Unreadable rows count as
    often as they are stored.
    """
    observed, parts = {}, []
    for source, rows in stored_emails(spark, tables_dir).items():
        observed[source] = Observation(f"unreadable_{source}")
        rows = rows.observe(observed[source], F.count_if("unreadable").alias("rows"))
        parts.append(rows.select(F.explode("emails").alias("email"), F.lit(source).alias("source"), "record", "seen_at"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # Copies of a record fall together map-side; an address in many records is spread by record.
    index = (found.select(email_key(F.col("email")).alias("email_key"), "source", "record", "seen_at")
             .where(F.col("email_key").isNotNull()).groupBy("email_key", "source", "record")
             .agg(F.min("seen_at").alias("seen_at")))
    index.sortWithinPartitions("email_key").write.parquet(folder)
    return spark.read.parquet(folder), {source: o.get["rows"] for source, o in observed.items()}


def personal_data_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored record that holds an e-mail address, to answer people who ask about theirs."""
    index, unreadable = index_personal_data(spark, tables_dir, new_run_folder(spark, "personal-data"))
    for source, rows in unreadable.items():
        LOG.warning("%s: %s row(s) could not be read", source, rows)
    return index


def anonymous_user_counts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """People per combination of released values, each shared by at least ``k``; logs how many are withheld."""
    folder = new_run_folder(spark, "anonymous-users")
    people = unified_people(spark, tables_dir, place=tuple(c for c in PLACE if c in RELEASED))
    group_people(people, k).write.parquet(folder)
    groups = spark.read.parquet(folder)
    withheld = groups.where(~F.col("released")).agg(F.sum("people")).first()[0] or 0
    LOG.warning("%s person(s) withheld: fewer than %s share their values", withheld, k)
    return groups.where("released").select(*RELEASED, "people")
