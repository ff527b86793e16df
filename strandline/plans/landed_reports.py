"""Reports over the landed user records of the profile topic.

Each report is one aggregation over the parsed messages. Counts are partially
aggregated before the shuffle, so a hot key (one address sending a tenth of all
messages) is collapsed in every map task and never lands whole in one reducer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.functions.json import (
    allow_duplicate_json_keys, raw_text, variant_kind, with_strict_json,
)
from strandline.functions.lenient import lenient_double
from strandline.functions.pseudonym import md5_decimal
from strandline.functions.text import email_domain, email_key
from strandline.operators.identity import PLACE, link_records, unify_records
from strandline.operators.landed import record_key_columns
from strandline.plans.messages import landed_records, topic_messages
from strandline.schemas import USER_COLUMNS
from strandline.sources.tables import read_table


def records_per_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nation (exact text, NULL one row): records, distinct e-mails and zips."""
    return landed_records(spark, tables_dir).groupBy("nation").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("email").alias("distinct_emails"),
        F.countDistinct("zip").alias("distinct_zips"))


# HLL sketch size: 2**14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def zip_sketches_per_nation(records: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per nation, a mergeable HLL sketch of zips and the exact record count.

    A sketch ignores empty text, so zips enter with a prefix. Sketches of separate runs combine with ``merge_zip_sketches``, so new data never
    needs a rescan of old data.
    """
    return records.groupBy("nation").agg(
        F.hll_sketch_agg(F.concat(F.lit("zip:"), "zip"), lg_k).alias("zip_sketch"),
        F.count(F.lit(1)).alias("records"))


def merge_zip_sketches(sketches: DataFrame) -> DataFrame:
    """Combine per-nation sketch rows of several runs."""
    return sketches.groupBy("nation").agg(
        F.hll_union_agg("zip_sketch").alias("zip_sketch"), F.sum("records").alias("records"))


def approx_zips_per_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct zips per nation from HLL sketches, with exact record counts."""
    s = zip_sketches_per_nation(landed_records(spark, tables_dir))
    return s.select("nation", F.hll_sketch_estimate("zip_sketch").alias("approx_zips"),
                    F.col("records").alias("exact_records"))


def top_cities_by_nation(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` cities by landed records in each nation, ties by city text."""
    # Keys that are NULL count no records and go afterwards: a filter on them would be
    # pushed below the parse and parse every message twice.
    known = F.col("nation").isNotNull() & F.col("city").isNotNull()
    counts = (landed_records(spark, tables_dir).groupBy("nation", "city")
              .agg(F.count_if(known).alias("records")).where(F.col("records") > 0))
    w = Window.partitionBy("nation").orderBy(F.desc("records"), F.asc("city"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("nation", "rank", "city", "records"))


def email_domain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct normalised addresses per e-mail domain."""
    r = landed_records(spark, tables_dir).select(
        email_domain(F.col("email")).alias("domain"),
        F.lower(F.regexp_replace("email", r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")).alias("addr"))
    return (r.groupBy("domain").agg(F.count("domain").alias("records"), F.countDistinct("addr").alias("distinct_emails"))
            .where(F.col("records") > 0))


def gender_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nation: records by gender value, the four counts adding up to the records."""
    g = F.col("gender")
    return landed_records(spark, tables_dir).groupBy("nation").agg(
        F.count(F.when(g == "female", 1)).alias("female"),
        F.count(F.when(g == "male", 1)).alias("male"),
        F.count(F.when(~g.isin("female", "male"), 1)).alias("other"),
        F.count(F.when(g.isNull(), 1)).alias("unknown"))


def top_zip_pseudonyms(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` zips by landed records (ties by zip text), with distinct e-mails."""
    counts = (landed_records(spark, tables_dir).groupBy("zip")
              .agg(F.count("zip").alias("records"), F.countDistinct("email").alias("distinct_emails"))
              .where(F.col("records") > 0))
    # A top-k limit keeps only ``top`` rows per task before the single final merge.
    best = counts.orderBy(F.desc("records"), F.asc("zip")).limit(top)
    w = Window.orderBy(F.desc("records"), F.asc("zip"))
    return best.select(F.row_number().over(w).alias("rank"), "zip", "records",
                       "distinct_emails")


def distinct_records_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct landed record (NULL = NULL, NaN = NaN) with its copies."""
    return (landed_records(spark, tables_dir).select(*record_key_columns())
            .groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads held by more than one message, byte for byte, and where they repeat."""
    # Digests stand for the payloads, which never leave the scan.
    m = topic_messages(spark, tables_dir).where(F.length("value") > 0).select(
        F.sha2("value", 256).alias("payload"), F.md5("value").alias("value_md5"), "partition", "timestamp")
    g = m.groupBy("payload", "value_md5").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
    return g.where(F.col("messages") > 1).select(
        "value_md5", "messages", "partitions",
        "first_timestamp", "last_timestamp")


DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT md5(value) AS value_md5, count(*) AS messages, count(DISTINCT "partition") AS partitions,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM topic_messages
WHERE topic = 'user_profiles' AND value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) > 1
"""


def conflicting_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised e-mails seen with more than one name or more than one zip."""
    r = landed_records(spark, tables_dir).select(
        email_key(F.col("email")).alias("email_key"), "name", "zip")
    g = r.groupBy("email_key").agg(F.count("email_key").alias("records"), F.countDistinct("name").alias("names"),
                                   F.countDistinct("zip").alias("zips"))
    return g.where(F.col("records") > 0).where((F.col("names") > 1) | (F.col("zips") > 1))


def null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user column: NULLs against all landed rows (NaN and '' are not NULL)."""
    r = landed_records(spark, tables_dir)
    counts = r.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in USER_COLUMNS])
    pairs = ", ".join(f"'{c}', n_{c}" for c in USER_COLUMNS)
    return counts.select(F.expr(f"stack({len(USER_COLUMNS)}, {pairs}) as (column_name, nulls)"),
                         "rows").select("column_name", "rows", "nulls",
                                        (F.col("nulls") / F.col("rows")).alias("null_rate"))


def foreign_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys outside the user schema in strict-JSON object payloads."""
    allow_duplicate_json_keys(spark)
    m = topic_messages(spark, tables_dir)
    text = F.when(F.call_function("is_valid_utf8", raw_text(F.col("value"))), raw_text(F.col("value")))
    obj = with_strict_json(m.select("timestamp", text.alias("text")), "text", "_v").where(
        variant_kind(F.col("_v")) == "OBJECT")
    keys = obj.select("timestamp", F.explode(F.array_distinct(F.json_object_keys("text")))
                      .alias("key_name"))
    return (keys.where(~F.col("key_name").isin(*USER_COLUMNS)).groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen")))


def _fallback(spark: SparkSession, tables_dir: str):
    from strandline.operators.synthetic import FallbackVocabulary
    return FallbackVocabulary(*(read_table(spark, tables_dir, t) for t in (
        "fallback_names", "fallback_surnames", "fallback_locations")))


def _synthetic_people(spark: SparkSession, vocab) -> DataFrame:
    """Every (name, gender, e-mail before its two digits) that a synthetic user can carry."""
    def tagged(arr, gender):
        return F.transform(arr, lambda x: F.struct(
            F.lit(gender).alias("gender"), x.getField("title").alias("title"),
            x.getField("first_name").alias("first_name")))
    names = spark.range(1).select(F.inline(F.concat(*[
        tagged(arr, g) for g, arr in vocab.names_by_gender.items()])))
    people = (names.select("title", "first_name", "gender", F.explode(vocab.surnames).alias("_s"))
              .withColumn("surname", F.col("_s.surname")))
    return people.select(
        F.concat("title", F.lit(". "), "first_name", F.lit(" "), "surname").alias("name"), "gender",
        F.concat(F.lower("first_name"), F.lit("."), F.lower("surname")).alias("mailbox"),
    ).distinct().withColumn("_person", F.lit(True))


def _synthetic_places(spark: SparkSession, vocab) -> DataFrame:
    """Every (street, city, nation, zip, latitude, longitude) of a synthetic user."""
    return spark.range(1).select(F.inline(vocab.locations)).select(
        "street", "city", F.col("country").alias("nation"), md5_decimal(F.col("postcode")).alias("zip"),
        lenient_double(F.col("latitude")).alias("latitude"),
        lenient_double(F.col("longitude")).alias("longitude"),
    ).distinct().withColumn("_place", F.lit(True))


def _captured(text: str, pattern: str) -> F.Column:
    """The first group of ``pattern`` where it matches the column ``text``, else NULL."""
    return F.when(F.col(text).rlike(pattern), F.regexp_extract(text, pattern, 1))


def synthetic_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark landed records that match the fallback vocabularies exactly.

    The random digits of a synthetic user, house number and e-mail suffix, are taken off
    the record, and the rest is looked up among what the vocabularies allow. Both lookup
    tables are written out first, so Spark knows their size and broadcasts them only while
    they are small. Their keys are unique, so no record repeats.
    """
    from strandline.session import new_run_folder
    r = landed_records(spark, tables_dir).select(
        "partition", "offset", "name", "gender", "city", "nation", "zip", "latitude", "longitude",
        _captured("email", r"(?s)\A(.*)[1-9][0-9]@example\.com\z").alias("mailbox"),
        _captured("address", r"(?s)\A[1-9][0-9]{0,2}, (.*)\z").alias("street"))
    vocab = _fallback(spark, tables_dir)
    for lookup in (_synthetic_people(spark, vocab), _synthetic_places(spark, vocab)):
        folder = new_run_folder(spark, "synthetic-values")
        lookup.write.parquet(folder)
        r = r.join(spark.read.schema(lookup.schema).parquet(folder), lookup.columns[:-1], "left")
    return r.select("partition", "offset", (F.coalesce("_person", F.lit(False))
                                            & F.coalesce("_place", F.lit(False))).alias("synthetic"))


def recovered_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed zips reversed by hashing every known postcode: the pseudonym is no secret."""
    profiles = read_table(spark, tables_dir, "profiles").select(
        F.col("location.postcode").alias("postcode"))
    fallback = read_table(spark, tables_dir, "fallback_locations").select("postcode")
    candidates = (profiles.unionByName(fallback).where(F.col("postcode").isNotNull())
                  .distinct().select(md5_decimal(F.col("postcode")).alias("zip"), "postcode")
                  .groupBy("zip").agg(F.min("postcode").alias("postcode")))
    # No candidate is empty, so records without a zip find none; a NULL would be filtered
    # below the parse and parse every message twice.
    landed = (landed_records(spark, tables_dir).groupBy(F.coalesce("zip", F.lit("")).alias("zip"))
              .agg(F.count(F.lit(1)).alias("records")))
    return landed.join(candidates, "zip").select("zip", "postcode", "records")


# The frequent-items sketch miscounts by about 3.5 / tracked of the total. Tracking
# 100 / share items keeps that within 3.5% of the share asked for; addresses are kept from
# 95% of it, which reports every one that reaches the share and none far below.
HEAVY_MARGIN = 0.95
MOST_TRACKED = 1_000_000  # items that Spark's sketch can track


def heavy_sketch_sizes(share: float) -> tuple[int, int]:
    """``(reported, tracked)``: sketch sizes that lose no address of at least ``share``."""
    tracked = math.ceil(100 / share)
    if not 0 < share <= 1 or tracked > MOST_TRACKED:
        raise ValueError(f"share must lie between {100 / MOST_TRACKED} and 1, not {share}")
    return math.ceil(1.2 / share), tracked


def heavy_email_senders(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """E-mail addresses sending at least ``share`` of landed records, in one pass."""
    cutoff = HEAVY_MARGIN * share
    reported, tracked = heavy_sketch_sizes(share)
    r = landed_records(spark, tables_dir).select(email_key(F.col("email")).alias("k"))
    s = r.agg(F.count(F.lit(1)).alias("total"),
              F.expr(f"approx_top_k(k, {reported}, {tracked})").alias("top"))
    items = s.select("total", F.explode("top").alias("t"))
    return (items.where(F.col("t.item").isNotNull()
                        & (F.col("t.count") >= F.col("total") * cutoff))
            .select(F.col("t.item").alias("email"), F.col("t.count").cast("long")
                    .alias("approx_records")))


def linked_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record's identity root: components over shared e-mail or name and zip."""
    from strandline.session import new_run_folder
    return link_records(landed_records(spark, tables_dir), new_run_folder(spark, "identities"))


def unified_people(spark: SparkSession, tables_dir: str, place: tuple[str, ...] = PLACE) -> DataFrame:
    """One current record per person, from all records linked to them, with these parts of its place."""
    from strandline.session import new_run_folder
    records = landed_records(spark, tables_dir)
    return unify_records(records, link_records(records, new_run_folder(spark, "people")), place)


SCHEMA_DRIFT_KEYS_SQL = """
WITH m AS (
  SELECT "partition", "offset", timestamp, try(decode(value)) AS s
  FROM topic_messages WHERE topic = 'user_profiles'
), o AS (
  SELECT * FROM m WHERE s IS NOT NULL AND coalesce(json_valid(s), false)
    AND json_type(s::JSON) = 'OBJECT'
), k AS (
  SELECT DISTINCT "partition", "offset", timestamp, unnest(json_keys(s::JSON)) AS key_name FROM o
)
SELECT key_name, count(*) AS messages, min(timestamp) AS first_seen FROM k
WHERE key_name NOT IN ('name', 'gender', 'address', 'city', 'nation', 'zip', 'latitude',
                       'longitude', 'email')
GROUP BY key_name
"""
