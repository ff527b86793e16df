"""Draining a backlog in bounded batches, splitting them, and owning an output."""

import logging
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from strandline.plans import landed_reports, landing
from strandline.plans.messages import topic_messages
from strandline.sources.landed import read_landed_users
from strandline.streaming.landing import claim_output


@pytest.fixture
def topic(spark, small_dir, scratch):
    """The small topic in eight files."""
    spark.read.parquet(f"{small_dir}/topic_messages.parquet").repartition(8).write.parquet(f"{scratch}/topic")
    return f"{scratch}/topic"


def test_backlog_drains_in_batches_and_a_crash_repeats_the_last(spark, small_dir, scratch, topic):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    total = topic_messages(spark, small_dir).count()
    files = spark.read.format("binaryFile").load(topic).agg(F.max("length")).first()[0]
    last = spark.read.parquet(topic).select(F.input_file_name()).distinct().count() - 1
    # A made-up fault in one of the later files.
    fails = F.when(F.input_file_name().contains(f"part-{last:05d}"), F.raise_error(F.lit("made-up fault")))
    with pytest.raises(Exception, match="made-up fault"):
        landing.land_topic_folder(spark, topic, out, ckpt, extra={"fault": fails}, max_bytes_per_trigger=2 * files)
    before = read_landed_users(spark, out).count()
    reports = landing.land_topic_folder(spark, topic, out, ckpt, max_bytes_per_trigger=2 * files)
    assert read_landed_users(spark, out).count() == total
    assert sum(r[1] for r in reports) == total - before
    whole = landing.land_topic_folder(spark, topic, f"{scratch}/again", f"{scratch}/ckpt2", max_bytes_per_trigger=2 * files)
    assert len(whole) == 4 and all(0 < r[1] < total / 2 for r in whole)


def test_files_of_a_day_are_bounded(spark, scratch, topic):
    out = f"{scratch}/days"
    landing.land_topic_by_day(spark, topic, out, f"{scratch}/ckpt", files_per_day=2)
    files = spark.read.format("binaryFile").load(out).select("path", "ingest_date")
    most = files.groupBy("ingest_date").count().agg(F.max("count"), F.count(F.lit(1))).first()
    assert most[0] <= 2 and most[1] > 20


def test_one_of_several_jobs_gets_an_output(spark, scratch):
    def claim(number):
        try:
            claim_output(spark, f"{scratch}/out", f"{scratch}/ckpt-{number}")
            return number
        except ValueError:
            return None
    with ThreadPoolExecutor(8) as pool:
        owners = [n for n in pool.map(claim, range(8)) if n is not None]
    assert len(owners) == 1
    claim_output(spark, f"{scratch}/out", f"{scratch}/ckpt-{owners[0]}")


@pytest.mark.parametrize("report", ["records_per_nation", "top_cities_by_nation", "email_domain_report",
                                    "top_zip_pseudonyms", "conflicting_identities", "recovered_postcodes"])
def test_reports_parse_each_message_once(spark, small_dir, report):
    plan = getattr(landed_reports, report)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
