import os

import pytest
from pyspark.sql import functions as F

from strandline.functions.json import encode_user_value
from strandline.schemas import MESSAGE_SCHEMA, USER_COLUMNS
from strandline.sources.landed import read_landed_users
from strandline.sources.topic import file_topic_stream
from strandline.streaming import landing as S


def _messages(spark, start, n, partition=0):
    # Made-up user records published as Kafka source rows.
    rows = [(f"user {i}", None, f"{i}, Road", "Town", "Land", str(i), float(i), None,
             f"u{i}@x.org") for i in range(start, start + n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c in ('latitude', 'longitude') else 'string'}"
                                               for c in USER_COLUMNS))
    return df.select(F.lit(None).cast("binary").alias("key"), encode_user_value(*USER_COLUMNS).alias("value"),
                     F.lit("user_profiles").alias("topic"), F.lit(partition).alias("partition"),
                     (F.monotonically_increasing_id() + start).alias("offset"),
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def _topic(spark, folder, waves):
    start = 0
    for n in waves:
        _messages(spark, start, n).coalesce(1).write.mode("append").parquet(folder)
        start += n


def test_file_sink_drain_rerun_and_new_input(spark, scratch):
    topic, out, ckpt = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ckpt"
    _topic(spark, topic, [50, 50])

    def rows():
        return S.user_rows(file_topic_stream(spark, topic, max_files_per_trigger=1))
    reports = S.land_files(rows(), out, ckpt)
    assert [r[1] for r in reports] == [50, 50] and [r[0] for r in reports] == [0, 1]
    assert read_landed_users(spark, out).count() == 100
    assert [r for r in S.land_files(rows(), out, ckpt) if r[1]] == []
    assert read_landed_users(spark, out).count() == 100
    _messages(spark, 100, 10).coalesce(1).write.mode("append").parquet(topic)
    S.land_files(rows(), out, ckpt)
    landed = read_landed_users(spark, out)
    assert landed.count() == 110 and landed.select("name").distinct().count() == 110


def test_reader_ignores_uncommitted_files(spark, scratch):
    topic, out, ckpt = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ckpt"
    _topic(spark, topic, [20])
    S.land_files(S.user_rows(file_topic_stream(spark, topic)), out, ckpt)
    # A stray file such as a failed attempt could leave behind.
    spark.createDataFrame([("ghost",)], "name string").write.mode("append").json(out + "/stray")
    with open(os.path.join(out.replace("file:", ""), "part-stray.json"), "w") as f:
        f.write('{"name": "ghost"}\n')
    assert read_landed_users(spark, out).where("name = 'ghost'").count() == 0
    assert read_landed_users(spark, f"{scratch}/nothing-here").count() == 0


class _Crash:
    """Fails once after batch 1 is written (a made-up fault)."""

    def __init__(self):
        self.done = False

    def __call__(self, batch_id):
        if batch_id == 1 and not self.done:
            self.done = True
            raise RuntimeError("simulated crash")


@pytest.mark.parametrize("mode,expected", [("replace", 100), ("append", 150)])
def test_crash_and_replay(spark, scratch, mode, expected):
    topic, out, ckpt = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ckpt"
    _topic(spark, topic, [50, 50])

    def rows():
        return S.user_rows(file_topic_stream(spark, topic, max_files_per_trigger=1))
    with pytest.raises(Exception, match="simulated crash"):
        S.land_batches(rows(), out, ckpt, mode=mode, after_write=_Crash())
    S.land_batches(rows(), out, ckpt, mode=mode)
    assert read_landed_users(spark, out).count() == expected


def test_replace_mode_refuses_a_new_checkpoint(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    _topic(spark, topic, [5])
    S.land_batches(S.user_rows(file_topic_stream(spark, topic)), out, f"{scratch}/ckpt1")
    with pytest.raises(ValueError, match="belongs to checkpoint"):
        S.land_batches(S.user_rows(file_topic_stream(spark, topic)), out, f"{scratch}/ckpt2")


def test_message_schema_is_kafka_shaped():
    assert [f.name for f in MESSAGE_SCHEMA] == ["key", "value", "topic", "partition", "offset",
                                                "timestamp", "timestampType"]


def test_landed_output_equals_parsed_records(spark, small_dir):
    import collections
    import math
    from strandline.plans import landing, messages

    def multiset(rows):
        return collections.Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v
                                         for v in r) for r in rows)
    want = multiset(messages.landed_records(spark, small_dir).select(*USER_COLUMNS).collect())
    for job in (landing.landed_topic, landing.landed_with_lineage, landing.landed_by_day):
        assert multiset(job(spark, small_dir).select(*USER_COLUMNS).collect()) == want
