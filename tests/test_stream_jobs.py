from pyspark.sql import functions as F

from strandline.plans.landed_reports import merge_zip_sketches, zip_sketches_per_nation
from strandline.plans.landing import compact_folder
from strandline.sources.landed import read_landed_users
from strandline.sources.topic import file_topic_stream
from strandline.streaming import landing as S


def test_compaction_keeps_rows_and_merges_files(spark, scratch, small_dir):
    topic = f"{scratch}/topic"
    spark.read.parquet(f"{small_dir}/topic_messages.parquet").repartition(8).write.parquet(topic)
    out = f"{scratch}/out"
    S.land_files(S.user_rows(file_topic_stream(spark, topic, max_files_per_trigger=2)), out,
                 f"{scratch}/ckpt")
    before = read_landed_users(spark, out)
    data = compact_folder(spark, out, f"{scratch}/compacted")
    after = read_landed_users(spark, data)
    assert sorted(map(repr, before.collect())) == sorted(map(repr, after.collect()))
    files = spark.read.json(data).select(F.input_file_name()).distinct().count()
    assert files == 1
    assert spark.read.json(f"{scratch}/compacted/_published").first().folder == data


def test_zip_sketches_merge_across_runs(spark, small_dir):
    from strandline.plans.messages import landed_records
    recs = landed_records(spark, small_dir)
    whole = {r.nation: (r.e, r.records) for r in zip_sketches_per_nation(recs).select(
        "nation", F.hll_sketch_estimate("zip_sketch").alias("e"), "records").collect()}
    parts = zip_sketches_per_nation(recs.where("partition < 3")).unionByName(
        zip_sketches_per_nation(recs.where("partition >= 3")))
    merged = {r.nation: (r.e, r.records) for r in merge_zip_sketches(parts).select(
        "nation", F.hll_sketch_estimate("zip_sketch").alias("e"), "records").collect()}
    assert merged == whole
    exact = {r.nation: r.n for r in recs.groupBy("nation").agg(
        F.countDistinct("zip").alias("n")).collect()}
    for nation, (estimate, _) in whole.items():
        assert abs(estimate - exact[nation]) <= 0.05 * exact[nation]
