import json

from pyspark.sql import functions as F

from strandline.schemas import USER_SCHEMA
from strandline.streaming.landing import land_files
from strandline.streaming.query_table import read_query_table, refresh_query_table


def _land(spark, scratch, nations):
    """Land made-up records, one per nation, as one more run of the same landing."""
    rows = spark.createDataFrame([(n, "007") for n in nations], "nation string, zip string")
    rows.write.mode("append").parquet(f"{scratch}/arrivals")
    stream = spark.readStream.schema("nation string, zip string").parquet(f"{scratch}/arrivals")
    land_files(stream.select(*(F.col(f.name) if f.name in ("nation", "zip") else
                               F.lit(None).cast(f.dataType).alias(f.name) for f in USER_SCHEMA)),
               f"{scratch}/landed", f"{scratch}/checkpoint")


def test_refreshes_add_new_rows_and_keep_exact_text(spark, scratch):
    def refresh():
        refresh_query_table(spark, f"{scratch}/landed", f"{scratch}/table", f"{scratch}/table-checkpoint")
        return sorted(json.dumps([r.nation, r.zip]) for r in read_query_table(spark, f"{scratch}/table").collect())

    def want(nations):
        return sorted(json.dumps([n, "007"]) for n in nations)

    first = [None, "", "Norway", "norway", "Norway ", "0012", "2026-01-01", "a/b=c", None]
    _land(spark, scratch, first)
    assert refresh() == want(first)
    assert refresh() == want(first)  # nothing landed since
    second = ["Norway", "__HIVE_DEFAULT_PARTITION__", ""]
    _land(spark, scratch, second)
    assert refresh() == want(first + second)
    assert [r.nation for r in read_query_table(spark, f"{scratch}/table", "Norway").collect()] == ["Norway"] * 2
    assert read_query_table(spark, f"{scratch}/table", None, "").count() == 4
