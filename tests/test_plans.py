"""Plan shape: per-record work stays narrow, JVM-side and pushed into the scans."""

from strandline.plans import messages


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, small_dir):
    df = messages.landed_records(spark, small_dir).select("nation")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,user_profiles)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<value:binary,topic:string>" in scan


def test_log_reports_window_within_blocks(spark, small_dir):
    from strandline.plans import topic_reports
    for df in (topic_reports.late_arrivals(spark, small_dir),
               topic_reports.offset_holes(spark, small_dir)):
        windows = [line for line in _plan(df).splitlines() if "Window [" in line]
        assert windows
        for line in windows:
            # A row-level window is partitioned by block; only the block summaries,
            # one row per block, are windowed by partition.
            assert "_block" in line
