"""What other attempt limits and timeouts would have cost, from recorded HTTP traffic.

Recorded calls don't depend on the settings, so each answer is judged once and its body
left behind. What a limit adds is then only how many of a request's attempts count: one
total per timeout and attempt number gives the figures of every limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.json import allow_duplicate_json_keys
from strandline.operators.fetch import PAUSE_MS
from strandline.operators.responses import envelope_kind
from strandline.sources.http import REDIRECTS, recorded_text


def judged_calls(exchanges: DataFrame) -> DataFrame:
    """Recorded calls without bodies: whether each leads on to the next hop or gives a profile."""
    allow_duplicate_json_keys(exchanges.sparkSession)
    redirects = F.coalesce(F.col("status").isin(*REDIRECTS) & (F.col("location") != ""), F.lit(False))
    return (exchanges.withColumn("text", recorded_text("body", "content_encoding", "content_type"))
            .select("request_id", "attempt", "hop", "wait_ms", redirects.alias("redirects"),
                    (envelope_kind(F.col("status"), F.col("text")) == "ok").alias("usable")))


def attempt_totals(requests: DataFrame, calls: DataFrame, timeouts: Sequence[int]) -> DataFrame:
    """Per timeout and attempt number: requests that it fetched, and the milliseconds it took.

    Attempts after a request's first success are never made and don't count. An attempt makes
    its calls in order of their hops until one fails, is missing or doesn't redirect.
    """
    # One shuffle by request serves the windows of all timeouts.
    calls = (calls.join(requests.select("request_id"), "request_id", "left_semi")
             .dropDuplicates(["request_id", "attempt", "hop"]).repartition("request_id")
             .withColumn("timeout_s", F.explode(F.array(*map(F.lit, timeouts)))))
    limit_ms = F.col("timeout_s") * 1000
    in_time = F.col("wait_ms") <= limit_ms
    hops = Window.partitionBy("request_id", "timeout_s", "attempt").orderBy("hop")
    calls = calls.withColumn("place", F.row_number().over(hops))
    leads_on = F.col("redirects") & in_time
    before = hops.rowsBetween(Window.unboundedPreceding, -1)
    made = (F.col("hop") == F.col("place")) & F.coalesce(F.min(leads_on).over(before), F.lit(True))
    attempts = (calls.withColumn("made", made).where("made")
                .groupBy("request_id", "timeout_s", "attempt").agg(
                    F.sum(F.least("wait_ms", limit_ms)).alias("wait_ms"),
                    F.max(in_time & ~F.col("redirects") & F.col("usable")).alias("fetched")))
    earlier = (Window.partitionBy("request_id", "timeout_s").orderBy("attempt")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (attempts.withColumn("done", F.coalesce(F.max("fetched").over(earlier), F.lit(False)))
            .where(~F.col("done")).groupBy("timeout_s", "attempt")
            .agg(F.count_if("fetched").alias("fetched"), F.sum("wait_ms").alias("wait_ms")))


def compare_settings(requests: DataFrame, exchanges: DataFrame, limits: Sequence[int],
                     timeouts: Sequence[int]) -> DataFrame:
    """Per attempt limit and timeout (s): profiles fetched, fallbacks, attempts and waiting time.

    Every request (their ids are distinct) is replayed under each pair, whatever its own
    settings. ``wait_ms`` adds the pauses between attempts to the time of the calls, each of
    which ends at the timeout. An attempt or hop without a recorded call fails at once.
    """
    limits, timeouts = sorted(set(limits)), sorted(set(timeouts))
    if not limits or not timeouts or limits[0] < 1 or timeouts[0] <= 0:
        raise ValueError("attempt limits and timeouts must be positive")
    calls = judged_calls(exchanges.where(F.col("attempt").between(1, limits[-1])))
    totals = attempt_totals(requests, calls, timeouts)
    pairs = requests.sparkSession.createDataFrame(
        [(n, t) for n in limits for t in timeouts], "attempt_limit INT, timeout_s INT")
    given = F.lit(requests.count())
    fetched = F.coalesce(F.sum("fetched"), F.lit(0))
    attempts = F.coalesce(F.sum(F.col("fetched") * F.col("attempt")), F.lit(0)) + (
        given - fetched) * F.col("attempt_limit")
    return (pairs.join(totals, (pairs.timeout_s == totals.timeout_s)
                       & (totals.attempt <= pairs.attempt_limit), "left").drop(totals.timeout_s)
            .groupBy("attempt_limit", "timeout_s").agg(
                fetched.alias("fetched"), (given - fetched).alias("fallbacks"), attempts.alias("attempts"),
                (F.coalesce(F.sum("wait_ms"), F.lit(0)) + (attempts - given) * PAUSE_MS).alias("wait_ms")))
