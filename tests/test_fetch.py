import json
from strandline.operators.responses import with_envelope_kind

# Recorded answers made up for the test: request_id % 6 picks a scripted endpoint.
GOOD = json.dumps({"results": [{"name": {"title": "Ms", "first": "A", "last": "B"}}]})


def _script(rid):
    k = rid % 6
    if k == 0:
        return [(200, GOOD)]
    if k == 1:
        return [(None, None), (200, GOOD)]
    if k == 2:
        return [(500, '{"error": "x"}'), (500, '{"error": "x"}'), (200, GOOD)]
    if k == 3:
        return [(404, "<html>nope</html>")] * 3
    if k == 4:
        return [(200, '{"results": [')] * 3
    return [(200, '{"results": []}')] * 3


def _tables(spark, limits=None):
    limits = limits or {}
    reqs, atts, aid = [], [], 0
    for rid in range(12):
        reqs.append((rid, 1, limits.get(rid, 3)))
        for n, (status, body) in enumerate(_script(rid), start=1):
            atts.append((aid, rid, n, 100 * n, status, body))
            aid += 1
    r = spark.createDataFrame(reqs, "request_id long, run_id long, max_attempts int").selectExpr(
        "*", "timestamp'2026-09-01 00:00:00' as requested_at")
    a = spark.createDataFrame(atts, "attempt_id long, request_id long, attempt int, "
                                    "elapsed_ms int, http_status int, body string")
    return r, a


def test_envelope_kinds(spark):
    rows = [(1, None, None), (2, 503, GOOD), (3, 200, "<html>"), (4, 200, '{"x":1}'),
            (5, 200, '{"results": []}'), (6, 200, '{"results": [null]}'), (7, 200, GOOD),
            (8, 200, '{"results": {"a": 1}}'), (9, 200, GOOD + " trailing")]
    df = spark.createDataFrame(rows, "attempt_id long, http_status int, body string")
    got = {x.attempt_id: x.kind for x in with_envelope_kind(df).collect()}
    assert got == {1: "no_response", 2: "http_error", 3: "not_json", 4: "no_results",
                   5: "empty_results", 6: "bad_first", 7: "ok", 8: "no_results", 9: "not_json"}
