import json
import os
import sys

import pytest
from pyspark import cloudpickle
from strandline.sources.http import fetch_answers, fetch_with_retries

# A scripted endpoint made up for the test: request_id % 6 picks the behaviour.
GOOD = json.dumps({"results": [{"gender": "male",
                                "name": {"title": "Mr", "first": "Al", "last": "Ng"},
                                "location": {"street": {"number": 5, "name": "Elm"},
                                             "city": "C", "country": "K", "postcode": 10117,
                                             "coordinates": {"latitude": "1.5", "longitude": "x"}},
                                "email": "al@x.org"}]})


# Ship this module's scripted endpoint to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Script:
    def __init__(self):
        self.calls = {}

    def __call__(self, session, url, timeout_s):
        rid = int(url.rsplit("=", 1)[1])
        n = self.calls[rid] = self.calls.get(rid, 0) + 1
        k = rid % 6
        if k == 0:
            return 200, GOOD
        if k == 1:
            if n == 1:
                raise TimeoutError("read timed out")
            return 200, GOOD
        if k == 2:
            return (500, '{"error": 1}') if n < 3 else (200, GOOD)
        if k == 3:
            return 404, "<html>not found</html>"
        if k == 4:
            return 200, '{"results": [{"name": '
        return 200, '{"results": []}'


def test_retry_loop_pauses_and_limits():
    pauses = []
    script = Script()
    got = [fetch_with_retries(None, f" http://x/?id={rid} ", script, 3, 10, 1.0, pauses.append)
           for rid in range(6)]
    assert [(g[2], g[4]) for g in got] == [(1, "fetched"), (2, "fetched"), (3, "fetched"),
                                          (3, "fallback"), (3, "fallback"), (3, "fallback")]
    assert len(pauses) == 0 + 1 + 2 + 2 + 2 + 2
    assert fetch_with_retries(None, "u", script, 0)[4] == "invalid"
    assert fetch_with_retries(None, "u", script, -1)[2] == 0


def test_requests_that_pause_do_not_hold_up_others(spark):
    import time

    def failing(session, url, timeout_s):
        return 503, ""

    requests = spark.range(300).selectExpr("id as request_id", "concat('http://x/?id=', id) as url").coalesce(1)
    start = time.monotonic()
    rows = fetch_answers(requests, failing, pause_s=1.0, session_factory=lambda: None, concurrency=4).collect()
    # One after another in four threads, the 600 pauses would take 150 s.
    assert 2 <= time.monotonic() - start < 30
    assert [(r.request_id, r.attempts, r.outcome) for r in rows] == [(i, 3, "fallback") for i in range(300)]


class _LostTask(BaseException):
    """Ends the whole task, as a lost executor does (made up for the test)."""


def test_a_task_that_runs_again_fetches_unfinished_chunks_only(spark, scratch, tmp_path, monkeypatch):
    from strandline.sources import http
    calls, broken = str(tmp_path / "calls"), str(tmp_path / "broken")
    monkeypatch.setattr(http, "CHUNK_REQUESTS", 10)
    cloudpickle.register_pickle_by_value(http)

    def fetch(session, url, timeout_s):
        with open(calls, "a") as f:
            f.write(url + "\n")
        if url.endswith("=25") and not os.path.exists(broken):
            open(broken, "w").close()
            raise _LostTask
        return 200, GOOD

    requests = spark.range(40).selectExpr("id as request_id", "concat('http://x/?id=', id) as url").coalesce(1)
    try:
        with pytest.raises(Exception):
            http.fetch_answers(requests, fetch, 0, concurrency=1, chunks=f"{scratch}/chunks").collect()
        first = open(calls).read().split()
        rows = http.fetch_answers(requests, fetch, 0, concurrency=1, chunks=f"{scratch}/chunks").collect()
    finally:
        cloudpickle.unregister_pickle_by_value(http)
    again = open(calls).read().split()[len(first):]
    assert sorted(r.request_id for r in rows) == list(range(40)) and {r.status for r in rows} == {200}
    assert sorted(int(u.split("=")[1]) for u in again) == list(range(20, 40))
