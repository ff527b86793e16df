"""Fetching JSON answers from an HTTP endpoint, one request row at a time.

The call itself is I/O, so it runs in Python inside ``mapInPandas``: each task
opens one HTTP session for its partition and makes ``concurrency`` calls at a time. A
request gets at most ``max_attempts`` attempts with a fixed pause between them; while it
pauses, others are called. An
attempt fails on any error: no answer, a status outside 200-299, a body that is not a
JSON object with a non-empty ``results`` array starting with an object. Everything after
the fetch (unwrapping, normalising, falling back) is Spark expressions.

Spark may run a task again, and each action re-runs the plan, so write the fetched
answers out once (``fetch_to``) before using them more than once. Its tasks also keep their
answers in small chunks as they go, so one that runs again fetches only what it had not
finished. The load on the
endpoint is bounded by the tasks that fetch at the same time, times ``concurrency``.

Recorded traffic can stand in for the endpoint (``with_recordings``): the same loop then
makes its calls to each request's recorded exchanges.
"""

from __future__ import annotations

import asyncio
import gzip
import json
import time
import uuid
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from email.message import Message
from hashlib import sha256

import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ATTEMPTS = 3
DEFAULT_TIMEOUT_S = 10
PAUSE_S = 1.0
CONCURRENCY = 64
CHUNK_REQUESTS = 10_000  # a chunk lasts as long as the pauses of one request at least
REDIRECTS = (301, 302, 303, 307, 308)

FETCH_SCHEMA = ("request_id LONG, status INT, body STRING, attempts INT, error STRING, "
                "outcome STRING, failure STRING")

# A fetch function takes (session, url, timeout_s) and returns (status, body text).
Fetch = Callable[[object, str, float], tuple]


def body_text(body: bytes | None, content_type: str | None) -> str | None:
    """The text of a body in the charset that its content type names, UTF-8 if none."""
    if body is None:
        return None
    header = Message()
    header["Content-Type"] = content_type or ""
    try:
        return body.decode(header.get_content_charset("utf-8"), "replace")
    except LookupError:  # a charset that nobody knows
        return body.decode("utf-8", "replace")


def answer_text(body: bytes | None, content_encoding: str | None, content_type: str | None) -> str | None:
    """The text of a recorded body, unpacked if it was sent as gzip; NULL if it can't be."""
    if body is not None and content_encoding == "gzip":
        try:
            body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error):  # an answer, but not a readable one
            return None
    return body_text(body, content_type)


@F.pandas_udf(T.StringType())
def recorded_text(body: pd.Series, content_encoding: pd.Series, content_type: pd.Series) -> pd.Series:
    """``answer_text`` of the recorded exchanges in a table."""
    return pd.Series(map(answer_text, body, content_encoding, content_type), dtype=object)


def requests_fetch(session, url: str, timeout_s: float) -> tuple:
    """GET ``url`` with the ``requests`` library; returns (status code, text)."""
    resp = session.get(url, timeout=timeout_s)
    return resp.status_code, body_text(resp.content, resp.headers.get("Content-Type"))


def requests_session():
    """A session of the ``requests`` library; without that package the job fails."""
    import requests
    return requests.Session()


class Recording:
    """One request's recorded exchanges, answering its attempts in order."""

    def __init__(self, exchanges):
        self.answers = {(e["attempt"], e["hop"]): e for e in ([] if exchanges is None else exchanges)}
        self.attempt = 0


def recorded_fetch(recording: Recording, url: str, timeout_s: float) -> tuple:
    """The next attempt's recorded answer, redirects followed; raises when there is none in time."""
    recording.attempt += 1
    hop = 1
    while True:
        answer = recording.answers.get((recording.attempt, hop))
        if answer is None or answer["status"] is None:
            raise ConnectionError("no response")
        if answer["wait_ms"] > 1000 * timeout_s:
            raise TimeoutError(f"no response within {timeout_s:g} s")
        if answer["status"] not in REDIRECTS or not answer["location"]:
            break
        hop += 1
    return answer["status"], answer_text(answer["body"], answer["content_encoding"], answer["content_type"])


def with_recordings(requests_df: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Requests with ``exchanges``, the few recorded calls of each (attempts times redirects)."""
    calls = exchanges.groupBy("request_id").agg(F.collect_list(F.struct(
        "attempt", "hop", "status", "location", "wait_ms", "content_type", "content_encoding",
        "body")).alias("exchanges"))
    return requests_df.join(calls, "request_id", "left")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def answer_problem(status, body) -> tuple[str, str] | None:
    """None when the answer gives a profile, otherwise its envelope kind and the error."""
    if status is None:
        return "no_response", "no response"
    if not 200 <= int(status) <= 299:
        return "http_error", f"HTTP {status}"
    try:
        doc = json.loads(body, parse_constant=_no_constant)
    except (TypeError, ValueError, RecursionError) as exc:
        return "not_json", f"invalid JSON: {exc}"
    results = doc.get("results") if isinstance(doc, dict) else None
    if not isinstance(results, list):
        return "no_results", "no results"
    if not results:
        return "empty_results", "empty results"
    if not isinstance(results[0], dict):
        return "bad_first", "first result is not an object"
    return None


def attempts_at(session, url: str, fetch: Fetch, max_attempts: int | None = DEFAULT_ATTEMPTS,
                timeout_s: float = DEFAULT_TIMEOUT_S) -> Iterator[tuple | None]:
    """Make one attempt per step: None asks for a pause before the next, a tuple is the result.

    The result is (status, body, attempts, error, outcome, failure); ``failure`` is the
    envelope kind of the last attempt when all failed.
    """
    if max_attempts is None:
        max_attempts = DEFAULT_ATTEMPTS
    if max_attempts < 1:
        yield None, None, 0, "attempt limit below 1", "invalid", None
        return
    problem = None
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = fetch(session, url.strip(), timeout_s)
            problem = answer_problem(status, body)
        except Exception as exc:  # any failure of one attempt: try again
            problem = "no_response", f"{type(exc).__name__}: {exc}"
        if problem is None:
            yield status, body, attempt, None, "fetched", None
            return
        if attempt < max_attempts:
            yield None
    yield None, None, max_attempts, problem[1], "fallback", problem[0]


def fetch_with_retries(session, url: str, fetch: Fetch, max_attempts: int = DEFAULT_ATTEMPTS,
                       timeout_s: float = DEFAULT_TIMEOUT_S, pause_s: float = PAUSE_S,
                       sleep: Callable[[float], None] = time.sleep) -> tuple:
    """The result of ``attempts_at`` for one request."""
    for result in attempts_at(session, url, fetch, max_attempts, timeout_s):
        if result is not None:
            return result
        sleep(pause_s)


async def fetch_together(requests: list[Iterator[tuple | None]], pool: ThreadPoolExecutor,
                         pause_s: float) -> list[tuple]:
    """The results of many ``attempts_at``; a request that pauses holds no thread of ``pool``."""
    loop = asyncio.get_running_loop()

    async def result_of(attempts: Iterator[tuple | None]) -> tuple:
        while (result := await loop.run_in_executor(pool, next, attempts)) is None:
            await asyncio.sleep(pause_s)
        return result

    return await asyncio.gather(*map(result_of, requests))


def kept_chunk(folder: str, part: pd.DataFrame, fetch: Callable[[], pd.DataFrame]) -> pd.DataFrame:
    """The answers to the requests ``part``: those kept in ``folder``, or else fetched and kept.

    A chunk is written under another name and then renamed, so it is whole or not there.
    """
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    requests = part[["request_id", "url"]].to_json(orient="values")
    name = f"{path}/{sha256(requests.encode()).hexdigest()}.parquet"
    if fs.get_file_info(name).type == pyarrow.fs.FileType.File:
        return pq.read_table(name, filesystem=fs).to_pandas()
    answers = fetch()
    fs.create_dir(path, recursive=True)
    unfinished = f"{path}/_{uuid.uuid4().hex}"
    pq.write_table(pa.Table.from_pandas(answers, preserve_index=False), unfinished, filesystem=fs)
    fs.move(unfinished, name)
    return answers


def fetch_answers(requests_df: DataFrame, fetch: Fetch = requests_fetch,
                  pause_s: float = PAUSE_S, session_factory: Callable[[], object] | None = None,
                  concurrency: int = CONCURRENCY, chunks: str | None = None) -> DataFrame:
    """One row per request (``request_id, url``, optional ``max_attempts, timeout_s``).

    Returns ``FETCH_SCHEMA``: the winning status and body, attempts made, the last
    error, the outcome (``fetched``, ``fallback`` or ``invalid``) and, for a fallback, the
    kind of its last answer. Requests that carry recorded ``exchanges`` are answered by
    ``recorded_fetch`` instead of ``fetch``. ``chunks`` is a shared folder in which tasks keep
    the answers to every ``CHUNK_REQUESTS`` requests and find those of an earlier attempt.
    """
    keep = [c for c in ("request_id", "url", "max_attempts", "timeout_s", "exchanges")
            if c in requests_df.columns]
    recorded = "exchanges" in keep
    if session_factory is None:  # only the default fetch needs the package's session
        session_factory = requests_session if fetch is requests_fetch and not recorded else lambda: None

    def given(row, name, default, kind):
        value = getattr(row, name, None)
        return default if value is None or pd.isna(value) else kind(value)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session = session_factory()

        def attempts(row) -> Iterator[tuple | None]:
            target = (Recording(row.exchanges), row.url, recorded_fetch) if recorded else (
                session, row.url, fetch)
            return attempts_at(*target, given(row, "max_attempts", DEFAULT_ATTEMPTS, int),
                               given(row, "timeout_s", DEFAULT_TIMEOUT_S, float))

        with ThreadPoolExecutor(concurrency) as pool:
            def fetched(part: pd.DataFrame) -> pd.DataFrame:
                results = asyncio.run(fetch_together([*map(attempts, part.itertuples(index=False))], pool, pause_s))
                out = [(i, *result) for i, result in zip(part["request_id"], results)]
                return pd.DataFrame(out, columns=[
                    "request_id", "status", "body", "attempts", "error", "outcome", "failure"]).astype(
                        {"status": "Int32", "attempts": "Int32"})

            for pdf in batches:
                for start in range(0, len(pdf), CHUNK_REQUESTS):
                    part = pdf.iloc[start:start + CHUNK_REQUESTS]
                    yield kept_chunk(chunks, part, lambda: fetched(part)) if chunks else fetched(part)
        close = getattr(session, "close", None)
        if close:
            close()

    requests_df = requests_df.select(*keep)
    if chunks:  # the same chunks whenever a task runs again
        requests_df = requests_df.sortWithinPartitions("request_id")
    return requests_df.mapInPandas(run, FETCH_SCHEMA)


def fetch_to(requests_df: DataFrame, folder: str, **kwargs) -> DataFrame:
    """Fetch once, write the answers to ``folder`` and read them back for reuse.

    Finished chunks lie in ``<folder>-chunks``, which can go once the answers are written.
    """
    fetch_answers(requests_df, chunks=f"{folder}-chunks", **kwargs).write.mode("errorifexists").parquet(folder)
    return requests_df.sparkSession.read.parquet(folder)
