"""Recorded API answers: classifying envelopes and unwrapping the first profile.

The envelope is parsed once into a VARIANT per answer, and every later test reads
that one value, so a body is never parsed twice for one decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.json import allow_duplicate_json_keys, let, strict_json, variant_kind
from strandline.schemas import RESPONSE_SCHEMA

# Envelope kinds, in the order the rules are tested.
ENVELOPE_KINDS = ("no_response", "http_error", "not_json", "no_results",
                  "empty_results", "bad_first", "ok")


def is_success_status(status: Column) -> Column:
    return status.between(200, 299)


def results_array(body: Column) -> Column:
    """The ``results`` array (VARIANT elements) of a strict JSON object body, else NULL."""
    def results_of(v):
        return F.when(variant_kind(v) == "OBJECT",
                      F.try_variant_get(v, "$.results", "array<variant>"))
    return let(strict_json(body), results_of)


def envelope_kind(status: Column, body: Column) -> Column:
    """Why an answer can or cannot give a profile, as one of ``ENVELOPE_KINDS``.

    The body is parsed once; each intermediate is bound once (``let``), so the
    expression stays small wherever Spark moves it.
    """
    def classify(v):
        def from_results(results):
            return (F.when(results.isNull(), F.lit("no_results"))
                    .when(F.size(results) == 0, F.lit("empty_results"))
                    .when(variant_kind(F.element_at(results, 1)) != "OBJECT", F.lit("bad_first"))
                    .otherwise(F.lit("ok")))
        results = F.when(variant_kind(v) == "OBJECT",
                         F.try_variant_get(v, "$.results", "array<variant>"))
        return F.when(v.isNull(), F.lit("not_json")).otherwise(let(results, from_results))
    return (F.when(status.isNull(), F.lit("no_response"))
            .when(~is_success_status(status), F.lit("http_error"))
            .otherwise(let(strict_json(body), classify)))


def with_envelope_kind(df: DataFrame, status: str = "http_status", body: str = "body",
                       out: str = "kind") -> DataFrame:
    """Add ``out``: the envelope kind of each answer."""
    allow_duplicate_json_keys(df.sparkSession)
    return df.withColumn(out, envelope_kind(F.col(status), F.col(body)))


def usable_answers(df: DataFrame, status: str = "http_status", body: str = "body") -> DataFrame:
    """Keep answers that are 2xx JSON objects whose results start with an object."""
    allow_duplicate_json_keys(df.sparkSession)
    return df.where(envelope_kind(F.col(status), F.col(body)) == "ok")


def with_result_count(df: DataFrame, body: str = "body", out: str = "result_count") -> DataFrame:
    """Add ``out``: the results array length of a strict JSON object body, else NULL."""
    allow_duplicate_json_keys(df.sparkSession)
    return df.withColumn(out, F.size(results_array(F.col(body))))


def first_result(body: Column) -> Column:
    """The first profile of an answer body as a ``PROFILE_SCHEMA`` struct.

    Parsing is permissive per field, so a wrongly typed leaf is NULL while its
    neighbours survive. JSON numbers in text leaves keep their digits. Select it
    into a column of its own before reading its leaves.
    """
    return F.get(F.from_json(body, RESPONSE_SCHEMA).getField("results"), 0)
