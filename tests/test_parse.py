import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strandline.functions.json import (
    decode_value, encode_user_value, parse_user_value, parse_user_value_with_corrupt, user_fields,
)
from strandline.schemas import USER_COLUMNS, USER_SCHEMA

# Message payloads made up for the test, including deliberately broken ones.
CASES = [
    (b'{"name":"a","x":1}', {"name": "a"}, False),
    (b'{"name":"a","latitude":7}', {"name": "a", "latitude": 7.0}, False),
    (b'{"name":"a","latitude":"1.5","zip":"z"}', {"name": "a", "zip": "z"}, True),
    (b'{"zip":123456789012345678901234567890123456789}',
     {"zip": "123456789012345678901234567890123456789"}, False),
    (b'{"latitude":NaN}', {"latitude": float("nan")}, False),
    (b'{"latitude":"NaN"}', {"latitude": float("nan")}, False),
    (b'{"name":"a","name":"b"}', {"name": "b"}, False),
    (b'{"name":{"f":1},"zip":7}', {"name": '{"f":1}', "zip": "7"}, False),
    (b"{'name':'a'}", {"name": "a"}, False),
    (b'{"name":"a"} junk', {"name": "a"}, False),
    (b'{"NAME":"a"}', {}, False),
    (b"{}", {}, False),
    (b"nope", {}, True),
    (b"null", {}, True),
    (b'{"name":"a","zip":', {}, True),
    (b'[{"name":"a"}]', {}, True),
    (b'{"name":"a\xff"}', {}, True),
    (b"", {}, False),
    (None, {}, False),
]


def _rows(spark):
    return spark.createDataFrame([(bytearray(v) if v is not None else None,) for v, _, _ in CASES],
                                 "value binary")


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_parse_cases(spark):
    got = _rows(spark).select(parse_user_value(F.col("value")).alias("u")).select(
        *user_fields(F.col("u"))).collect()
    for (value, want, _), row in zip(CASES, got):
        for c in USER_COLUMNS:
            assert _eq(row[c], want.get(c)), (value, c, row[c])


def test_corrupt_record_flags(spark):
    got = _rows(spark).select(parse_user_value_with_corrupt(F.col("value")).alias("u")).select(
        "u.*").collect()
    for (value, _, corrupt), row in zip(CASES, got):
        assert (row["_corrupt_record"] is not None) == corrupt, value


def test_decode_never_fails(spark):
    got = _rows(spark).select(decode_value(F.col("value")).alias("t")).collect()
    assert got[-1].t is None and got[-2].t == ""
    assert "�" in got[-3].t


_texts = st.one_of(st.none(), st.text(max_size=20))
_doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(_texts, _texts, _texts, _texts, _texts, _texts, _doubles, _doubles,
                          _texts), min_size=1, max_size=20))
def test_encode_parse_round_trip(spark, rows):
    df = spark.createDataFrame(rows, USER_SCHEMA)
    back = df.select(*USER_COLUMNS, encode_user_value(*USER_COLUMNS).alias("v")).select(
        *USER_COLUMNS, parse_user_value(F.col("v")).alias("p")).collect()
    for r in back:
        for c in USER_COLUMNS:
            assert _eq(r[c], r["p"][c]), (c, r[c], r["p"][c])
