"""Message payloads: decoding bytes, parsing user records and encoding them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strandline.schemas import USER_COLUMNS, USER_SCHEMA

CORRUPT_COLUMN = "_corrupt_record"


def raw_text(value: Column) -> Column:
    """Bytes reinterpreted as text without validation (invalid UTF-8 kept as is)."""
    return value.cast("string")


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8; NULL for a NULL value."""
    return F.call_function("is_valid_utf8", raw_text(value))


def decode_value(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid sequences become U+FFFD, never an error."""
    return F.call_function("make_valid_utf8", raw_text(value))


def parse_user_json(text: Column, schema: T.StructType = USER_SCHEMA) -> Column:
    """Parse JSON text permissively into a user struct.

    Keys match case-sensitively and the last of a repeated key wins. A field of the
    wrong type is NULL while its neighbours survive. Text that is not one JSON object
    gives a NULL struct, so every field reads as NULL.
    """
    return F.from_json(text, schema)


def parse_user_value(value: Column, schema: T.StructType = USER_SCHEMA) -> Column:
    """Parse message bytes into a user struct; undecodable bytes give NULL."""
    text = raw_text(value)
    return parse_user_json(F.when(is_valid_utf8(value), text), schema)


def user_fields(struct: Column, columns=USER_COLUMNS) -> list[Column]:
    """The fields of a parsed user struct as top-level columns."""
    return [struct.getField(c).alias(c) for c in columns]


def parse_user_value_with_corrupt(value: Column) -> Column:
    """Parse message bytes, adding the text of any record that did not parse cleanly.

    The struct gains ``_corrupt_record``: the decoded text when the value is not one
    JSON object or a field held a value its type rejects, NULL otherwise and for
    empty or NULL values.
    """
    schema = T.StructType(USER_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    text = raw_text(value)
    valid = is_valid_utf8(value)
    parsed = F.from_json(F.when(valid, text), schema,
                         {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    corrupt = (F.when(value.isNull() | (F.length(value) == 0), F.lit(None).cast("string"))
               .when(~valid, decode_value(value))
               .when(parsed.isNull(), text)
               .otherwise(parsed.getField(CORRUPT_COLUMN)))
    return F.struct(*user_fields(parsed), corrupt.alias(CORRUPT_COLUMN))


def encode_user_json(*columns: Column | str) -> Column:
    """One JSON object per row with the nine user fields, NULL written as null."""
    cols = columns or USER_COLUMNS
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_user_value(*columns: Column | str) -> Column:
    """UTF-8 JSON bytes of the user record, as a message value."""
    return encode_user_json(*columns).cast("binary")


# A marker appended after the text when checking it is exactly one JSON value.
_END_MARK = "~strandline:end-of-text~"


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once per row.

    Spark inlines column aliases when it pushes filters down, so an intermediate
    result used several times would be recomputed at every use. Binding
    it as a lambda variable keeps it one evaluation wherever the expression goes.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def strict_json(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one strict JSON value, else NULL.

    ``try_parse_json`` rejects single quotes and bare NaN but ignores text after the
    first value. Wrapping the text as ``[text,"<mark>"]`` and requiring a two-element
    array ending in the mark rejects trailing text too, because the mark cannot be
    reached unless the whole text was consumed as one value. Text containing the mark
    is rejected. The text is parsed once.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _END_MARK + '"]')))

    def check(w):
        def pick(items):
            ok = ((F.size(items) == 2)
                  & (F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARK)))
            return F.when(ok, F.element_at(items, 1))
        return let(F.try_variant_get(w, "$", "array<variant>"), pick)
    return F.when(F.instr(text, _END_MARK) == 0, let(wrapped, check))


def with_strict_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the text column as strict JSON (``strict_json``)."""
    return df.withColumn(out, strict_json(F.col(text)))


def variant_kind(v: Column) -> Column:
    """The JSON type of a VARIANT: OBJECT, ARRAY, NULL for JSON null, or a scalar type."""
    def kind_of(x):
        kind = F.schema_of_variant(x)
        return (F.when(x.isNull(), F.lit(None).cast("string"))
                .when(F.is_variant_null(x), F.lit("NULL"))
                .when(kind.startswith("OBJECT"), F.lit("OBJECT"))
                .when(kind.startswith("ARRAY"), F.lit("ARRAY"))
                .otherwise(kind))
    return let(v, kind_of)


def allow_duplicate_json_keys(spark) -> None:
    """Let VARIANT parsing accept objects that repeat a key (the last value wins).

    RFC 8259 allows repeated names, and Python's parser accepts them, so the strict
    checks here do too.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json_object_text(text: Column) -> Column:
    """True when the text parses, under the permissive user-record rules, as one object.

    A schema of one text field rejects no value type, so the corrupt-record column
    is filled only when the text is not an object at all (null, arrays, truncated
    text). Single quotes and text after the object are tolerated, as when parsing.
    """
    probe = F.from_json(text, "_probe STRING, _corrupt_record STRING",
                        {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    return text.isNotNull() & probe.getField(CORRUPT_COLUMN).isNull()
