"""Schemas shared by the producer and the landing side."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a user record, in their published and landed order.
USER_COLUMNS = ("name", "gender", "address", "city", "nation", "zip",
                "latitude", "longitude", "email")

USER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("nation", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("email", T.StringType()),
])

# A raw nested profile as an API returns it. Every leaf is read as text so that
# numbers and strings (postcodes, house numbers) arrive in one form.
PROFILE_SCHEMA = T.StructType([
    T.StructField("gender", T.StringType()),
    T.StructField("name", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
    ])),
    T.StructField("location", T.StructType([
        T.StructField("street", T.StructType([
            T.StructField("number", T.StringType()),
            T.StructField("name", T.StringType()),
        ])),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("coordinates", T.StructType([
            T.StructField("latitude", T.StringType()),
            T.StructField("longitude", T.StringType()),
        ])),
    ])),
    T.StructField("email", T.StringType()),
    T.StructField("login", T.StructType([T.StructField("uuid", T.StringType())])),
])

# An API answer: only the results array is used.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(PROFILE_SCHEMA)),
])

# The columns a Kafka source returns for each message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The ten leaves a profile must carry, in reporting order.
REQUIRED_PATHS = (
    "name.title", "name.first", "name.last",
    "location.street.number", "location.street.name",
    "location.city", "location.country", "location.postcode",
    "location.coordinates.latitude", "location.coordinates.longitude",
)

DEFAULT_TOPIC = "user_profiles"

# Timestamp text with microseconds, used when timestamps go through JSON files.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
