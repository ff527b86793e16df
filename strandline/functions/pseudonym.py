"""Postcode pseudonyms.

The pseudonym of a value is the MD5 digest of its UTF-8 text read as an unsigned
128-bit big-endian integer and written in decimal. It is an unsalted hash that anyone
can reverse by hashing candidate postcodes, not encryption; ``hmac_sha256_hex`` gives
a keyed replacement.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# 2**64 = 18 * 10**18 + 446744073709551616: splitting the high half this way keeps
# every intermediate value inside DECIMAL(38, 0).
_TWO64_LOW = Decimal(446744073709551616)
_TWO64_HIGH = Decimal(18)
_TEN18 = Decimal(10**18)


def hex128_to_decimal(hex_digest: Column) -> Column:
    """Write a 32-digit hex string as an unsigned decimal integer without leading zeros.

    Spark has no 128-bit integer and ``conv`` stops at 64 bits, so each 16-digit half
    becomes a DECIMAL(20, 0) and the two are combined in base 10**18.
    """
    hi = F.conv(F.substring(hex_digest, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(hex_digest, 17, 16), 16, 10).cast("decimal(20,0)")
    t = hi * F.lit(_TWO64_LOW) + lo
    lower = (t % F.lit(_TEN18)).cast("decimal(18,0)")
    # (t - lower) is a multiple of 10**18, so this division is exact.
    upper = (hi * F.lit(_TWO64_HIGH)
             + ((t - lower) / F.lit(_TEN18)).cast("decimal(38,0)")).cast("decimal(38,0)")
    return (F.when(hex_digest.isNull(), F.lit(None).cast("string"))
            .when(upper == 0, lower.cast("string"))
            .otherwise(F.concat(upper.cast("string"),
                                F.lpad(lower.cast("string"), 18, "0"))))


def md5_decimal(value: Column) -> Column:
    """MD5 pseudonym of a text column; NULL stays NULL, the empty string is hashed."""
    return hex128_to_decimal(F.md5(value.cast("string")))


def md5_decimal_py(value: str) -> str:
    """The same pseudonym for one driver-side value, for tests and audits."""
    return str(int(hashlib.md5(value.encode("utf-8")).hexdigest(), 16))


def hmac_sha256_hex(value: Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA256 of a text column's UTF-8 bytes under ``secret``.

    Built from two SHA-256 calls on JVM-side binaries (RFC 2104), so it stays inside
    code generation. The padded keys are read from a one-row table, so neither they nor
    the secret appear in a plan, an explanation or an event log.
    """
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\0")
    pads = SparkSession.active().createDataFrame(
        [(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))], "inner BINARY, outer BINARY")
    inner_pad, outer_pad = pads.select("inner").scalar(), pads.select("outer").scalar()
    inner = F.unhex(F.sha2(F.concat(inner_pad, value.cast("binary")), 256))
    return F.sha2(F.concat(outer_pad, inner), 256)
