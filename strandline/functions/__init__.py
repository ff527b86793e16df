"""Column -> Column building blocks."""

from strandline.functions.json import (
    decode_value, encode_user_json, encode_user_value, is_valid_utf8, parse_user_json,
    parse_user_value, parse_user_value_with_corrupt, user_fields, variant_kind, with_strict_json,
)
from strandline.functions.lenient import lenient_double
from strandline.functions.pseudonym import hex128_to_decimal, hmac_sha256_hex, md5_decimal
from strandline.functions.text import (
    display_name, email_domain, email_key, street_address, strip_space,
)

__all__ = [
    "decode_value", "encode_user_value", "is_valid_utf8",
    "parse_user_json", "parse_user_value", "parse_user_value_with_corrupt", "with_strict_json",
    "user_fields", "variant_kind", "lenient_double", "hex128_to_decimal", "hmac_sha256_hex",
    "md5_decimal", "display_name", "email_domain", "email_key", "street_address",
    "strip_space",
]
