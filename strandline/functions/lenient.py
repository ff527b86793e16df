"""Lenient text-to-double casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strandline.functions.text import strip_space

# The number forms accepted: optional sign, ASCII digits with single underscores
# between them, an optional fraction and exponent, or inf, infinity and nan in any
# case. Surrounding white space is removed first.
NUMBER_PATTERN = (
    r"(?i)^[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?"
    r"|inf(inity)?|nan)$"
)


def lenient_double(text: Column) -> Column:
    """Parse text as a double, giving NULL for anything that is not a number.

    A bare ``try_cast`` accepts Java-only forms such as ``1d`` or ``0x1p3`` and rejects
    underscores and a signed ``nan``, so the text is checked against
    ``NUMBER_PATTERN`` first and then cleaned. There is no range check.
    """
    text = strip_space(text)
    cleaned = F.regexp_replace(F.replace(text, F.lit("_"), F.lit("")),
                               r"(?i)^[+-](nan)$", "$1")
    return F.when(text.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))
