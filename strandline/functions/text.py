"""Text building blocks of a user record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(title: Column, first: Column, last: Column) -> Column:
    """``<title>. <first> <last>``; every title gets the dot and NULL parts give NULL."""
    return F.concat(title, F.lit(". "), first, F.lit(" "), last)


def street_address(number: Column, street: Column) -> Column:
    """``<number>, <street>``, both parts as given; a NULL part gives NULL."""
    return F.concat(number, F.lit(", "), street)


def strip_space(text: Column) -> Column:
    """Remove white space (Unicode included) at both ends."""
    return F.regexp_replace(text, r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def email_key(email: Column) -> Column:
    """Normalised e-mail: stripped and lower-cased; empty results become NULL."""
    key = F.lower(strip_space(email))
    return F.when(key != "", key)


def email_domain(email: Column) -> Column:
    """Text after the last ``@`` of a normalised address, NULL without one."""
    key = F.lower(strip_space(email))
    return F.when(key.contains("@"), F.substring_index(key, "@", -1))
