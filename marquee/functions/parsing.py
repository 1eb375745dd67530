"""Typed values from text fields, NULL when the text is not a valid number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding white space, an optional minus sign and ASCII digits.
_WHOLE = r"^\s*(-?[0-9]+)\s*$"
# A decimal number: digits with an optional fraction, or a bare fraction.
_DECIMAL = r"^\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def whole_number(text: Column, sql_type: str = "bigint") -> Column:
    """The whole number in ``text`` as ``sql_type``; NULL unless the text is
    only digits with an optional minus sign (white space around allowed) and
    the value fits the type."""
    digits = F.regexp_extract(text, _WHOLE, 1)
    return F.when(digits != "", digits.try_cast(sql_type))


def decimal_number(text: Column) -> Column:
    """The decimal number in ``text`` as a double; NULL when it is not one."""
    digits = F.regexp_extract(text, _DECIMAL, 1)
    return F.when(digits != "", digits.try_cast("double"))

