"""Parsing of ids and numbers typed by users.

Everything here is a Column expression, so parsing stays inside whole-stage
code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest id the service issues: ids are 32-bit signed integers.
INT32_MAX = 2147483647

# Blanks are spaces and tabs.
_BLANKS = "[ \t]"
# \\z is the very end; $ would also match before a final line break.
_DIGITS = "^[0-9]+\\z"
# A decimal number as users type it: optional sign, digits, optional fraction.
_DECIMAL = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(c, f"^{_BLANKS}+|{_BLANKS}+\\z", "")


def is_blank(c: Column) -> Column:
    """True for null, empty or blanks-only text."""
    return c.isNull() | F.regexp_like(c, F.lit(f"^{_BLANKS}*\\z"))


def digits_id_value(c: Column) -> Column:
    """The id written as ASCII digits only, as BIGINT, or null.

    Null unless the text is one or more ASCII digits (no blanks, signs, points
    or other digit scripts) whose value is at most ``INT32_MAX``.
    """
    ok = F.regexp_like(c, F.lit(_DIGITS))
    value = c.try_cast("decimal(38,0)")
    return F.when(ok & (value <= F.lit(INT32_MAX)), value.cast("bigint"))


def decimal_text_value(c: Column) -> Column:
    """The finite decimal number written in ``c`` as DOUBLE, or null.

    'NaN', 'inf', '4,5', 'five', exponents and empty text give null.
    """
    ok = F.regexp_like(c, F.lit(_DECIMAL))
    value = c.try_cast("double")
    return F.when(ok & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
