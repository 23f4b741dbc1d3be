"""Safe type conversions that return null for invalid values instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, upper, when

from hirelake.functions.columns import ColumnOrName, to_column

# Spark's casts also accept '2025-7', a time zone suffix or '1.5f', so validate the format before casting.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _cast_if_matches(text: Column, pattern: str, to: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(to))


def code(text: ColumnOrName) -> Column:
    """Normalize a string to an uppercase code. Only spaces are trimmed; tabs and non-breaking spaces are preserved."""
    return upper(trim(text))


def day(text: ColumnOrName) -> Column:
    """Parse a date in yyyy-MM-dd format, returning null if invalid."""
    return _cast_if_matches(trim(text), _DATE_PATTERN, "date")


def timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    return _cast_if_matches(trim(text), _TIMESTAMP_PATTERN, "timestamp_ntz")


def narrowed(number: ColumnOrName, to: str) -> Column:
    """Downcast a number to type `to`. Decimals are rounded half away from zero; NaN and overflow return null."""
    return to_column(number).try_cast(to)


def real_number(text: ColumnOrName) -> Column:
    """Parse a numeric string, with optional sign and exponent, as a finite double."""
    value = _cast_if_matches(to_column(text), _NUMBER_PATTERN, "double")
    return when(F.abs(value) < math.inf, value)


def whole_number(text: ColumnOrName) -> Column:
    """Parse a numeric string as a bigint, rounding half away from zero.

    The magnitude is checked as a double first to avoid decimal arithmetic on extreme exponents.
    """
    text = to_column(text)
    magnitude = F.abs(_cast_if_matches(text, _NUMBER_PATTERN, "double"))
    return when(magnitude < 0.25, 0).when(
        magnitude < 1e19, text.try_cast("decimal(20,0)").try_cast("bigint")
    )
