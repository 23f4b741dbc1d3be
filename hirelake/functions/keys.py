"""Surrogate keys and change hashes. Both are pure functions of the data, so no sequence generator is needed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    md5,
    month,
    rpad,
    substring,
    unhex,
    when,
    year,
)

from hirelake.functions.columns import ColumnOrName, as_text

SEPARATOR = "||"


def _md5(parts: list[Column]) -> Column:
    """Hash the delimited parts. Uses concat because concat_ws skips nulls, so ('a', null) and (null, 'a') would collide."""
    separator = lit(SEPARATOR)
    first, *rest = parts
    return md5(concat(first, *(expr for part in rest for expr in (separator, part))))


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 of the columns cast to string, or null if any of them is null."""
    return _md5([as_text(column) for column in columns])


def version_key(key: ColumnOrName, start: ColumnOrName) -> Column:
    """Build an SCD2 surrogate key from the natural key and `start` formatted as yyyy-MM-dd HH:mm:ss.SSSSSS.

    date_format would convert through the session time zone and shift timestamps that fall in a daylight-saving gap.
    """
    start_str = as_text(start)
    seconds = substring(start_str, 1, 19)
    fraction = substring(start_str, 21, 6)
    return surrogate_key(key, concat(seconds, lit("."), rpad(fraction, 6, "0")))


def change_hash(*columns: ColumnOrName) -> Column:
    """Return the MD5 of the columns cast to string, treating nulls as empty strings."""
    empty = lit("")
    return _md5([coalesce(as_text(column), empty) for column in columns])


def key_bytes(column: ColumnOrName) -> Column:
    """Encode a column as a binary join or grouping key. Keys are equal if and only if the string values are.

    Hex-encoded surrogate keys compress poorly in a shuffle, so they are decoded to halve their size.
    """
    key_str = as_text(column)
    decoded = unhex(key_str)
    is_digest = lower(F.hex(decoded)) == key_str
    return when(is_digest, concat(lit(b"d"), decoded)).otherwise(
        concat(lit(b"t"), key_str.cast("binary"))
    )


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + F.day(day)
