"""Rates and means without intermediate rounding error, distinct-count sketches and value bucketing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    count_if,
    hll_sketch_agg,
    try_divide,
    when,
    xxhash64,
)

from hirelake.functions.columns import ColumnOrName, first_match, to_column

# 2^14 HLL registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_BITS = 14


def _safe_divide(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an amount with two decimal places by a count, returning null if the count is zero.

    The casts give the quotient a scale of 18, which avoids false rounding ties for counts below 10^15.
    Spark's avg keeps only six decimal places, so double rounding can be off by 0.01 on large groups.
    """
    return try_divide(
        to_column(amount).cast("decimal(22,2)"), to_column(count).cast("decimal(15,0)")
    )


def ratio(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return amount / count, rounded half away from zero to two decimal places."""
    return _safe_divide(amount, count).cast("decimal(18,2)")


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return 100 * part / whole, rounded half away from zero to two decimal places."""
    return ratio(to_column(part) * 100, whole)


def percent_half_even(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return 100 * part / whole, rounded half to even to one decimal place."""
    return bround(_safe_divide(to_column(part) * 100, whole), 1).cast("decimal(18,1)")


def total(amount: ColumnOrName) -> Column:
    """Sum amounts that fit in decimal(8,2), the highest precision that Spark sums as 64-bit integers."""
    return F.sum(to_column(amount).cast("decimal(8,2)"))


def mean(amount: ColumnOrName) -> Column:
    """Compute the exact mean of amounts that fit in decimal(8,2), rounded half away from zero to two decimal places."""
    return ratio(total(amount), F.count(amount))


def count_flagged(flag: ColumnOrName) -> Column:
    """Count the rows where `flag` is 1."""
    return count_if(to_column(flag) == 1)


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into a mergeable HLL sketch. Values are hashed so that empty strings are counted."""
    value = to_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def band(
    value: ColumnOrName, lower_bounds: Sequence[tuple[int, str]], otherwise: str
) -> Column:
    """Return the label of the first bucket where value >= bound. `lower_bounds` must be in descending order."""
    value = to_column(value)
    return first_match(
        (value >= bound, label) for bound, label in lower_bounds
    ).otherwise(otherwise)
