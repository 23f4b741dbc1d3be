"""Small helpers for writing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

type ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. F.lit would interpret the value in the driver's local time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.or_, map(to_column, conditions), lit(False))


def all_of(conditions: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.and_, map(to_column, conditions), lit(True))


def as_text(value: ColumnOrName) -> Column:
    return to_column(value).cast("string")


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs. Chain `.otherwise` for a default."""
    first_case, *other_cases = cases
    return reduce(lambda acc, case: acc.when(*case), other_cases, when(*first_case))


def stack(rows: Iterable[Iterable[ColumnOrName]], *column_names: str) -> Column:
    """Unpivot each input row into `rows`, with output columns named `column_names`."""
    rows = list(rows)
    return F.stack(lit(len(rows)), *(value for row in rows for value in row)).alias(
        *column_names
    )
