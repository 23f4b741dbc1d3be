"""Staging layer: standardize text and parse dates and numbers in the raw tables. No rows are dropped."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trim

from hirelake.entities import Entity
from hirelake.functions.parsing import code, day, narrowed, timestamp

CODE_COLUMNS = (
    "gender",
    "state",
    "hiring_state",
    "segment",
    "status",
    "offer_level",
    "hiring_mode",
    "offer_status",
)
DATE_COLUMNS = (
    "dob",
    "established_date",
    "partner_since",
    "offer_date",
    "expected_join_date",
)
NUMBER_TYPES = {
    "grad_year": "int",
    "cgpa": "decimal(4,2)",
    "offer_line_id": "bigint",
    "ctc_lpa": "decimal(6,2)",
    "monthly_stipend": "decimal(10,2)",
    "is_joined": "int",
}

# A column name has the same meaning in every entity. Unlisted columns are treated as text and only trimmed.
_CONVERSIONS = {
    **dict.fromkeys(CODE_COLUMNS, code),
    **dict.fromkeys(DATE_COLUMNS, day),
    **{
        name: partial(narrowed, to=number_type)
        for name, number_type in NUMBER_TYPES.items()
    },
    "updated_at": timestamp,
}


@cache
def staged_value(column: str) -> Column:
    """Return the expression that standardizes a raw business column. Cached because nearly every plan uses it."""
    return _CONVERSIONS.get(column, trim)(column)


def stage(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Standardize all of the entity's business columns, leaving the lineage columns unchanged."""
    return raw_df.withColumns(
        {column: staged_value(column) for column in entity.fields.names}
    )
