"""Attribute-level differences between two versions of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hirelake.functions.columns import as_text, stack


def diff_attributes(
    df: DataFrame, old_struct_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute that differs from the field of the same name in `old_struct_col`.

    Adds the string columns `attribute`, `old_value` and `new_value`. The comparison is null-safe.
    """
    pairs = (
        (lit(attribute), as_text(f"{old_struct_col}.{attribute}"), as_text(attribute))
        for attribute in attributes
    )
    return df.select("*", stack(pairs, "attribute", "old_value", "new_value")).filter(
        "NOT old_value <=> new_value"
    )
