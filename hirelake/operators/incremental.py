"""Compute the rows an incremental run upserts into a target table. `target_df` is None until the table is first written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when, zeroifnull

from hirelake.functions.columns import any_of, timestamp_ntz_literal
from hirelake.sources.scratch import ScratchFolder


def filter_past_high_water_marks(
    df: DataFrame, target_df: DataFrame | None, watermark_cols: Sequence[str]
) -> DataFrame:
    """Keep rows that exceed the target's high-water mark in at least one of `watermark_cols`.

    Keeps every row if the target is missing or empty. The marks are inlined as literals to allow predicate pushdown.
    """
    watermarks = _get_high_water_marks(target_df, watermark_cols)
    return (
        df if watermarks is None else df.filter(_exceeds_high_water_marks(watermarks))
    )


def select_incremental_candidates(
    df: DataFrame,
    target_df: DataFrame | None,
    keys: Sequence[str],
    watermark_cols: Sequence[str],
    scratch: ScratchFolder,
) -> DataFrame:
    """Select the rows needed to find each key's latest row when that row passes `filter_past_high_water_marks`.

    The first of `watermark_cols` must be the update time, which is the primary sort column within a key, with null
    counting as the latest. An update is old if it is at or before the earliest high-water mark. An old update that
    exceeds no mark matters only if it could supersede a late-arriving one, which is old but does exceed a mark.
    The late-arriving keys are materialized so that Spark knows their size: as long as they can be broadcast, the
    already processed rows aren't shuffled.
    """
    watermarks = _get_high_water_marks(target_df, watermark_cols)
    if not watermarks:
        return df
    exceeds_watermark = _exceeds_high_water_marks(watermarks)
    is_old = col(watermark_cols[0]) <= timestamp_ntz_literal(min(watermarks.values()))
    late_keys_df = scratch.keep(
        df.filter(exceeds_watermark & is_old).select(*keys).distinct()
    )
    is_processed = is_old.eqNullSafe(True) & ~exceeds_watermark.eqNullSafe(True)
    reprocess_df = df.filter(is_processed).join(
        late_keys_df,
        [df[key].eqNullSafe(late_keys_df[key]) for key in keys],
        "left_semi",
    )
    return df.filter(~is_processed).unionByName(reprocess_df)


def _get_high_water_marks(
    target_df: DataFrame | None, watermark_cols: Sequence[str]
) -> dict[str, datetime] | None:
    """Return the maximum of each watermark column, omitting all-null ones, or None if the target is missing or empty."""
    if target_df is None:
        return None
    row_count, *max_values = target_df.agg(
        count("*"), *map(F.max, watermark_cols)
    ).first()
    return (
        {
            column: value
            for column, value in zip(watermark_cols, max_values)
            if value is not None
        }
        if row_count
        else None
    )


def _exceeds_high_water_marks(watermarks: Mapping[str, datetime]) -> Column:
    return any_of(
        col(column) > timestamp_ntz_literal(value)
        for column, value in watermarks.items()
    )


def with_previous(
    df: DataFrame,
    target_df: DataFrame | None,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with the `columns` of the matching target row, or null if there is no match.

    Both sides have one row per key, so there is no key skew and a plain join can reuse their existing partitioning.
    """
    existing_df = df.limit(0) if target_df is None else target_df
    previous_df = existing_df.select(*keys, struct(*columns).alias("previous"))
    return df.join(previous_df, list(keys), "left").select(*df.columns, "previous")


def with_merge_action(
    df: DataFrame, target_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Add `merge_action`: 'update' if the key exists in the target, otherwise 'insert'."""
    action = when(isnull("previous"), "insert").otherwise("update")
    return (
        with_previous(df, target_df, keys, keys[-1:])
        .withColumn("merge_action", action)
        .drop("previous")
    )


def filter_newer_than_stored(
    df: DataFrame,
    target_df: DataFrame | None,
    keys: Sequence[str],
    recency: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep rows that have a new key or are newer than their target row by `recency`, with null counting as the latest.

    The `previous` struct holds the superseded row's `recency` columns and `extra_cols`. A redelivered row ties with
    its stored copy and is dropped.
    """

    def build_sort_key(prefix: str) -> Column:
        columns = [col(prefix + name) for name in recency]
        parts = [part for column in columns for part in (column.isNull(), column)]
        return struct(*(part.alias(f"part{index}") for index, part in enumerate(parts)))

    joined_df = with_previous(df, target_df, keys, [*recency, *extra_cols])
    return joined_df.filter(
        isnull("previous") | (build_sort_key("") > build_sort_key("previous."))
    )


def compute_running_totals(
    deltas_df: DataFrame, target_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return updated running totals for the keys in `deltas_df`, treating every non-key column as an additive measure."""
    measure_fields = [field for field in deltas_df.schema if field.name not in keys]
    totals = (
        (col(field.name) + zeroifnull(f"previous.{field.name}"))
        .cast(field.dataType)
        .alias(field.name)
        for field in measure_fields
    )
    return with_previous(
        deltas_df, target_df, keys, [field.name for field in measure_fields]
    ).select(*keys, *totals)
