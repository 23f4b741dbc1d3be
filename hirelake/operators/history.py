"""SCD Type 2 history: one row per version of a key, valid from `valid_from` until `valid_to` (null while open).

A version opens when a key first appears and whenever a tracked column changes, using null-safe comparison. Changes
to untracked columns are ignored, so a version keeps its initial values. Keys deleted from the source stay open.

The input `snapshots_df` must have at most one row per key and snapshot, with the snapshot timestamp in `valid_from`.
A key's window partition is therefore bounded by the number of snapshots, however many source rows the key had.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lag,
    lead,
    lit,
    raise_error,
    struct,
    when,
)

from hirelake.functions.columns import timestamp_ntz_literal
from hirelake.functions.keys import change_hash, version_key

# Sentinel effective end timestamp for open versions.
OPEN_END_TS = datetime(9999, 12, 31)


def drop_stale_states(
    snapshots_df: DataFrame, key: str, updated_at_col: str
) -> DataFrame:
    """Drop rows whose key has a later update time in an earlier snapshot. A null update time counts as the latest."""
    window = (
        Window.partitionBy(key)
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    updated_at = coalesce(updated_at_col, timestamp_ntz_literal(datetime.max))
    return (
        snapshots_df.withColumn("_newest", F.max(updated_at).over(window))
        .filter(updated_at == col("_newest"))
        .drop("_newest")
    )


def _versions(
    snapshots_df: DataFrame, tracked_cols: Sequence[str], window: WindowSpec
) -> DataFrame:
    state = struct(*tracked_cols)
    changed_df = snapshots_df.withColumn(
        "_unchanged", state.eqNullSafe(lag(state).over(window))
    ).filter("NOT _unchanged")
    return changed_df.drop("_unchanged").withColumn(
        "valid_to", lead("valid_from").over(window)
    )


def build_history(
    snapshots_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the full history in one pass, with the same result as applying the snapshots in order."""
    return _versions(
        snapshots_df, tracked_cols, Window.partitionBy(key).orderBy("valid_from")
    )


def get_history_before(history_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the history as it was before any snapshot at or after `cutoff` was applied."""
    valid_to_at_cutoff = when(
        col("valid_to") < timestamp_ntz_literal(cutoff), col("valid_to")
    )
    return history_df.filter(
        col("valid_from") < timestamp_ntz_literal(cutoff)
    ).withColumn("valid_to", valid_to_at_cutoff)


def compute_history_changes(
    history_df: DataFrame | None,
    snapshots_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the versions that new snapshots close or open, to be upserted on the key and `valid_from`.

    The job fails if a change is not later than the version it would close, since that would corrupt the history.
    """
    if history_df is None:
        return build_history(snapshots_df, key, tracked_cols)
    open_versions_df = history_df.filter("valid_to IS NULL").select(
        *snapshots_df.columns, lit(False).alias("_new")
    )
    combined_df = open_versions_df.unionByName(
        snapshots_df.withColumn("_new", lit(True))
    )
    versions_df = _versions(
        combined_df, tracked_cols, Window.partitionBy(key).orderBy("_new", "valid_from")
    )
    out_of_order_error = raise_error(
        format_string("a snapshot is not later than the open version of %s", key)
    )
    checked_valid_to = when(
        col("valid_to") <= col("valid_from"), out_of_order_error
    ).otherwise(col("valid_to"))
    return (
        versions_df.filter("_new OR valid_to IS NOT NULL")
        .withColumn("valid_to", checked_valid_to)
        .drop("_new")
    )


def build_scd2_dimension(
    history_df: DataFrame,
    key: str,
    surrogate_key: str,
    attributes: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 dimension with a surrogate key, change hash and effective timestamps for each version."""
    return history_df.select(
        version_key(key, "valid_from").alias(surrogate_key),
        key,
        *attributes,
        change_hash(*tracked_cols).alias("hash_diff"),
        col("valid_from").alias("eff_start_ts"),
        coalesce("valid_to", timestamp_ntz_literal(OPEN_END_TS)).alias("eff_end_ts"),
        isnull("valid_to").alias("is_current"),
    )
