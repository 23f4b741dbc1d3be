"""State intervals (gaps and islands): runs of consecutive rows in which a key has the same state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
)


def compute_state_intervals(
    df: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    time: str,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per state interval. The input must be unique and non-null on (keys, time, tiebreak_cols).

    The output has the key and state columns, `started_at`, `row_count` and `is_first`, plus the next interval's
    start time as `ended_at` and its state as the `next_state` struct (both null for a key's last interval).

    To avoid processing a hot key's entire history in one task, the rows are evenly range-partitioned and intervals
    are computed within each partition. Only a key's first and last interval in a partition can cross a boundary, so
    those two are merged across partitions while the rest stay grouped by their original partition.
    """
    order_cols = [time, *tiebreak_cols]
    partitioned_df = df.select(*keys, *order_cols, *state_cols).repartitionByRange(
        *keys, *order_cols
    )
    single_row_intervals_df = partitioned_df.select(
        *keys,
        spark_partition_id().alias("_slice"),
        struct(*order_cols).alias("_start"),
        struct(*state_cols).alias("_state"),
        lit(1).alias("row_count"),
        lit(None).alias("ended_at"),
        lit(None).alias("next_state"),
    )
    local_intervals_df = _merge_adjacent_intervals(single_row_intervals_df, keys, time)
    regrouped_df = local_intervals_df.withColumn(
        "_slice", expr("if(is_first OR ended_at IS NULL, NULL, _slice)")
    )
    return _merge_adjacent_intervals(regrouped_df, keys, time).selectExpr(
        *keys,
        "_state.*",
        f"_start.`{time}` AS started_at",
        "row_count",
        "is_first AND _slice IS NULL AS is_first",
        "ended_at",
        "next_state",
    )


def _merge_adjacent_intervals(
    intervals_df: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Merge adjacent intervals with the same state per key and `_slice`. Intervals with `ended_at` set are not extended."""
    window = Window.partitionBy(*keys, "_slice").orderBy("_start")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = col("_state")
    has_ended = isnotnull("ended_at")
    flagged_df = intervals_df.withColumns(
        {
            "_opens": lag("ended_at").over(window).isNotNull()
            | ~state.eqNullSafe(lag(state).over(window)),
            "_closes": has_ended | ~state.eqNullSafe(lead(state).over(window)),
            "_rows_so_far": F.sum("row_count").over(running_window),
            "ended_at": coalesce("ended_at", lead(f"_start.{time}").over(window)),
            "next_state": coalesce("next_state", lead(state).over(window)),
        }
    )
    interval_start = expr(
        "if(_opens, struct(_start, _rows_so_far - row_count AS rows_before), NULL)"
    )
    end_rows_df = flagged_df.withColumn(
        "_opening", last(interval_start, ignorenulls=True).over(running_window)
    ).filter("_closes")
    return end_rows_df.selectExpr(
        *keys,
        "_slice",
        "_opening._start",
        "_state",
        "_rows_so_far - _opening.rows_before AS row_count",
        "_opening.rows_before = 0 AS is_first",
        "ended_at",
        "next_state",
    )
