"""Top-N selection, per key or across a table, and deduplication to the latest record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc_nulls_first,
    isnull,
    row_number,
    xxhash64,
)

# Keys with more rows than this are treated as hot. The threshold affects only performance, never the result.
CROWDED_ROWS = 100_000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle (WindowGroupLimit). Each input task emits at most
    `count` rows per key, so a hot key's full set of rows is never shuffled to a single task.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(key_window)).filter(
        col(rank_col) <= count
    )


def top(
    df: DataFrame, order_by: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the first `count` rows overall, numbered from 1. Each task emits only its local top `count` rows."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def _newest_first(recency: Sequence[str]) -> list[Column]:
    return [desc_nulls_first(column) for column in recency]


def keep_newest(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by the `recency` columns, with null counting as the latest."""
    return top_n_per_key(df, keys, _newest_first(recency), 1, "_position").drop(
        "_position"
    )


def newest_per_time(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str], time: str
) -> DataFrame:
    """Return the latest row per key and `time`, partitioned by key only so that a later window on the key needs no shuffle.

    Hot keys are deduplicated before repartitioning to avoid sending all their rows to one task. Detecting them
    requires a count per key, which collects at most one hash per CROWDED_ROWS input rows.
    """
    key_hash = xxhash64(*keys)
    hot_keys_df = df.groupBy(*keys).count().filter(col("count") > CROWDED_ROWS)
    is_hot_key = array_contains(
        hot_keys_df.agg(collect_list(key_hash)).scalar(), key_hash
    )
    reduced_df = keep_newest(df.filter(is_hot_key), [*keys, time], recency).unionByName(
        df.filter(~is_hot_key)
    )
    return keep_newest(reduced_df.repartition(*keys), [*keys, time], recency)


def newest_over_time(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str], since: str, until: str
) -> DataFrame:
    """Return every row that `keep_newest` would pick at some point in time, with each row visible from its `since` time.

    Adds the `until` column: the time a newer row supersedes it, or null if none does. A key's window partition
    holds one row per distinct time, however many input rows the key has.
    """
    candidates_df = newest_per_time(df, keys, recency, since)
    newer_rows_window = (
        Window.partitionBy(*keys)
        .orderBy(*_newest_first(recency))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = candidates_df.withColumn(until, F.min(since).over(newer_rows_window))
    return intervals_df.filter(isnull(until) | (col(since) < col(until)))
