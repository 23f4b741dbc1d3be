"""Many-to-one joins, structured so that Spark can always split skewed partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull, lit

from hirelake.sources.scratch import ScratchFolder


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row (or a small, bounded number) per key, keeping the key columns of `df`.

    No join hint is used: Spark broadcasts the lookup table if it is small enough, and otherwise shuffles both sides
    and splits skewed partitions. Skew join optimization applies only if the join introduces both shuffles, not if it
    reuses the partitioning of an aggregation or window on the same key. The first key is therefore joined on its hash,
    which is also faster to look up than a string, and then checked with a range predicate that doesn't become a join key.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    (first_left, first_right), *other_key_pairs = (
        (f"`{left}`", f"`{right}`") for left, right in right_keys.items()
    )
    conditions = [
        f"xxhash64(string({first_left})) = xxhash64(string({first_right}))",
        f"{first_left} <= {first_right} AND {first_left} >= {first_right}",
        *(f"{left} = {right}" for left, right in other_key_pairs),
    ]
    keys_match = expr(" AND ".join(conditions))
    joined_df = df.join(
        lookup_df.withColumnsRenamed(right_keys),
        keys_match if where is None else keys_match & where,
        how,
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*right_keys.values())
    )


def join_range_partitioned(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `right_df` to `left_df` and return the result range-partitioned by `keys`.

    Both sides must have one row per key, and matching is null-safe. A union and window avoid the two shuffles
    that a join followed by a sort would need.
    """
    combined_df = left_df.withColumn("_is_row", lit(True)).unionByName(
        right_df, allowMissingColumns=True
    )
    key_window = Window.partitionBy(*keys)
    right_cols = {
        name: F.max(name).over(key_window)
        for name in right_df.columns
        if name not in keys
    }
    return (
        combined_df.repartitionByRange(*keys)
        .withColumns(right_cols)
        .filter("_is_row")
        .drop("_is_row")
    )


def drop_orphans(df: DataFrame, parent_keys_df: DataFrame) -> DataFrame:
    """Keep rows whose key is among the distinct keys in `parent_keys_df`. Null keys never match."""
    return lookup_join(df, parent_keys_df, parent_keys_df.columns, "left_semi")


def flag_orphans(df: DataFrame, parent_keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, which is true where the key is null or missing from `parent_keys_df`. Parent keys must be distinct."""
    joined_df = lookup_join(
        df, parent_keys_df.withColumn(flag_col, lit(True)), parent_keys_df.columns
    )
    return joined_df.withColumn(flag_col, isnull(flag_col))


def flag_orphans_wide(
    df: DataFrame, parent_keys_by_flag: Mapping[str, DataFrame], scratch: ScratchFolder
) -> DataFrame:
    """Flag orphans like `flag_orphans`, optimized for wide rows that are cheap to rescan.

    `parent_keys_by_flag` maps each flag column to a single-column DataFrame of parent keys.

    Only the distinct keys of `df` are shuffled to join each parent. The unmatched keys are materialized so that Spark
    knows their size: as long as they can be broadcast, the wide rows aren't shuffled, however large the parent is.
    """
    unmatched_by_flag = {
        flag_col: _find_unmatched_keys(df, keys_df)
        for flag_col, keys_df in parent_keys_by_flag.items()
    }
    for flag_col, unmatched_df in scratch.keep_all(unmatched_by_flag).items():
        (key,) = unmatched_df.columns
        df = lookup_join(df, unmatched_df.withColumn(flag_col, lit(True)), [key])
        df = df.withColumn(flag_col, isnotnull(flag_col) | isnull(key))
    return df


def _find_unmatched_keys(df: DataFrame, parent_keys_df: DataFrame) -> DataFrame:
    """Return the distinct non-null keys of `df` that are missing from `parent_keys_df`.

    Uses a left outer join because Spark may push an anti join below the distinct and shuffle every row's key.
    """
    distinct_keys_df = df.select(*parent_keys_df.columns).dropna().distinct()
    joined_df = distinct_keys_df.join(
        parent_keys_df.withColumn("_known", lit(True)), parent_keys_df.columns, "left"
    )
    return joined_df.filter("_known IS NULL").drop("_known")
