"""Consecutive row numbers within groups of any size, without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from hirelake.functions.columns import ColumnOrName
from hirelake.operators.joins import lookup_join
from hirelake.sources.scratch import ScratchFolder


def add_row_numbers_by_chunk(
    df: DataFrame,
    chunk_cols: Sequence[str],
    group_expr: Column,
    order_by: Sequence[ColumnOrName],
    scratch: ScratchFolder,
    condition: Column | None = None,
    group_names_df: DataFrame | None = None,
) -> DataFrame:
    """Add `group` and a 1-based `position` within the group to rows that are already sorted within chunks.

    `chunk_cols` identify a run of consecutive rows in one partition, such as a file split. `group_expr` and
    `order_by` are expressions over those columns. Rows that don't satisfy `condition` get a null position. Groups
    listed in `group_names_df` as (group, name) are renamed in the output.

    Each task numbers its own rows, and only one summary row per chunk goes through a window to compute the offsets.
    The rows are materialized first so that both consumers see the same counters even if an executor is lost.
    """
    # The counter increments only when evaluated, so skipped rows leave no gaps.
    counter = monotonically_increasing_id()
    indexed_df = scratch.keep(
        df.withColumn(
            "_counter", counter if condition is None else when(condition, counter)
        )
    )
    running_window = (
        Window.partitionBy("group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = (
        indexed_df.groupBy(*chunk_cols)
        .agg(count("_counter").alias("_size"), F.max("_counter").alias("_last"))
        .withColumn("group", group_expr)
        .select(
            *chunk_cols,
            "group",
            (F.sum("_size").over(running_window) - col("_last")).alias("_offset"),
        )
    )
    if group_names_df is not None:
        offsets_df = (
            offsets_df.join(group_names_df, "group", "left")
            .withColumn("group", coalesce("name", "group"))
            .drop("name")
        )
    # Materialize the offsets so that Spark knows their size and can broadcast them before it starts shuffling the rows.
    joined_df = lookup_join(indexed_df, scratch.keep(offsets_df), chunk_cols, "inner")
    return joined_df.withColumn("position", col("_counter") + col("_offset")).drop(
        "_counter", "_offset"
    )


def add_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[str], scratch: ScratchFolder
) -> DataFrame:
    """Add a 1-based `position` within each group, ascending by `order_by`. `group_col` must not contain nulls."""
    sorted_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    chunked_df = sorted_df.withColumn("_slice", spark_partition_id())
    return add_row_numbers_by_chunk(
        chunked_df, ["_slice", group_col], col(group_col), ["_slice"], scratch
    ).drop("_slice", "group")
