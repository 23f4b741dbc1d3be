"""Exact medians and distinct counts for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, percentile, when

from hirelake.functions.measures import ratio, total


def summarize(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    additive_aggs: Mapping[str, Column],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Compute the exact `mean`, `median`, `least` and `greatest` per group of an amount with two decimal places.

    `additive_aggs` maps output names to extra additive aggregates, such as counts and sums. `distinct_cols` maps output
    names to the columns whose distinct values are counted. If `group_cols` is empty, the result has exactly one row.

    The input is scanned once and reduced to a histogram, with partial aggregation before each shuffle. A task then
    handles one row per distinct amount in a group, which is bounded by the data type regardless of group size: one
    million for a positive decimal(6,2). If `distinct_cols` is empty, the histogram inside Spark's percentile aggregate
    is used instead, so the grouping columns are shuffled once per task rather than twice per amount.
    """
    additive_aggs = {
        "_weight": count(amount_col),
        "_total": total(amount_col),
        **additive_aggs,
    }
    if distinct_cols:
        df, median = _with_median(
            _build_histogram(df, group_cols, amount_col, additive_aggs, distinct_cols),
            group_cols,
            amount_col,
        )
        additive_aggs = {name: F.sum(name) for name in (*additive_aggs, *distinct_cols)}
    else:
        median = _weighted_median(amount_col, lit(1))
    summary_df = df.groupBy(*group_cols).agg(
        *(aggregate.alias(name) for name, aggregate in additive_aggs.items()),
        median.alias("median"),
        F.min(amount_col).alias("least"),
        F.max(amount_col).alias("greatest"),
    )
    return summary_df.withColumn("mean", ratio("_total", "_weight")).drop(
        "_total", "_weight"
    )


def _weighted_median(amount_col: str, weight: Column) -> Column:
    """Return an aggregate for the exact median of a two-decimal amount, using `weight` as each row's frequency."""
    cents = (col(amount_col) * 100).cast("bigint")
    return ratio(percentile(cents, 0.5, weight), lit(100))


def _with_median(
    histogram_df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> tuple[DataFrame, Column]:
    """Return the histogram, with a helper column if needed, and the aggregate that computes each group's median."""
    if group_cols:
        window = Window.partitionBy(*group_cols).orderBy(amount_col)
        cumulative_weight = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total_weight = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        histogram_df = histogram_df.withColumn(
            "_past_middle", cumulative_weight * 2 - total_weight
        )
        lower_median = F.min(when(col("_past_middle") >= 0, col(amount_col)))
        upper_median = F.min(when(col("_past_middle") > 0, col(amount_col)))
        return histogram_df, ratio(lower_median + upper_median, lit(2))
    return histogram_df, _weighted_median(amount_col, col("_weight"))


def _build_histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    additive_aggs: Mapping[str, Column],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Return one row per group and amount, with partial additive aggregates and partial distinct counts."""
    aggregates = [aggregate.alias(name) for name, aggregate in additive_aggs.items()]
    value_cols = [amount_col, *distinct_cols.values()]
    grouped_df = df.groupingSets(
        [[*group_cols, column] for column in value_cols], *group_cols, *value_cols
    ).agg((grouping(amount_col) == 0).alias("_by_amount"), *aggregates)
    return grouped_df.groupBy(*group_cols, amount_col).agg(
        *(
            F.sum(when(col("_by_amount"), col(name))).alias(name)
            for name in additive_aggs
        ),
        *(count(column).alias(name) for name, column in distinct_cols.items()),
    )
