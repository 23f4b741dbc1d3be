"""Approximate metrics from fixed-size sketches, for fact tables where shuffling every ID or amount is too expensive.

Distinct counts have a standard error below 1%, and percentiles have a rank error of at most 0.1% of the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from hirelake.functions.measures import distinct_sketch, mean, percent
from hirelake.plans.layers import Layers
from hirelake.plans.marts import (
    EXECUTIVE_COLUMNS,
    EXECUTIVE_DISTINCT_COUNTS,
    MEASURES,
    offer_rates,
    additive_offer_aggregates,
)

PERCENTILE_ACCURACY = 1000
CTC_PERCENTILES = {"p25_ctc": 0.25, "median_ctc": 0.5, "p75_ctc": 0.75, "p90_ctc": 0.9}


def _approx_distinct_count(column: str) -> Column:
    return hll_sketch_estimate(distinct_sketch(column))


def executive_summary(layers: Layers) -> DataFrame:
    """Compute the executive metrics in a single aggregation, with approximate distinct counts and median."""
    metrics_df = layers.offers(*MEASURES, *EXECUTIVE_DISTINCT_COUNTS.values()).agg(
        *(
            aggregate.alias(name)
            for name, aggregate in additive_offer_aggregates().items()
        ),
        *(
            _approx_distinct_count(column).alias(name)
            for name, column in EXECUTIVE_DISTINCT_COUNTS.items()
        ),
        mean("ctc_lpa").alias("avg_ctc"),
        percentile_approx("ctc_lpa", 0.5, PERCENTILE_ACCURACY)
        .cast("decimal(18,2)")
        .alias("median_ctc"),
        F.min("ctc_lpa").alias("min_ctc"),
        F.max("ctc_lpa").alias("max_ctc"),
    )
    rates = {
        **offer_rates(),
        "placement_rate_pct": percent("joined_offers", "total_candidates"),
    }
    return metrics_df.withColumns(rates).selectExpr(*EXECUTIVE_COLUMNS)


def college_packages(layers: Layers) -> DataFrame:
    """Return the approximate candidate count and CTC percentiles for each college."""
    percentiles = percentile_approx(
        "ctc_lpa", list(CTC_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    offers_df = layers.offers("college_id", "student_id", "ctc_lpa")
    return offers_df.groupBy("college_id").agg(
        count("*").alias("total_offers"),
        _approx_distinct_count("student_id").alias("student_count"),
        F.min("ctc_lpa").alias("min_ctc"),
        *(percentiles[index].alias(name) for index, name in enumerate(CTC_PERCENTILES)),
        F.max("ctc_lpa").alias("max_ctc"),
    )


def build_monthly_reach_sketches(layers: Layers) -> DataFrame:
    """Return the offer count and an HLL sketch of candidates for each industry and month."""
    offers_df = layers.dated_offers("industry", "offer_date", "student_id")
    return offers_df.groupBy(
        "industry", trunc("offer_date", "month").alias("month_start")
    ).agg(count("*").alias("offers"), distinct_sketch("student_id").alias("candidates"))


def roll_up_reach_by_period(monthly_df: DataFrame) -> DataFrame:
    """Roll up the monthly summaries by month, year and overall. Merging sketches avoids double-counting candidates."""
    periods_expr = "stack(3, 'month', left(month_start, 7), 'year', left(month_start, 4), 'all', 'all') AS (grain, period)"
    per_period_df = monthly_df.selectExpr("*", periods_expr)
    return per_period_df.groupBy("industry", "grain", "period").agg(
        F.sum("offers").alias("offers"),
        hll_sketch_estimate(hll_union_agg("candidates")).alias("candidates"),
    )
