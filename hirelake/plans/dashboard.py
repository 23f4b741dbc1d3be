"""Chart and detail table queries for the dashboard's executive, college and recruiter pages."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc

from hirelake.functions.measures import count_flagged, mean, percent_half_even
from hirelake.operators.combine import union_all
from hirelake.operators.ranking import top
from hirelake.plans import marts
from hirelake.plans.layers import Layers

# Number of rows in the dashboard's ranked lists.
TOP_N = 7


def _aggregate_offers_by(layers: Layers, column: str) -> DataFrame:
    """Group the offer explorer rows by `column` and return the offer count and average CTC."""
    grouped = layers.dated_offers(column, "ctc_lpa").groupBy(column)
    return grouped.agg(count("*").alias("offers"), mean("ctc_lpa").alias("avg_ctc"))


def offers_by_status(layers: Layers) -> DataFrame:
    """Count offers per status, most frequent first."""
    return (
        _aggregate_offers_by(layers, "offer_status")
        .drop("avg_ctc")
        .orderBy(desc("offers"))
    )


def avg_ctc_by_level(layers: Layers) -> DataFrame:
    """Return the average CTC per offer level, highest first."""
    return (
        _aggregate_offers_by(layers, "offer_level")
        .drop("offers")
        .orderBy(desc("avg_ctc"))
    )


def top_recruiters(layers: Layers) -> DataFrame:
    """Return the top company names by offer count. Companies sharing a name merge, and a renamed one can split."""
    order_by = [desc("offers"), desc("avg_ctc"), asc_nulls_last("company_name")]
    return top(
        _aggregate_offers_by(layers, "company_name"), order_by, TOP_N, "position"
    )


def offers_timeline(layers: Layers) -> DataFrame:
    """Count offers per day, omitting days with no offers."""
    return (
        _aggregate_offers_by(layers, "offer_date").drop("avg_ctc").orderBy("offer_date")
    )


def placement_rate_by_college(layers: Layers) -> DataFrame:
    """Return the placement rate per college name. A student counts once for each college mart row they appear in."""
    per_student_df = (
        layers.offers(
            "college_id",
            "college_name",
            *marts.COURSE_COLUMNS,
            "student_id",
            "is_joined",
        )
        .filter("college_name IS NOT NULL")
        .groupBy("college_id", "college_name", *marts.COURSE_COLUMNS, "student_id")
        .agg(count_flagged("is_joined").alias("joined"))
    )
    per_college_df = per_student_df.groupBy("college_name").agg(
        F.sum("joined").alias("joined"), count("*").alias("students")
    )
    return per_college_df.withColumn(
        "rate_pct", percent_half_even("joined", "students")
    ).orderBy("rate_pct")


def offers_by_tier(layers: Layers) -> DataFrame:
    """Return the offer count and average CTC by current college tier."""
    return _aggregate_offers_by(layers, "college_tier").orderBy("college_tier")


def avg_ctc_by_branch(layers: Layers) -> DataFrame:
    """Return the average CTC by the student's branch as of the offer date."""
    return (
        _aggregate_offers_by(layers, "branch").drop("offers").orderBy(desc("avg_ctc"))
    )


def offers_by_grad_year(layers: Layers) -> DataFrame:
    """Count offers by the student's graduation year as of the offer date."""
    return (
        _aggregate_offers_by(layers, "grad_year")
        .drop("avg_ctc")
        .orderBy(asc_nulls_last("grad_year"))
    )


def offers_by_industry(layers: Layers) -> DataFrame:
    """Count offers per industry. Unlike the explorer-based charts, includes undated offers to match the recruiter mart."""
    return (
        layers.offers("industry")
        .groupBy("industry")
        .agg(count("*").alias("offers"))
        .orderBy(desc("offers"))
    )


def top_job_cities(layers: Layers) -> DataFrame:
    """Return the top cities by offer count, breaking ties by name."""
    order_by = [desc("offers"), asc_nulls_last("job_city")]
    return top(
        _aggregate_offers_by(layers, "job_city").drop("avg_ctc"),
        order_by,
        TOP_N,
        "position",
    )


def college_details(layers: Layers) -> DataFrame:
    """Select the college mart columns shown on the college page."""
    return marts.college_performance(layers).selectExpr(
        "college_name",
        "college_tier",
        "college_city",
        "program",
        "branch",
        "total_offers",
        "accepted_offers",
        "joined_offers",
        "placement_rate_pct",
        "avg_ctc",
    )


def recruiter_table(layers: Layers) -> DataFrame:
    """Select the recruiter mart columns shown on the recruiter page."""
    return marts.company_insights(layers).selectExpr(
        "company_name",
        "industry",
        "size_band",
        "role_title",
        "offer_level",
        "total_offers",
        "accepted_offers",
        "joined_offers",
        "acceptance_rate_pct",
        "avg_ctc",
    )


class Chart(NamedTuple):
    """A chart's query and the names of its label and value columns."""

    query: Callable[[Layers], DataFrame]
    label: str
    value: str


CHARTS = (
    Chart(offers_by_status, "offer_status", "offers"),
    Chart(avg_ctc_by_level, "offer_level", "avg_ctc"),
    Chart(top_recruiters, "company_name", "offers"),
    Chart(offers_timeline, "offer_date", "offers"),
    Chart(placement_rate_by_college, "college_name", "rate_pct"),
    Chart(offers_by_tier, "college_tier", "offers"),
    Chart(avg_ctc_by_branch, "branch", "avg_ctc"),
    Chart(offers_by_grad_year, "grad_year", "offers"),
    Chart(offers_by_industry, "industry", "offers"),
    Chart(top_job_cities, "job_city", "offers"),
)


def chart_points(layers: Layers) -> DataFrame:
    """Union the data points of all charts in long format: chart, label and value."""
    return union_all(
        query(layers).selectExpr(
            f"'{query.__name__}' AS chart",
            f"string({label}) AS label",
            f"CAST({value} AS decimal(18, 2)) AS value",
        )
        for query, label, value in CHARTS
    )
