"""The four data marts that serve reports and dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hirelake.functions.measures import count_flagged, percent, ratio
from hirelake.operators.joins import lookup_join
from hirelake.operators.summaries import summarize
from hirelake.plans.layers import Layers

EXECUTIVE_COLUMNS = (
    "total_offers",
    "total_candidates",
    "accepted_offers",
    "joined_offers",
    "acceptance_rate_pct",
    "placement_rate_pct",
    "join_conversion_rate_pct",
    "avg_ctc",
    "median_ctc",
    "min_ctc",
    "max_ctc",
    "avg_monthly_stipend",
    "total_companies",
    "total_colleges",
)
EXECUTIVE_DISTINCT_COUNTS = {
    "total_candidates": "student_id",
    "total_companies": "company_id",
    "total_colleges": "college_id",
}

COLLEGE_PROFILE_COLUMNS = ("tier", "category", "ownership", "city", "state")
COURSE_COLUMNS = ("program", "branch", "grad_year")
RECRUITER_ROLE_COLUMNS = (
    "company_id",
    "company_name",
    "industry",
    "size_band",
    "company_hiring_city",
    "company_hiring_state",
    "role_title",
    "offer_level",
    "hiring_mode",
)
COLLEGE_COLUMNS = (
    "college_id",
    "college_name",
    *(f"college_{column}" for column in COLLEGE_PROFILE_COLUMNS),
    *COURSE_COLUMNS,
    "total_offers",
    "student_count",
    "accepted_offers",
    "joined_offers",
    "placement_rate_pct",
    "avg_ctc",
    "median_ctc",
    "min_ctc",
    "max_ctc",
)
COMPANY_COLUMNS = (
    *RECRUITER_ROLE_COLUMNS,
    "total_offers",
    "accepted_offers",
    "joined_offers",
    "acceptance_rate_pct",
    "join_conversion_rate_pct",
    "avg_ctc",
    "median_ctc",
    "avg_monthly_stipend",
)
EXPLORER_COLUMNS = (
    "offer_id",
    "offer_line_id",
    "offer_date",
    "expected_join_date",
    "offer_year",
    "offer_quarter",
    "offer_month",
    "offer_month_name",
    "student_id",
    "student_gender",
    *COURSE_COLUMNS,
    "cgpa",
    "cgpa_band",
    "student_city",
    "student_state",
    "student_segment",
    "college_id",
    "college_name",
    *(f"college_{column}" for column in COLLEGE_PROFILE_COLUMNS),
    "company_id",
    "company_name",
    "industry",
    "size_band",
    "company_hiring_city",
    "role_title",
    "offer_level",
    "ctc_lpa",
    "monthly_stipend",
    "job_city",
    "hiring_mode",
    "offer_status",
    "is_joined",
    "is_accepted",
)

# Offer columns that the metrics are computed from.
MEASURES = ("ctc_lpa", "monthly_stipend", "is_accepted", "is_joined")


def additive_offer_aggregates() -> dict[str, Column]:
    """Return the additive offer aggregates, which can be rolled up to a coarser grain."""
    return {
        "total_offers": count("*"),
        "accepted_offers": count_flagged("is_accepted"),
        "joined_offers": count_flagged("is_joined"),
        "stipend_total": F.sum("monthly_stipend"),
        "stipend_count": count("monthly_stipend"),
    }


def offer_rates() -> dict[str, Column]:
    """Return rates and averages derived from `additive_offer_aggregates`. `is_joined` does not imply `is_accepted`."""
    return {
        "acceptance_rate_pct": percent("accepted_offers", "total_offers"),
        "join_conversion_rate_pct": percent("joined_offers", "accepted_offers"),
        "avg_monthly_stipend": ratio("stipend_total", "stipend_count"),
    }


def _compute_offer_metrics(
    layers: Layers, group_by: Sequence[str], **distinct_counts: str
) -> DataFrame:
    """Compute offer counts, rates and CTC statistics per group."""
    offers = layers.offers(*group_by, *MEASURES, *distinct_counts.values())
    ctc_aliases = {
        "mean": "avg_ctc",
        "median": "median_ctc",
        "least": "min_ctc",
        "greatest": "max_ctc",
    }
    summary = summarize(
        offers, group_by, "ctc_lpa", additive_offer_aggregates(), distinct_counts
    )
    return summary.withColumnsRenamed(ctc_aliases).withColumns(offer_rates())


def executive_summary(layers: Layers) -> DataFrame:
    """Return one row of metrics over all offers. The placement rate counts joined offers, so it can exceed 100%."""
    count_columns = [
        "total_offers",
        "accepted_offers",
        "joined_offers",
        *EXECUTIVE_DISTINCT_COUNTS,
    ]
    metrics = _compute_offer_metrics(layers, [], **EXECUTIVE_DISTINCT_COUNTS).fillna(
        0, count_columns
    )
    metrics = metrics.withColumn(
        "placement_rate_pct", percent("joined_offers", "total_candidates")
    )
    return metrics.selectExpr(*EXECUTIVE_COLUMNS)


def college_performance(layers: Layers) -> DataFrame:
    """Return metrics per college and course, using each student's course as of the offer date."""
    metrics = _compute_offer_metrics(
        layers, ["college_id", *COURSE_COLUMNS], student_count="student_id"
    )
    metrics = metrics.withColumn(
        "placement_rate_pct", percent("joined_offers", "student_count")
    )
    # Each college has one profile, so join it after aggregating to avoid shuffling it with every offer.
    colleges = layers["dim_college"].selectExpr(
        "college_id",
        "college_name",
        *(f"{column} AS college_{column}" for column in COLLEGE_PROFILE_COLUMNS),
    )
    return lookup_join(metrics, colleges, ["college_id"], "inner").selectExpr(
        *COLLEGE_COLUMNS
    )


def company_insights(layers: Layers) -> DataFrame:
    """Return metrics per company and job role, using each company's profile as of the offer date."""
    return _compute_offer_metrics(layers, RECRUITER_ROLE_COLUMNS).selectExpr(
        *COMPANY_COLUMNS
    )


def offer_explorer(layers: Layers) -> DataFrame:
    """Return one denormalized row per offer line dated within dim_date. Student names and birth dates are excluded."""
    return layers.dated_offers(*EXPLORER_COLUMNS)


MARTS = {
    mart.__name__: mart
    for mart in (
        executive_summary,
        college_performance,
        company_insights,
        offer_explorer,
    )
}
