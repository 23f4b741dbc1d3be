"""Queries for the offer explorer page: filter options, filtered offers and summary metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, try_divide

from hirelake.entities import FACETS
from hirelake.functions.measures import count_flagged, total
from hirelake.operators import facets
from hirelake.operators.facets import Choices
from hirelake.plans.layers import Layers
from hirelake.plans.marts import offer_explorer
from hirelake.sources.scratch import ScratchFolder

# Columns shown on the page. Exports include all columns.
LISTED_COLUMNS = (
    "offer_id",
    "offer_line_id",
    "offer_date",
    "student_id",
    "program",
    "branch",
    "cgpa_band",
    "college_name",
    "college_tier",
    "company_name",
    "industry",
    "role_title",
    "offer_level",
    "ctc_lpa",
    "job_city",
    "offer_status",
)
_MEASURES = ("ctc_lpa", "is_accepted", "is_joined")


def facet_values(layers: Layers, scratch: ScratchFolder) -> DataFrame:
    """Return the sorted filter options for each facet."""
    return facets.get_facet_values(layers.dated_offers(*FACETS), FACETS, scratch)


def filter_offers(layers: Layers, choices: Choices) -> DataFrame:
    """Return the explorer rows that match the selected facet values."""
    return facets.filter_by_facets(offer_explorer(layers), _validate_choices(choices))


def compute_filtered_metrics(layers: Layers, choices: Choices) -> DataFrame:
    """Return one row of summary metrics for the explorer rows that match the selected facet values."""
    offers_df = layers.dated_offers(*_validate_choices(choices), *_MEASURES)
    return facets.filter_by_facets(offers_df, choices).agg(*_metric_aggregates())


def compute_selection_metrics(layers: Layers, selections_df: DataFrame) -> DataFrame:
    """Compute summary metrics for every saved selection in a single pass over the offers."""
    matched_df = facets.match_selections(
        layers.dated_offers(*FACETS, *_MEASURES), selections_df, FACETS
    )
    metrics_df = matched_df.groupBy("selection_id").agg(*_metric_aggregates())
    count_columns = ["filtered_offers", "accepted_count", "joined_count"]
    return (
        selections_df.select("selection_id")
        .join(metrics_df, "selection_id", "left")
        .fillna(0, count_columns)
    )


def _metric_aggregates() -> list[Column]:
    return [
        count("*").alias("filtered_offers"),
        try_divide(total("ctc_lpa").cast("double"), count("*")).alias("avg_ctc"),
        count_flagged("is_accepted").alias("accepted_count"),
        count_flagged("is_joined").alias("joined_count"),
    ]


def _validate_choices(choices: Choices) -> Choices:
    if unknown_facets := sorted(choices.keys() - set(FACETS)):
        raise ValueError(f"no such facet: {', '.join(unknown_facets)}")
    return choices
