"""Publish the serving layer: dashboard tables, reach sketches and CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hirelake.entities import COLLEGES, FACETS
from hirelake.operators.facets import Choices
from hirelake.plans import dashboard, estimates, explorer, marts
from hirelake.plans.layers import DIMENSION_ATTRIBUTES, Layers
from hirelake.session import run_concurrently
from hirelake.sources.export import export_csv
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Warehouse

DASHBOARD_CHARTS = "dashboard_charts"
MONTHLY_REACH = "monthly_reach"

# Offer columns that at least one dashboard page groups by or aggregates.
_PAGE_COLUMNS = {
    *(chart.label for chart in dashboard.CHARTS),
    *FACETS,
    *marts.EXECUTIVE_DISTINCT_COUNTS.values(),
    *marts.COURSE_COLUMNS,
    *marts.RECRUITER_ROLE_COLUMNS,
    *marts.MEASURES,
}


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Atomically publish all dashboard tables from one warehouse snapshot and return the chart data.

    Students and companies are joined once, and each page reads only the columns it needs from the result.
    The small college dimension is joined only by the pages that need it.
    """
    with ScratchFolder(warehouse.spark) as scratch, warehouse.update() as update:
        layers = Layers.of(update)
        joined_df = layers.offers(
            "sk_college", *sorted(_PAGE_COLUMNS - DIMENSION_ATTRIBUTES[COLLEGES].keys())
        )
        layers = layers.having(
            **scratch.keep_all(
                {"fact_placement": joined_df, "dim_college": layers["dim_college"]}
            )
        )
        table_builders = {
            DASHBOARD_CHARTS: dashboard.chart_points,
            "dashboard_cards": marts.executive_summary,
            "dashboard_college_details": dashboard.college_details,
            "dashboard_recruiter_table": dashboard.recruiter_table,
            "dashboard_facet_values": partial(explorer.facet_values, scratch=scratch),
        }

        def publish_table(name: str) -> None:
            update.replace(name, table_builders[name](layers))

        run_concurrently(
            warehouse.spark, (partial(publish_table, name) for name in table_builders)
        )
        return update[DASHBOARD_CHARTS]


def store_monthly_reach(warehouse: Warehouse) -> DataFrame:
    """Store and return the monthly sketches used to roll up candidate reach to any period."""
    with warehouse.update() as update:
        return update.replace(
            MONTHLY_REACH, estimates.build_monthly_reach_sketches(Layers.of(update))
        )


def export_offers(
    layers: Layers, facet_filters: Choices, path: str, scratch: ScratchFolder
) -> DataFrame:
    """Export explorer rows matching `facet_filters` to a new CSV folder and return them with their original types."""
    offers_df = scratch.keep(explorer.filter_offers(layers, facet_filters))
    export_csv(offers_df, path)
    return offers_df
