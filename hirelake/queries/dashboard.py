"""Queries for the dashboard's charts and tables, and for the offer explorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.serve import export_offers, refresh_dashboard
from hirelake.operators.facets import Choices
from hirelake.plans import dashboard, explorer
from hirelake.queries.workspace import load_input_layers, create_warehouse_with_tables
from hirelake.sources.scratch import ScratchFolder

# Default export filters: accepted or joined offers at Tier-1 and Tier-2 colleges in the listed industries.
DEFAULT_CHOICES: Choices = {
    "college_tier": ("Tier-1", "Tier-2"),
    "industry": ("Software", "Banking", "Other"),
    "offer_status": ("ACCEPTED", "JOINED"),
}


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data for all pages from one warehouse snapshot and return the data points of the ten charts."""
    return refresh_dashboard(create_warehouse_with_tables(spark, data_dir))


def offers_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per status, highest count first."""
    return dashboard.offers_by_status(load_input_layers(spark, data_dir))


def avg_ctc_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average CTC of full-time and intern offers, highest first."""
    return dashboard.avg_ctc_by_level(load_input_layers(spark, data_dir))


def top_recruiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven recruiters by offer count, with their average CTC."""
    return dashboard.top_recruiters(load_input_layers(spark, data_dir))


def offers_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per day, earliest first."""
    return dashboard.offers_timeline(load_input_layers(spark, data_dir))


def placement_rate_by_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement rate per college name, lowest first."""
    return dashboard.placement_rate_by_college(load_input_layers(spark, data_dir))


def offers_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer count and average CTC per college tier."""
    return dashboard.offers_by_tier(load_input_layers(spark, data_dir))


def avg_ctc_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average CTC per academic branch, highest first."""
    return dashboard.avg_ctc_by_branch(load_input_layers(spark, data_dir))


def offers_by_grad_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per graduation year, earliest first."""
    return dashboard.offers_by_grad_year(load_input_layers(spark, data_dir))


def offers_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per industry, highest count first."""
    return dashboard.offers_by_industry(load_input_layers(spark, data_dir))


def top_job_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven job cities by offer count."""
    return dashboard.top_job_cities(load_input_layers(spark, data_dir))


def college_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table for the college page."""
    return dashboard.college_details(load_input_layers(spark, data_dir))


def recruiter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table for the recruiter page."""
    return dashboard.recruiter_table(load_input_layers(spark, data_dir))


def explorer_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted facet values for the explorer's eight filters."""
    return explorer.facet_values(
        load_input_layers(spark, data_dir), ScratchFolder(spark)
    )


def explorer_selection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer count, average CTC, and accepted and joined counts for each saved selection."""
    layers = load_input_layers(spark, data_dir)
    return explorer.compute_selection_metrics(layers, layers["explorer_selections"])


def explorer_filtered_metrics(
    spark: SparkSession, data_dir: str, choices: Choices = DEFAULT_CHOICES
) -> DataFrame:
    """Return the summary metrics shown above the explorer table for the given filters."""
    return explorer.compute_filtered_metrics(
        load_input_layers(spark, data_dir), choices
    )


def explorer_csv_export(
    spark: SparkSession, data_dir: str, choices: Choices = DEFAULT_CHOICES
) -> DataFrame:
    """Export the offers that match the filters to CSV and return them with the explorer's display columns."""
    scratch = ScratchFolder(spark)
    exported_df = export_offers(
        load_input_layers(spark, data_dir), choices, scratch.path("export"), scratch
    )
    return exported_df.select(*explorer.LISTED_COLUMNS)
