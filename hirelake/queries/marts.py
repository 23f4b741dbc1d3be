"""Exact and approximate data mart queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.serve import store_monthly_reach
from hirelake.plans import estimates
from hirelake.plans.catalog import publish_view
from hirelake.queries.workspace import load_input_layers, create_warehouse_with_tables


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts, rates and CTC statistics across all offers."""
    return publish_view(load_input_layers(spark, data_dir), "executive_summary")


def college_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish offer counts, placement rate and CTC statistics per college, program, branch and graduation year."""
    return publish_view(load_input_layers(spark, data_dir), "college_performance")


def company_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish offer, acceptance, conversion and pay metrics per company profile, role, level and hiring mode."""
    return publish_view(load_input_layers(spark, data_dir), "company_insights")


def offer_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one denormalized row per offer line that has an offer date."""
    return publish_view(load_input_layers(spark, data_dir), "offer_explorer")


def executive_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary with approximate distinct counts and median."""
    return estimates.executive_summary(load_input_layers(spark, data_dir))


def college_performance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate candidate count and CTC percentiles per college."""
    return estimates.college_packages(load_input_layers(spark, data_dir))


def candidate_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct candidates per industry by month, year and overall from stored monthly sketches."""
    return estimates.roll_up_reach_by_period(
        store_monthly_reach(create_warehouse_with_tables(spark, data_dir))
    )
