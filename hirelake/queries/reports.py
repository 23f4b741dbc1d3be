"""Reports on offers and on student and company change history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import offer_reports, version_reports
from hirelake.plans.dimensions import COMPANY_DIMENSION, STUDENT_DIMENSION
from hirelake.queries.workspace import load_input_layers

# Quarter start dates used as the default report dates for students_as_of.
REPORT_DAYS = (
    date(2024, 10, 1),
    *(date(2025, month, 1) for month in (1, 4, 7, 10)),
    *(date(2026, month, 1) for month in (1, 4, 7)),
)


def company_versions_by_update_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build company versions by source update time rather than load time."""
    return version_reports.company_versions_by_update_time(
        load_input_layers(spark, data_dir)
    )


def student_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a tracked student attribute, with its old and new value."""
    return version_reports.change_log(
        load_input_layers(spark, data_dir), STUDENT_DIMENSION
    )


def company_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a tracked company attribute, with its old and new value."""
    return version_reports.change_log(
        load_input_layers(spark, data_dir), COMPANY_DIMENSION
    )


def students_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = REPORT_DAYS
) -> DataFrame:
    """Count students by program and CGPA band as of the start of each report date (quarterly by default)."""
    return version_reports.students_as_of(load_input_layers(spark, data_dir), days)


def dim_student_untracked_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untracked attributes of current student versions that are stale relative to the cleaned table."""
    return version_reports.untracked_drift(load_input_layers(spark, data_dir))


def band_attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offer outcomes by the student's CGPA band at offer time and their current band."""
    return version_reports.band_attribution_shift(load_input_layers(spark, data_dir))


def fact_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact key lookups that match a point-in-time version and those that fall back to the current version."""
    return version_reports.key_resolution(load_input_layers(spark, data_dir))


def late_parent_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned offers that were loaded before their student, company or college."""
    return offer_reports.late_parent_offers(load_input_layers(spark, data_dir))


def offer_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer line status transitions and their durations."""
    return offer_reports.status_transitions(load_input_layers(spark, data_dir))


def cohort_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement rate per college and graduation year."""
    return offer_reports.cohort_placement(load_input_layers(spark, data_dir))


def multi_offer_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students who accepted multiple offers, with each student's best offer."""
    return offer_reports.multi_offer_students(load_input_layers(spark, data_dir))


def monthly_offer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per industry for every calendar month, with year-to-date and year-over-year comparisons."""
    return offer_reports.monthly_trend(load_input_layers(spark, data_dir))


def joining_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected new hires per company and month."""
    return offer_reports.joining_schedule(load_input_layers(spark, data_dir))


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers made and the expected joiners for every calendar date."""
    return offer_reports.calendar_activity(load_input_layers(spark, data_dir))


def top_recruiters_per_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven companies by offer count for each college."""
    return offer_reports.top_recruiters_per_college(load_input_layers(spark, data_dir))
