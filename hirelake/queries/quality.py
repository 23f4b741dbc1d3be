"""Data quality audits, schema tests and diagnostic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.audit import quarantine_invalid_offers, run_audit
from hirelake.jobs.build import build_tables
from hirelake.plans import checks, diagnostics, expectations
from hirelake.plans.layers import Layers
from hirelake.queries.workspace import (
    KEYED_DIMENSIONS,
    load_input_layers,
    materialize_star_schema,
    create_warehouse_with_tables,
)
from hirelake.sources.scratch import ScratchFolder


def dq_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fourteen checks, store and log their violations, and return the result of each check."""
    return checks.summarize_check_results(dq_rejects(spark, data_dir))


def dq_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fourteen checks and return every stored violation with its reason and source row."""
    return run_audit(create_warehouse_with_tables(spark, data_dir, *KEYED_DIMENSIONS))


def schema_tests_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failures for each schema test on the staging and cleaned relations."""
    layers = expectations.with_materialized_parents(
        load_input_layers(spark, data_dir), ScratchFolder(spark)
    )
    return expectations.get_column_test_results(layers, expectations.SILVER_TESTS)


def schema_tests_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failures for each schema test on the dimensions, fact table and marts."""
    return expectations.get_column_test_results(
        materialize_star_schema(spark, data_dir), expectations.GOLD_TESTS
    )


def release_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and run consistency checks across its relations."""
    warehouse = create_warehouse_with_tables(spark, data_dir)
    build_tables(warehouse)
    return expectations.release_checks(Layers.of(warehouse.latest()))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the raw tables, and report whether they repeat within one delivery."""
    return diagnostics.duplicate_keys(load_input_layers(spark, data_dir))


def dq_student_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw student rows with a missing required field or an out-of-range CGPA."""
    return diagnostics.student_faults(load_input_layers(spark, data_dir))


def dq_offer_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw offer rows with an invalid CTC, status or date order."""
    return diagnostics.offer_faults(load_input_layers(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student, college and company IDs in raw offers that have no matching parent row."""
    return diagnostics.orphan_keys(load_input_layers(spark, data_dir))


def dq_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a foreign key that has no match in one of the four dimensions."""
    return diagnostics.star_integrity(
        Layers.of(
            create_warehouse_with_tables(spark, data_dir, *KEYED_DIMENSIONS).latest()
        )
    )


def dq_version_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and keys without exactly one current version in the student and company dimensions."""
    return diagnostics.version_timelines(load_input_layers(spark, data_dir))


def dq_unexpected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each offer code that is not an accepted value."""
    return diagnostics.unexpected_codes(load_input_layers(spark, data_dir))


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable and distinct values in every business column."""
    return diagnostics.column_profile(load_input_layers(spark, data_dir))


def offer_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid offer rows, and account for every raw row as kept, superseded or invalid."""
    warehouse = create_warehouse_with_tables(spark, data_dir)
    invalid_df = quarantine_invalid_offers(warehouse)
    return diagnostics.summarize_offer_outcomes(
        Layers.of(warehouse.latest()), invalid_df
    )
