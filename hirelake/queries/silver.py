"""Silver layer queries: staging and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.queries.workspace import load_input_layers, materialize_table


def stage_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw student rows with trimmed text, uppercase codes and parsed dates and numbers."""
    return load_input_layers(spark, data_dir)["stage_students"]


def stage_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw college rows with trimmed text, uppercase codes and a parsed founding date."""
    return load_input_layers(spark, data_dir)["stage_colleges"]


def stage_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw company rows with trimmed text, uppercase codes and parsed dates and timestamps."""
    return load_input_layers(spark, data_dir)["stage_companies"]


def stage_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw offer rows with trimmed text, uppercase codes and parsed dates and monetary amounts."""
    return load_input_layers(spark, data_dir)["stage_offers"]


def clean_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid row for each student, with its CGPA band."""
    return materialize_table(spark, data_dir, "clean_students")


def clean_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the most recently loaded row for each college, filling missing values with defaults."""
    return materialize_table(spark, data_dir, "clean_colleges")


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest row for each company, filling missing values with defaults."""
    return materialize_table(spark, data_dir, "clean_companies")


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each offer line's latest row that has a CTC, a valid status and matching parent rows."""
    return materialize_table(spark, data_dir, "clean_offers")
