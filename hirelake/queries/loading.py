"""Queries that ingest landed CSV files into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from hirelake.entities import OFFERS, STUDENTS, Entity
from hirelake.jobs.load import create_raw_tables, load_landing, quarantine
from hirelake.plans import diagnostics
from hirelake.plans.layers import Layers
from hirelake.queries.workspace import (
    create_empty_warehouse,
    load_input_layers,
    landed_files,
)
from hirelake.sources.inputs import InputTables
from hirelake.sources.landing import LandingZone, find_lines_with_parse_errors
from hirelake.sources.scratch import ScratchFolder
from hirelake.streaming.ingest import ingest_files


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four raw tables from the landed files, and report loaded and expected row counts per file."""
    delivery_notes_df = InputTables(spark, data_dir)["delivery_notes"]
    with landed_files(spark, data_dir) as zone:
        return load_landing(
            spark, zone.root, create_empty_warehouse(spark).root, delivery_notes_df
        ).drop("error_msg")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, and report for each delivery whether every entity's files loaded completely."""
    return diagnostics.summarize_deliveries(bronze_load(spark, data_dir))


def _ingest_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    with landed_files(spark, data_dir, [entity]) as zone:
        load_landing(spark, zone.root, warehouse.root, entities=[entity])
    return warehouse.latest()[entity.raw_table]


def ingest_offers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed offer files and return the typed raw rows with their lineage."""
    return _ingest_entity(spark, data_dir, OFFERS)


def ingest_students_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed student files and return the typed raw rows with their lineage."""
    return _ingest_entity(spark, data_dir, STUDENTS)


def ingest_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with malformed quoting, and return them along with lines that have the wrong field count."""
    with landed_files(spark, data_dir) as zone, ScratchFolder(
        spark
    ) as scratch, create_empty_warehouse(spark).update() as update:
        lines_df = zone.number(zone.lines(), scratch)
        quarantine(update, lines_df)
        return update.replace("faulty_lines", find_lines_with_parse_errors(lines_df))


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files in two batches, stopping the stream after each, and return a load summary per file."""
    lines_df = InputTables(spark, data_dir)["landing_lines"]
    warehouse = create_empty_warehouse(spark)
    create_raw_tables(warehouse)
    in_first_batch = xxhash64("file_name") < 0
    with ScratchFolder(spark) as scratch:
        zone = LandingZone(spark, scratch.path("landing"))
        for batch_filter in (in_first_batch, ~in_first_batch):
            zone.stage(lines_df.filter(batch_filter))
            ingest_files(zone, warehouse)
    return diagnostics.summarize_loaded_files(Layers.of(warehouse.latest()))


def lineage_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were loaded with missing or duplicate rows."""
    return diagnostics.file_completeness(load_input_layers(spark, data_dir))
