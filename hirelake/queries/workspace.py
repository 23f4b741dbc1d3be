"""Query setup helpers: load the input tables and create a scratch warehouse for queries that write."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hirelake.entities import ENTITIES, Entity
from hirelake.jobs.build import attach_raw_tables, rebuild
from hirelake.plans.layers import Layers
from hirelake.session import apply_task_size_defaults, apply_skew_defaults
from hirelake.sources.inputs import InputTables
from hirelake.sources.landing import LandingZone
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Warehouse

KEYED_DIMENSIONS = ("dim_student", "dim_company", "dim_college")


def load_input_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Return the input tables and all derived relations without materializing anything."""
    apply_skew_defaults(spark)
    apply_task_size_defaults(spark)
    return Layers.from_inputs(spark, data_dir)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """A new warehouse under spark.checkpoint.dir. It stays there, because the query's result is read from it."""
    apply_skew_defaults(spark)
    apply_task_size_defaults(spark)
    return Warehouse(spark, ScratchFolder(spark).path("warehouse"))


def create_warehouse_with_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse over the raw tables in `data_dir` and build the given tables directly from them."""
    warehouse = create_empty_warehouse(spark)
    attach_raw_tables(warehouse, InputTables(spark, data_dir))
    if tables:
        with warehouse.update() as update:
            rebuild(update, *tables)
    return warehouse


def materialize_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build one table from the raw tables in `data_dir` and return the materialized result."""
    return create_warehouse_with_tables(spark, data_dir, name).latest()[name]


def materialize_star_schema(spark: SparkSession, data_dir: str) -> Layers:
    """Return layers with the fact table and its dimensions materialized, for queries that read them repeatedly."""
    warehouse = create_warehouse_with_tables(spark, data_dir, *KEYED_DIMENSIONS)
    with warehouse.update() as update:
        rebuild(update, "fact_placement")
    return Layers.of(warehouse.latest())


@contextmanager
def landed_files(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> Iterator[LandingZone]:
    """Yield a temporary landing zone with the landing_lines input table staged as CSV files."""
    with ScratchFolder(spark) as scratch:
        zone = LandingZone(spark, scratch.path("landing"), entities)
        zone.stage(InputTables(spark, data_dir)["landing_lines"])
        yield zone
