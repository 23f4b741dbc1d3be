"""Build the full warehouse from its raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hirelake.entities import ENTITIES, PARENT_ENTITIES
from hirelake.plans.catalog import DIMENSIONS, RAW_TABLES, publish_views
from hirelake.plans.dimensions import HISTORIES
from hirelake.plans.layers import Layers
from hirelake.session import run_concurrently, new_run_id
from hirelake.sources.inputs import InputTables
from hirelake.sources.layout import PARTITIONING_BY_TABLE
from hirelake.sources.warehouse import Transaction, Warehouse

CLEAN_PARENT_TABLES = tuple(entity.clean_table for entity in PARENT_ENTITIES)


def attach_raw_tables(warehouse: Warehouse, inputs: InputTables) -> None:
    """Register the input tables as the warehouse's raw tables without copying them."""
    with warehouse.update() as update:
        for entity in ENTITIES:
            update.attach(
                entity.raw_table, inputs.path(entity.raw_table), entity.raw_schema
            )


def copy_raw_tables(warehouse: Warehouse, source: Layers) -> None:
    """Copy the raw tables into the warehouse so that jobs can modify them."""
    with warehouse.update() as update:
        run_concurrently(
            update.spark,
            (partial(update.replace, name, source[name]) for name in RAW_TABLES),
        )


def rebuild(update: Transaction, *names: str) -> None:
    """Rebuild tables concurrently from their current inputs. The tables must not depend on each other."""
    layers = Layers.of(update, outdated=names)

    def replace_table(name: str) -> None:
        update.replace(name, layers.whole(name))

    run_concurrently(update.spark, (partial(replace_table, name) for name in names))


def _build_parents(update: Transaction) -> None:
    rebuild(update, *CLEAN_PARENT_TABLES, *HISTORIES)


def _build_star_schema(update: Transaction) -> None:
    """Build the star schema in one transaction so that the fact table never references uncommitted dimension rows."""
    rebuild(update, "clean_offers", *DIMENSIONS)
    rebuild(update, "fact_placement")


BUILD_STEPS = (_build_parents, _build_star_schema)


def build_tables(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Write the silver and gold tables. Pass the `run_id` of an interrupted build to skip its completed steps.

    SCD2 history is derived from the loads in the raw tables. To preserve history that predates those loads,
    refresh the warehouse instead.
    """
    run_id = run_id or new_run_id("build")
    for step_no, build_step in enumerate(BUILD_STEPS):
        warehouse.apply_once("build", run_id, step_no, build_step)


def build_warehouse(
    warehouse: Warehouse, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Build all layers in dependency order, publish every relation as a view and return them by name."""
    build_tables(warehouse, run_id)
    return publish_views(Layers.of(warehouse.latest()))


def compact_table(warehouse: Warehouse, name: str) -> None:
    """Rewrite a table to compact the small files left by repeated appends or upserts."""
    partition_cols = (
        [PARTITIONING_BY_TABLE[name].column] if name in PARTITIONING_BY_TABLE else []
    )
    with warehouse.update() as update:
        update.replace(
            name,
            update.with_partitions(name)
            .hint("rebalance", *partition_cols)
            .drop(*partition_cols),
        )
