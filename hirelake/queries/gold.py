"""Gold layer queries: full and incremental builds of the history, dimension and fact tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.entities import OFFERS
from hirelake.jobs.backfill import backfill_fact
from hirelake.jobs.build import build_tables, build_warehouse
from hirelake.jobs.delivery import process_delivery
from hirelake.jobs.refresh import merge_fact, take_snapshot
from hirelake.operators.incremental import with_merge_action
from hirelake.plans import fact
from hirelake.plans.catalog import count_rows_by_relation
from hirelake.plans.dimensions import (
    COMPANY_DIMENSION,
    STUDENT_DIMENSION,
    Scd2Dimension,
)
from hirelake.plans.layers import Layers
from hirelake.queries.workspace import (
    create_empty_warehouse,
    load_input_layers,
    landed_files,
    materialize_table,
    create_warehouse_with_tables,
)
from hirelake.session import run_concurrently
from hirelake.sources.warehouse import Warehouse

# Run schedule used by these queries. The incremental jobs themselves accept any timestamps.
FIRST_RUN_TS = datetime(2025, 10, 1)
SECOND_RUN_TS = datetime(2026, 7, 1)
REFRESH_RUN_TS = datetime(2026, 7, 21)
BACKFILL_CUTOFFS = (
    datetime(2025, 1, 1),
    datetime(2025, 7, 1),
    datetime(2026, 1, 1),
    datetime.max,
)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish every layer from the raw tables, and count the rows of each relation."""
    return count_rows_by_relation(
        build_warehouse(create_warehouse_with_tables(spark, data_dir))
    )


def landing_to_kpis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into a prebuilt warehouse, refresh it and return the executive summary."""
    warehouse = create_warehouse_with_tables(spark, data_dir)
    build_tables(warehouse)
    with landed_files(spark, data_dir) as zone:
        marts = process_delivery(
            zone,
            warehouse,
            load_input_layers(spark, data_dir)["delivery_notes"],
            REFRESH_RUN_TS,
        )
    return marts["executive_summary"]


def _history_after_two_runs(
    spark: SparkSession, data_dir: str, dimension: Scd2Dimension
) -> DataFrame:
    layers = load_input_layers(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    for batch_layers, run_ts in (
        (layers.loaded(before=FIRST_RUN_TS), FIRST_RUN_TS),
        (layers.loaded(since=FIRST_RUN_TS), SECOND_RUN_TS),
    ):
        with warehouse.update() as update:
            take_snapshot(
                update, dimension, batch_layers[dimension.entity.clean_table], run_ts
            )
    return warehouse.latest()[dimension.history_table]


def snapshot_students_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student history after two snapshot runs, each reading only rows loaded since the previous run."""
    return _history_after_two_runs(spark, data_dir, STUDENT_DIMENSION)


def snapshot_companies_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company history after two snapshot runs, each reading only rows loaded since the previous run."""
    return _history_after_two_runs(spark, data_dir, COMPANY_DIMENSION)


def dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD2 student dimension, as if a snapshot had been taken after every load."""
    return materialize_table(spark, data_dir, "dim_student")


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD2 company dimension, as if a snapshot had been taken after every load."""
    return materialize_table(spark, data_dir, "dim_company")


def dim_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD1 college dimension."""
    return materialize_table(spark, data_dir, "dim_college")


def fact_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offer-line fact table with point-in-time student and company keys."""
    return materialize_table(spark, data_dir, "fact_placement")


def _build_warehouse_after_first_run(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse with all raw rows, but with the fact table as of the first run."""
    warehouse = create_warehouse_with_tables(spark, data_dir)
    with warehouse.update() as update:
        update.replace(
            "fact_placement",
            Layers.of(update).loaded(before=FIRST_RUN_TS)["fact_placement"],
        )
    return warehouse


def fact_incremental_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers that the second run must merge, each marked as an update or an insert."""
    layers = Layers.of(_build_warehouse_after_first_run(spark, data_dir).latest())
    fact_df = layers["fact_placement"]
    changed_df = fact.select_changed_offers(
        layers.since_run(fact_df)["clean_offers"], fact_df
    )
    delta_df = changed_df.select(
        *OFFERS.keys, "offer_status", "ctc_lpa", "updated_at", "load_ts", "batch_id"
    )
    return with_merge_action(delta_df, fact_df, OFFERS.keys)


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after the second run has upserted new and updated offer lines."""
    with _build_warehouse_after_first_run(spark, data_dir).update() as update:
        merge_fact(update, Layers.of(update))
        return update["fact_placement"]


def fact_rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the fact table after the second run and a full rebuild."""
    build_first_run = partial(_build_warehouse_after_first_run, spark, data_dir)
    warehouse, rebuilt_df = run_concurrently(
        spark, [build_first_run, partial(fact_placement, spark, data_dir)]
    )
    with warehouse.update() as update:
        # The rebuild has already resolved every offer line's dimension keys, so the second run reuses its rows.
        update.upsert(
            "fact_placement",
            fact.select_changed_offers(rebuilt_df, update["fact_placement"]),
            OFFERS.keys,
        )
    return fact.detect_drift(warehouse.latest()["fact_placement"], rebuilt_df)


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill four missed runs in order and report each run's changes to the fact table."""
    return backfill_fact(
        create_warehouse_with_tables(spark, data_dir), BACKFILL_CUTOFFS, "backfill"
    )
