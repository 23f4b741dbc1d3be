"""Backfill missed incremental runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hirelake.functions.measures import count_flagged
from hirelake.jobs.build import rebuild
from hirelake.jobs.refresh import extend_history, merge_fact
from hirelake.operators.incremental import filter_past_high_water_marks
from hirelake.plans import past
from hirelake.plans.dimensions import SCD2_DIMENSIONS, Scd2Dimension
from hirelake.plans.layers import Layers
from hirelake.session import run_concurrently
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Transaction, Warehouse

BACKFILL_LOG = "backfill_log"


def backfill_fact(
    warehouse: Warehouse, cutoffs: Sequence[datetime], backfill_id: str
) -> DataFrame:
    """Run one fact table merge per cutoff, using only raw rows loaded before it, and return the run log.

    Dimensions are backfilled first so that every merged row can resolve its dimension versions. Each merge commits
    atomically with its log entry. Rerunning with the same `backfill_id` resumes from the first unfinished run.
    The clean tables are not updated until the next refresh.
    """
    if not cutoffs or list(cutoffs) != sorted(cutoffs):
        raise ValueError("a backfill needs one or more cutoffs in ascending order")
    release = warehouse.latest()
    job_name = f"backfill {backfill_id}"
    if not release.includes(job_name, backfill_id, len(cutoffs)):
        with ScratchFolder(warehouse.spark) as scratch:
            backfill_dimensions = partial(
                warehouse.apply_once,
                job_name,
                backfill_id,
                0,
                partial(_catch_up_dimensions, cutoffs[-1]),
            )
            raw_layers = Layers(warehouse.spark, release, scratch=scratch)
            materialize_timeline = partial(
                scratch.keep, past.build_offer_timeline(raw_layers, cutoffs)
            )
            _, timeline_df = run_concurrently(
                warehouse.spark, [backfill_dimensions, materialize_timeline]
            )
            layers = Layers(warehouse.spark, warehouse.latest(), scratch=scratch)
            for run_no, cutoff in enumerate(cutoffs, start=1):
                merge_step = partial(
                    _merge_and_log,
                    past.get_layers_at_cutoff(layers, timeline_df, cutoff),
                    backfill_id,
                    run_no,
                )
                warehouse.apply_once(job_name, backfill_id, run_no, merge_step)
    return (
        warehouse.latest()[BACKFILL_LOG]
        .filter(col("backfill_id") == backfill_id)
        .drop("backfill_id")
    )


def _catch_up_dimensions(cutoff: datetime, update: Transaction) -> None:
    """Snapshot each load between the history's high-water mark and `cutoff`, and rebuild the stored dimensions."""
    raw_layers = Layers.of(update).loaded()

    def backfill_snapshots(dimension: Scd2Dimension) -> None:
        snapshots_df = dimension.snapshots_per_load(
            raw_layers.loaded(before=cutoff).valid(dimension.entity)
        )
        new_snapshots_df = filter_past_high_water_marks(
            snapshots_df, update.get(dimension.history_table), ["valid_from"]
        )
        extend_history(update, dimension, new_snapshots_df)
        if dimension.table in update:
            rebuild(update, dimension.table)

    snapshot_tasks = (
        partial(backfill_snapshots, dimension) for dimension in SCD2_DIMENSIONS
    )
    run_concurrently(
        update.spark,
        [
            *snapshot_tasks,
            partial(update.replace, "dim_college", raw_layers["dim_college"]),
        ],
    )


def _merge_and_log(
    layers_at_cutoff: Layers, backfill_id: str, run_no: int, update: Transaction
) -> None:
    existing_fact_df = update.get("fact_placement")
    merged_count = merge_fact(update, layers_at_cutoff).agg(count("*")).scalar()
    existing_count = (
        lit(0)
        if existing_fact_df is None
        else existing_fact_df.agg(count("*")).scalar()
    )
    fact_stats_df = update["fact_placement"].agg(
        count("*").alias("fact_rows"),
        count_flagged("is_accepted").alias("accepted_offers"),
        F.max("updated_at").alias("max_updated_at"),
        F.max("load_ts").alias("max_load_ts"),
    )
    inserted_count = col("fact_rows") - existing_count
    log_entry_df = fact_stats_df.select(
        lit(backfill_id).alias("backfill_id"),
        lit(run_no).alias("run_no"),
        inserted_count.alias("inserted_rows"),
        (merged_count - inserted_count).alias("updated_rows"),
        "*",
    )
    update.append(BACKFILL_LOG, log_entry_df)
