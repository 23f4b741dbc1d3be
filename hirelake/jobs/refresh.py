"""Incrementally refresh a warehouse from its raw tables: snapshot the parent tables and upsert changed offers."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.entities import OFFERS
from hirelake.functions.columns import timestamp_ntz_literal
from hirelake.jobs.build import CLEAN_PARENT_TABLES, rebuild
from hirelake.operators.history import compute_history_changes, build_history
from hirelake.operators.joins import drop_orphans
from hirelake.plans.catalog import DIMENSIONS, PUBLISHED_RELATIONS, publish_views
from hirelake.plans.dimensions import SCD2_DIMENSIONS, Scd2Dimension
from hirelake.plans.fact import VERSION_KEYS, select_changed_offers
from hirelake.plans.layers import Layers
from hirelake.session import run_concurrently, new_run_id, utc_now
from hirelake.sources.warehouse import Transaction, Warehouse


def extend_history(
    update: Transaction, dimension: Scd2Dimension, snapshots_df: DataFrame
) -> None:
    """Apply new snapshots to the SCD2 history table, closing superseded versions and inserting new ones."""
    changes_df = compute_history_changes(
        update.get(dimension.history_table),
        snapshots_df,
        dimension.key,
        dimension.tracked,
    )
    update.upsert(dimension.history_table, changes_df, [dimension.key, "valid_from"])


def take_snapshot(
    update: Transaction, dimension: Scd2Dimension, clean_df: DataFrame, at: datetime
) -> None:
    """Record a snapshot of `clean_df` as of `at` in the history table. This operation is idempotent."""
    extend_history(update, dimension, dimension.snapshot(clean_df, at))


def merge_fact(update: Transaction, layers: Layers) -> DataFrame:
    """Upsert offers newer than the fact table's high-water marks and return their new fact rows."""
    existing_df = update.get("fact_placement")
    changed_offers_df = select_changed_offers(
        layers.since_run(existing_df).whole("clean_offers"), existing_df
    )
    return update.upsert("fact_placement", layers.keyed(changed_offers_df), OFFERS.keys)


def _update_history(
    update: Transaction, dimension: Scd2Dimension, at: datetime
) -> None:
    """Take the snapshot as of `at`. For keys with later loads or versions, rebuild the history from `at` onward."""
    key = dimension.key
    clean_df = update[dimension.entity.clean_table]
    history_df = update.get(dimension.history_table)
    if history_df is not None:
        valid_df = Layers.of(update).valid(dimension.entity)
        later_loads_df = valid_df.filter(
            col("load_ts") > timestamp_ntz_literal(at)
        ).select(key)
        later_versions_df = history_df.filter(
            col("valid_from") >= timestamp_ntz_literal(at)
        ).select(key)
        backdated_keys_df = (
            valid_df.filter(col("load_ts") == timestamp_ntz_literal(at))
            .select(key)
            .intersect(later_loads_df.union(later_versions_df))
        )
        if not backdated_keys_df.isEmpty():
            existing_df = drop_orphans(history_df, backdated_keys_df)
            earlier_versions_df = existing_df.filter(
                col("valid_from") < timestamp_ntz_literal(at)
            ).drop("valid_to")
            snapshots_df = dimension.snapshots_per_load(
                drop_orphans(valid_df, backdated_keys_df)
            ).filter(col("valid_from") >= timestamp_ntz_literal(at))
            rebuilt_df = build_history(
                earlier_versions_df.unionByName(snapshots_df), key, dimension.tracked
            )
            update.restate(
                dimension.history_table, existing_df, rebuilt_df, [key, "valid_from"]
            )
            clean_df = clean_df.join(backdated_keys_df, key, "left_anti")
    take_snapshot(update, dimension, clean_df, at)


def _refresh_silver(update: Transaction, at: datetime) -> None:
    rebuild(update, *CLEAN_PARENT_TABLES)
    snapshot_tasks = (
        partial(_update_history, update, dimension, at) for dimension in SCD2_DIMENSIONS
    )
    run_concurrently(
        update.spark, [partial(rebuild, update, "clean_offers"), *snapshot_tasks]
    )


def _refresh_gold(update: Transaction, at: datetime) -> None:
    previous_dimensions = {
        dimension: update[dimension.table]
        for dimension in SCD2_DIMENSIONS
        if dimension.table in update
    }
    rebuild(update, *DIMENSIONS)
    merge_fact(update, Layers.of(update))
    # A backdated load can move a version's start earlier, changing the surrogate key that existing fact rows reference.
    for dimension, previous_df in previous_dimensions.items():
        recent_keys_df = previous_df.filter(
            col("eff_start_ts") >= timestamp_ntz_literal(at)
        ).select(dimension.surrogate)
        removed_keys_df = recent_keys_df.join(
            update[dimension.table], dimension.surrogate, "left_anti"
        )
        if not recent_keys_df.isEmpty() and not removed_keys_df.isEmpty():
            orphaned_facts_df = drop_orphans(
                update["fact_placement"], removed_keys_df
            ).drop(*VERSION_KEYS, "sk_college")
            update.upsert(
                "fact_placement",
                Layers.of(update).keyed(orphaned_facts_df),
                OFFERS.keys,
            )


def refresh_warehouse(
    warehouse: Warehouse, at: datetime | None = None, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Rebuild the clean tables, snapshot them as of `at`, upsert the fact table, then publish and return the marts.

    Also handles the initial run on a warehouse that has only raw tables. Pass the `run_id` of an interrupted refresh
    to skip its completed steps; otherwise they are rerun idempotently. Rows loaded as of `at` are inserted at the
    correct point in the history tables even if later loads already exist.
    """
    run_id = run_id or new_run_id("refresh")
    at = at or utc_now()
    for step_index, refresh_step in enumerate([_refresh_silver, _refresh_gold]):
        warehouse.apply_once(
            "refresh", run_id, step_index, partial(refresh_step, at=at)
        )
    return publish_views(Layers.of(warehouse.latest()), PUBLISHED_RELATIONS["semantic"])
