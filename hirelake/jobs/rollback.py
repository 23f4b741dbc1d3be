"""Roll back a faulty delivery from a built warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from hirelake.entities import ENTITIES, Entity
from hirelake.functions.columns import timestamp_ntz_literal
from hirelake.jobs.build import BUILD_STEPS
from hirelake.jobs.load import log_audit
from hirelake.operators.combine import union_all
from hirelake.plans.catalog import PUBLISHED_RELATIONS, publish_views
from hirelake.plans.fact import find_changed_lines
from hirelake.plans.layers import Layers
from hirelake.session import run_concurrently, utc_now
from hirelake.sources.warehouse import Transaction, Warehouse

WITHDRAWAL_EFFECTS = "withdrawal_effects"
# Placeholder file name for withdrawals in the audit log.
WITHDRAWAL_FILE_NAME = "DELIVERY_WITHDRAWAL"


def withdraw_delivery(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Move a delivery's raw rows to the withdrawn_* tables, rebuild all layers, and return the affected offer lines.

    Removing a version shifts the keys of later versions, and removing a parent row orphans offers from other
    deliveries, so all layers are rebuilt from the remaining rows. Changes are committed atomically in one release;
    rerun the job if it is interrupted. An unknown or already withdrawn delivery is a no-op that returns the lines
    affected by the earlier withdrawal, if any.
    """
    before = warehouse.latest()
    batch_ids_df = union_all(
        before[entity.raw_table].select("batch_id") for entity in ENTITIES
    )
    if not batch_ids_df.filter(col("batch_id") == batch_id).isEmpty():
        with warehouse.update() as update:
            quarantine_tasks = (
                partial(_quarantine, update, entity, batch_id) for entity in ENTITIES
            )
            log_audit(
                update, union_all(run_concurrently(update.spark, quarantine_tasks))
            )
            for step in BUILD_STEPS:
                step(update)
            changed_lines_df = find_changed_lines(
                before["fact_placement"], update["fact_placement"], update.scratch
            )
            update.append(
                WITHDRAWAL_EFFECTS,
                changed_lines_df.withColumn("withdrawn", lit(batch_id)),
            )
    after = warehouse.latest()
    publish_views(Layers.of(after), PUBLISHED_RELATIONS["semantic"])
    if WITHDRAWAL_EFFECTS not in after:
        return find_changed_lines(
            after["fact_placement"].limit(0), after["fact_placement"].limit(0)
        )
    return (
        after[WITHDRAWAL_EFFECTS].filter(col("withdrawn") == batch_id).drop("withdrawn")
    )


def _quarantine(update: Transaction, entity: Entity, batch_id: str) -> DataFrame:
    """Quarantine the entity's rows for `batch_id`, rewriting only the affected folders, and return an audit entry."""
    is_withdrawn = col("batch_id") == batch_id
    withdrawn_df = update.append(
        f"withdrawn_{entity.folder}", update[entity.raw_table].filter(is_withdrawn)
    )
    update.edit(
        entity.raw_table,
        lambda df: df.filter(is_withdrawn),
        lambda df: df.filter(~is_withdrawn),
    )
    return withdrawn_df.agg(
        lit(WITHDRAWAL_FILE_NAME).alias("file_name"),
        lit(batch_id).alias("batch_id"),
        lit(entity.label).alias("entity"),
        timestamp_ntz_literal(utc_now()).alias("load_ts"),
        count("*").alias("row_count"),
        lit("WITHDRAWN").alias("status"),
    )
