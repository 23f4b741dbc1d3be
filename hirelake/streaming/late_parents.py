"""Streaming offers with late-arriving parents. An offer row stays pending, with no TTL, until all its parents exist."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from hirelake.entities import ENTITIES, LOAD_ORDER, OFFERS, PARENT_ENTITIES, Entity
from hirelake.functions.bundles import with_packed_strings
from hirelake.functions.columns import any_of
from hirelake.operators.combine import union_all
from hirelake.operators.incremental import filter_newer_than_stored
from hirelake.operators.joins import flag_orphans_wide, drop_orphans
from hirelake.plans.cleaning import (
    TIEBREAK_COLUMNS,
    get_latest_records,
    filter_valid_offers,
)
from hirelake.plans.staging import stage
from hirelake.session import run_concurrently
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Release, Transaction, Warehouse
from hirelake.streaming.batches import is_small_batch, prefilter_by_key_hash
from hirelake.streaming.live_tables import live_table_name, upsert_newest
from hirelake.streaming.sink import start_stream

PENDING_OFFERS = "live_waiting_offers"
MISSING_PARENT_COLUMNS = {
    parent: f"missing_{parent.name}" for parent in PARENT_ENTITIES
}


def maintain_clean_tables(
    students: DataFrame,
    colleges: DataFrame,
    companies: DataFrame,
    offers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update all four clean tables from raw streams, regardless of arrival order or interleaving."""
    combined_stream = union_entity_rows(students, colleges, companies, offers)
    return start_stream(
        combined_stream, warehouse, PENDING_OFFERS, hold_and_release, every
    )


def union_entity_rows(*raw_dfs: DataFrame) -> DataFrame:
    """Union raw DataFrames given in ENTITIES order, nesting each row in a struct column named after its entity."""
    nested_dfs = (
        df.select(struct("*").alias(entity.name))
        for entity, df in zip(ENTITIES, raw_dfs, strict=True)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), nested_dfs
    )


def hold_and_release(update: Transaction, batch: DataFrame) -> None:
    """Upsert the batch's parent rows, then upsert offers whose parents all exist and store the rest as pending.

    Pending offers are rechecked when the batch contains one of their missing parents.
    """
    raw_by_entity = {
        entity: batch.filter(isnotnull(entity.name)).select(f"{entity.name}.*")
        for entity in ENTITIES
    }
    upserted_parents = run_concurrently(
        update.spark,
        (
            partial(upsert_newest, parent, update, raw_by_entity[parent])
            for parent in PARENT_ENTITIES
        ),
    )
    candidate_dfs = [filter_valid_offers(stage(OFFERS, raw_by_entity[OFFERS]))]
    for parent, parent_df in (
        zip(PARENT_ENTITIES, upserted_parents) if PENDING_OFFERS in update else ()
    ):
        retry_df = drop_orphans(
            update[PENDING_OFFERS].filter(MISSING_PARENT_COLUMNS[parent]),
            parent_df.select(parent.id),
        )
        candidate_dfs.append(retry_df.drop(*MISSING_PARENT_COLUMNS.values()))

    with ScratchFolder(update.spark) as scratch:
        candidates = scratch.keep(union_all(candidate_dfs))
        is_small = is_small_batch(candidates)

        def read_stored(entity: Entity) -> DataFrame | None:
            df = update.get(live_table_name(entity))
            return (
                prefilter_by_key_hash(df, candidates.select(*entity.keys))
                if is_small and df is not None
                else df
            )

        parent_ids = {
            flag: read_stored(parent).select(parent.id)
            for parent, flag in MISSING_PARENT_COLUMNS.items()
        }
        flagged_df = scratch.keep(flag_orphans_wide(candidates, parent_ids, scratch))
        has_missing_parent = any_of(MISSING_PARENT_COLUMNS.values())
        resolved_df = flagged_df.filter(~has_missing_parent).drop(
            *MISSING_PARENT_COLUMNS.values()
        )
        changes = filter_newer_than_stored(
            get_latest_records(OFFERS, resolved_df, whole=True),
            read_stored(OFFERS),
            OFFERS.keys,
            OFFERS.recency,
        )
        # A single shuffle both deduplicates the rows and partitions them to match the storage layout.
        pending_df = with_packed_strings(
            flagged_df.filter(has_missing_parent),
            LOAD_ORDER,
            lambda df: df.repartitionByRange(*LOAD_ORDER).distinct(),
        )
        run_concurrently(
            update.spark,
            [
                partial(
                    update.upsert,
                    live_table_name(OFFERS),
                    changes.drop("previous"),
                    OFFERS.keys,
                ),
                partial(
                    update.upsert,
                    PENDING_OFFERS,
                    pending_df,
                    TIEBREAK_COLUMNS,
                    remove=resolved_df,
                ),
            ],
        )


def get_offer_line_states(release: Release) -> DataFrame:
    """Return each offer line's clean values (if any), pending row count and missing-parent flags."""
    resolved_df = release[live_table_name(OFFERS)].selectExpr(
        *OFFERS.keys,
        "true AS released",
        *(parent.id for parent in PARENT_ENTITIES),
        "offer_status",
        "ctc_lpa",
        "updated_at",
    )
    pending_df = (
        release[PENDING_OFFERS]
        .groupBy(*OFFERS.keys)
        .agg(
            count("*").alias("waiting_rows"),
            *(bool_or(flag).alias(flag) for flag in MISSING_PARENT_COLUMNS.values()),
        )
    )
    defaults = {
        "released": False,
        "waiting_rows": 0,
        **dict.fromkeys(MISSING_PARENT_COLUMNS.values(), False),
    }
    return resolved_df.join(pending_df, list(OFFERS.keys), "full").fillna(defaults)
