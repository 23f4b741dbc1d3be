"""Tables maintained incrementally from raw streams, eventually consistent with their batch equivalents.

They are stored as live_NAME alongside the batch tables, with the lineage columns needed to rank an incoming row against
the stored one. Read them with `read_live_table`. An offer row is included only if its parents exist in the warehouse on
arrival; see `late_parents` for the job that handles late-arriving parents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from hirelake.entities import COMPANIES, OFFERS, STUDENTS, Entity
from hirelake.functions.columns import stack
from hirelake.functions.measures import percent, ratio
from hirelake.operators.incremental import (
    compute_running_totals,
    filter_newer_than_stored,
)
from hirelake.operators.joins import drop_orphans
from hirelake.operators.ranking import keep_newest
from hirelake.plans.cleaning import TIEBREAK_COLUMNS
from hirelake.plans.dimensions import COMPANY_DIMENSION
from hirelake.session import run_concurrently
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Release, Transaction, Warehouse
from hirelake.streaming.batches import MicroBatch
from hirelake.streaming.sink import start_stream

LIVE_STUDENTS = "live_clean_students"
LIVE_DIM_COMPANY = "live_dim_company"
LIVE_FACT = "live_fact_placement"
LIVE_COMPANY_KPIS = "live_company_kpis"

# The latest record per company and load.
COMPANY_LOADS = "live_company_loads"
# Each offer line's current contribution to its company's KPIs.
COUNTED_OFFERS = "live_counted_offers"
_KPI_INPUT_COLUMNS = (
    "company_id",
    "offer_status",
    "is_accepted",
    "is_joined",
    "ctc_lpa",
)


def live_table_name(entity: Entity) -> str:
    return f"live_{entity.clean_table}"


def read_live_table(release: Release, name: str) -> DataFrame:
    """Read a live table, dropping the tiebreak columns to match the batch table's schema."""
    return release[name].drop(*TIEBREAK_COLUMNS)


def read_company_kpis(release: Release) -> DataFrame:
    """Read live KPIs for companies with offers. A company whose offers were all reassigned remains stored at zero."""
    return release[LIVE_COMPANY_KPIS].filter("total_offers > 0").drop("ctc_total")


def upsert_newest(parent: Entity, update: Transaction, raw: DataFrame) -> DataFrame:
    """Upsert and return the batch's records that are new or newer than the stored version."""
    changes = MicroBatch(update, parent, raw).winners(
        live_table_name(parent), whole=True
    )
    return update.upsert(live_table_name(parent), changes.drop("previous"), parent.keys)


def upsert_fact(update: Transaction, raw: DataFrame) -> None:
    """Add dimension keys to the batch's new or updated offer lines and upsert them into the fact table."""
    batch = MicroBatch(update, OFFERS, raw)
    offers = batch.winners(LIVE_FACT, whole=True).drop("previous")
    update.upsert(
        LIVE_FACT, batch.layers.keyed(offers, keep=TIEBREAK_COLUMNS), OFFERS.keys
    )


def extend_company_versions(update: Transaction, raw: DataFrame) -> None:
    """Update the SCD Type 2 company dimension, treating each load as one snapshot even if late or split across batches.

    The latest record per company and load is stored in COMPANY_LOADS. Versions of the affected companies are
    recomputed from those records, and only the versions that changed are written.
    """
    batch = MicroBatch(update, COMPANIES, raw)
    key = COMPANY_DIMENSION.key
    snapshot_keys = [key, "load_ts"]
    latest_per_load = keep_newest(batch.valid, snapshot_keys, COMPANIES.recency)
    changes = filter_newer_than_stored(
        latest_per_load, batch.stored(COMPANY_LOADS), snapshot_keys, COMPANIES.recency
    )
    changed_keys = (
        update.upsert(COMPANY_LOADS, changes.drop("previous"), snapshot_keys)
        .select(key)
        .distinct()
    )
    with ScratchFolder(update.spark) as scratch:
        history = COMPANY_DIMENSION.history(
            drop_orphans(batch.stored(COMPANY_LOADS), changed_keys)
        )
        versions = scratch.keep(COMPANY_DIMENSION.dimension(history))
        update.create(LIVE_DIM_COMPANY, versions.schema)
        stored_versions = drop_orphans(batch.stored(LIVE_DIM_COMPANY), changed_keys)
        update.restate(
            LIVE_DIM_COMPANY, stored_versions, versions, [key, "eff_start_ts"]
        )


def adjust_company_kpis(update: Transaction, raw: DataFrame) -> None:
    """Update company KPIs by adding each changed offer line's new values and retracting its previous ones."""
    with ScratchFolder(update.spark) as scratch:
        latest_offers = MicroBatch(update, OFFERS, raw).winners(
            COUNTED_OFFERS, carry=_KPI_INPUT_COLUMNS
        )
        changes = scratch.keep(
            latest_offers.select(
                *OFFERS.keys, *OFFERS.recency, *_KPI_INPUT_COLUMNS, "previous"
            )
        )
        addition = (lit(1), *_KPI_INPUT_COLUMNS)
        retraction = (lit(-1), *(f"previous.{name}" for name in _KPI_INPUT_COLUMNS))
        signed_changes = changes.select(
            stack([addition, retraction], "sign", *_KPI_INPUT_COLUMNS)
        ).filter("company_id IS NOT NULL")
        deltas = signed_changes.groupBy("company_id").agg(
            expr("sum(sign) AS total_offers"),
            expr("sum(if(offer_status = 'OFFERED', sign, 0)) AS open_offers"),
            expr("sum(sign * is_accepted) AS accepted_offers"),
            expr("sum(sign * is_joined) AS joined_offers"),
            expr("sum(sign * ctc_lpa) AS ctc_total"),
        )
        kpis = compute_running_totals(
            deltas, update.get(LIVE_COMPANY_KPIS), ["company_id"]
        ).withColumns(
            {
                "acceptance_rate_pct": percent("accepted_offers", "total_offers"),
                "avg_ctc": ratio("ctc_total", "total_offers"),
            }
        )
        run_concurrently(
            update.spark,
            [
                lambda: update.upsert(
                    COUNTED_OFFERS, changes.drop("previous"), OFFERS.keys
                ),
                lambda: update.upsert(LIVE_COMPANY_KPIS, kpis, ["company_id"]),
            ],
        )


def maintain_clean_students(
    raw_students: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest valid record for each student, regardless of arrival order."""
    return start_stream(
        raw_students, warehouse, LIVE_STUDENTS, partial(upsert_newest, STUDENTS), every
    )


def maintain_dim_company(
    raw_companies: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the SCD Type 2 company dimension, with effective dates from load_ts rather than processing time."""
    return start_stream(
        raw_companies, warehouse, LIVE_DIM_COMPANY, extend_company_versions, every
    )


def maintain_fact(
    raw_offers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Validate offers, look up their dimension keys and upsert them into the fact table, regardless of arrival order."""
    return start_stream(raw_offers, warehouse, LIVE_FACT, upsert_fact, every)


def maintain_company_kpis(
    raw_offers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain offer KPIs per company, counting only the latest valid record of each offer line."""
    return start_stream(
        raw_offers, warehouse, LIVE_COMPANY_KPIS, adjust_company_kpis, every
    )
