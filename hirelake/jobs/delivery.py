"""The standard incremental run: ingest newly landed files and republish the marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hirelake.jobs.load import create_raw_tables
from hirelake.jobs.refresh import refresh_warehouse
from hirelake.session import utc_now
from hirelake.sources.landing import LandingZone
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming.ingest import ingest_files


def process_delivery(
    landing_zone: LandingZone,
    warehouse: Warehouse,
    delivery_notes_df: DataFrame | None = None,
    at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Ingest new files, refresh the warehouse and return its marts. Safe to rerun after an interruption.

    The load and the snapshot share the timestamp `at`, so a later rebuild produces the same SCD2 surrogate keys.
    """
    at = at or utc_now()
    create_raw_tables(warehouse)
    ingest_files(landing_zone, warehouse, delivery_notes_df, at)
    return refresh_warehouse(warehouse, at)
