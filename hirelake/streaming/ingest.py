"""Streaming ingestion of landing-zone CSV files into the raw tables, exactly once per file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from hirelake.jobs.load import (
    AUDIT_SCHEMA,
    LOAD_AUDIT,
    announced_totals,
    count_records,
    log_audit,
    reconcile,
    store_lines,
)
from hirelake.operators.joins import lookup_join
from hirelake.session import utc_now
from hirelake.sources.landing import LandingZone, is_entity_file
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Transaction, Warehouse
from hirelake.streaming.sink import MAX_BATCH_BYTES, start_stream


def ingest_files(
    zone: LandingZone,
    warehouse: Warehouse,
    delivery_notes: DataFrame | None = None,
    load_ts: datetime | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Ingest new files, stamping rows with `load_ts` (default: the micro-batch's processing time).

    Each file gets an audit entry when it is loaded. Entries are also written when a file is announced but missing, when
    it is skipped, and whenever `delivery_notes` change its expected row count. The audit table is also used to exclude
    files already ingested by a batch load, which the stream's checkpoint does not track.
    """
    expected_totals = (
        None
        if delivery_notes is None
        else announced_totals(delivery_notes, zone.entities)
    )

    def load_batch(txn: Transaction, new_files: DataFrame) -> None:
        batch_ts = load_ts or utc_now()
        with ScratchFolder(warehouse.spark) as scratch:
            lines = zone.number(zone.lines_of(new_files), scratch)
            if LOAD_AUDIT in txn:
                loaded_files = (
                    txn[LOAD_AUDIT]
                    .filter("row_count + malformed_rows > 0")
                    .select("file_name")
                )
                lines = lookup_join(lines, loaded_files, ["file_name"], "left_anti")
            store_lines(
                txn,
                zone.entities,
                lines,
                reconcile(count_records(lines), expected_totals, batch_ts),
                batch_ts,
                replace=False,
            )

    start_stream(
        zone.arrivals(batch_bytes), warehouse, "ingest", load_batch
    ).awaitTermination()
    _audit_file_status_changes(zone, warehouse, expected_totals, load_ts or utc_now())


def _audit_file_status_changes(
    zone: LandingZone,
    warehouse: Warehouse,
    expected_totals: DataFrame | None,
    at: datetime,
) -> None:
    """Write audit entries for announced or skipped files whose current status and counts are not yet logged."""
    skipped_files = zone.skipped_files()
    release = warehouse.latest()
    if expected_totals is None and not skipped_files:
        return
    audit_df = (
        release[LOAD_AUDIT]
        if LOAD_AUDIT in release
        else warehouse.spark.createDataFrame([], AUDIT_SCHEMA)
    )
    counts = (
        audit_df.filter(is_entity_file(zone.entities))
        .groupBy("file_name")
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("malformed_rows").alias("malformed_rows"),
        )
    )
    file_state = struct("file_name", "row_count", "expected_rows", "status").alias(
        "standing"
    )
    entries = (
        reconcile(counts, expected_totals, at, skipped_files)
        .filter("announced OR status = 'SKIPPED'")
        .select("*", file_state)
    )
    new_entries = entries.join(audit_df.select(file_state), "standing", "left_anti")
    if not new_entries.isEmpty():
        with warehouse.update() as txn:
            log_audit(txn, new_entries)
