"""Streaming data quality checks for offers, with a scorecard row per `batch_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from hirelake.entities import OFFERS
from hirelake.functions.columns import any_of
from hirelake.jobs.audit import append_rejects
from hirelake.operators.incremental import compute_running_totals
from hirelake.plans.checks import OFFER_FLAGS, flag_offers, build_reject_rows
from hirelake.session import run_concurrently, new_run_id, utc_now
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Transaction, Warehouse
from hirelake.streaming.batches import MicroBatch
from hirelake.streaming.sink import start_stream

SCORECARD_TABLE = "live_offer_scorecard"


def check_offers(update: Transaction, raw: DataFrame) -> None:
    """Append the micro-batch's violations to the rejects table and add its counts to the scorecard."""
    with ScratchFolder(update.spark) as scratch:
        parent_ids = MicroBatch(update, OFFERS, raw).raw_parent_ids()
        invalid_df = scratch.keep(
            flag_offers(raw, parent_ids, scratch).filter(any_of(OFFER_FLAGS))
        )
        row_counts = raw.groupBy("batch_id").agg(count("*").alias("row_count"))
        failure_counts = invalid_df.groupBy("batch_id").agg(
            *(count_if(flag).alias(flag) for flag in OFFER_FLAGS),
            count("*").alias("failing_rows"),
        )
        totals = compute_running_totals(
            row_counts.join(failure_counts, "batch_id", "left").fillna(0),
            update.get(SCORECARD_TABLE),
            ["batch_id"],
        )
        scorecard = totals.withColumn(
            "status", expr("if(failing_rows = 0, 'SUCCESS', 'WARNING')")
        )
        rejects = build_reject_rows(invalid_df, OFFERS.raw_schema.names)
        run_concurrently(
            update.spark,
            [
                lambda: append_rejects(update, rejects, new_run_id("dq"), utc_now()),
                lambda: update.upsert(SCORECARD_TABLE, scorecard, ["batch_id"]),
            ],
        )


def monitor_offers(
    raw_offers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Run the audit job's offer checks on each incoming row, validating foreign keys against the raw parent tables."""
    return start_stream(raw_offers, warehouse, SCORECARD_TABLE, check_offers, every)
