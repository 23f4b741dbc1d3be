"""Exactly-once `foreachBatch` sink for writing micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirelake.sources.warehouse import Transaction, Warehouse

# Maximum input size per micro-batch, which bounds the work lost on failure.
MAX_BATCH_BYTES = 16 << 30


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run `apply_batch` on each micro-batch, using `trigger_interval` if set and the `availableNow` trigger otherwise.

    A batch's writes are committed atomically in one release, together with its batch ID. Spark retries an interrupted
    batch on restart; if that batch was already committed, the retry is skipped. Batch IDs are scoped to the
    checkpoint's query ID because they restart from 0 if the checkpoint is lost.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # A Warehouse tracks every folder it writes, so use one per batch to bound memory in long-running streams.
        batch_warehouse = Warehouse(warehouse.spark, warehouse.root)
        batch_warehouse.apply_once(
            name, query_id, batch_id, lambda txn: apply_batch(txn, batch_df)
        )

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
