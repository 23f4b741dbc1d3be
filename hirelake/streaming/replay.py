"""Backfill a new live table by replaying raw tables through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hirelake.entities import Entity
from hirelake.functions.columns import timestamp_ntz_literal
from hirelake.session import run_concurrently
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming.sink import MAX_BATCH_BYTES


def read_raw_stream(
    spark: SparkSession, entity: Entity, folder: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream an entity's raw Parquet files from `folder`, up to `batch_bytes` (or one larger file) per micro-batch."""
    reader = spark.readStream.schema(entity.raw_schema).options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(folder)


def replay(
    warehouse: Warehouse,
    chunk_counts: Mapping[Entity, int],
    job: Callable[..., StreamingQuery],
    staging_dir: str,
) -> None:
    """Replay raw tables through `job` by writing them to `staging_dir` in load order, split per `chunk_counts`.

    `job` takes one stream per entity, followed by the warehouse. It terminates after each chunk and is restarted from
    its checkpoint for the next.
    """
    spark = warehouse.spark
    release = warehouse.latest()
    folders = {entity: f"{staging_dir}/{entity.folder}" for entity in chunk_counts}
    for chunks in zip_longest(
        *(
            _split_by_load_time(release[entity.raw_table], n)
            for entity, n in chunk_counts.items()
        )
    ):
        pending_writes = (
            (df, folder)
            for df, folder in zip(chunks, folders.values())
            if df is not None
        )
        run_concurrently(
            spark,
            (
                partial(df.write.mode("append").parquet, folder)
                for df, folder in pending_writes
            ),
        )
        job(
            *(
                read_raw_stream(spark, entity, folder)
                for entity, folder in folders.items()
            ),
            warehouse,
        ).awaitTermination()


def _split_by_load_time(df: DataFrame, num_chunks: int) -> Iterator[DataFrame]:
    """Split `df` into `num_chunks` equal time intervals between its minimum and maximum `load_ts`."""
    min_ts, max_ts = df.agg(F.min("load_ts"), F.max("load_ts")).first()
    for i in range(1, num_chunks if min_ts else 1):
        cutoff = timestamp_ntz_literal(min_ts + (max_ts - min_ts) / num_chunks * i)
        yield df.filter(col("load_ts") <= cutoff)
        df = df.filter(col("load_ts") > cutoff)
    yield df
