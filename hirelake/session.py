"""Spark session setup, timestamps and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Adaptive query execution, which is on by default, splits skewed join partitions. These options lower its thresholds
# and force the optimization even when it adds a shuffle; otherwise it would keep the skewed plan.
SKEW_OPTIONS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}
# IDs and codes take 10 to 30 times more space in a sort or a hash table than in a file or a shuffle. With Spark's
# default partition sizes (128 MB for files, 64 MB for shuffles), a single task would need gigabytes of memory.
TASK_SIZE_OPTIONS = {
    "spark.sql.files.maxPartitionBytes": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
}
SESSION_OPTIONS = {
    **SKEW_OPTIONS,
    **TASK_SIZE_OPTIONS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A build generates more classes than the default codegen cache holds, and recompiled classes must warm up again.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the options the jobs are tuned for. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("hirelake").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_skew_defaults(spark: SparkSession) -> None:
    """Apply SKEW_OPTIONS to an externally created session without overriding existing settings."""
    _set_conf_defaults(spark, SKEW_OPTIONS)


def apply_task_size_defaults(spark: SparkSession) -> None:
    """Apply TASK_SIZE_OPTIONS to an externally created session without overriding existing settings."""
    _set_conf_defaults(spark, TASK_SIZE_OPTIONS)


def _set_conf_defaults(spark: SparkSession, options: Mapping[str, str]) -> None:
    for name, value in options.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores all timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_run_id(prefix: str) -> str:
    """Generate a unique, human-readable ID for a job run."""
    return f"{prefix}_{utc_now():%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}"


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small tables don't leave the cluster idle."""
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
