"""Queries that replay a full raw table into the live tables, stopping and restarting the stream partway through."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.entities import COMPANIES, OFFERS, PARENT_ENTITIES, STUDENTS, Entity
from hirelake.jobs.build import CLEAN_PARENT_TABLES
from hirelake.queries.workspace import KEYED_DIMENSIONS, create_warehouse_with_tables
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Release, Warehouse
from hirelake.streaming import late_parents, live_tables, monitor
from hirelake.streaming.replay import replay


def _replay_entity(
    warehouse: Warehouse,
    entity: Entity,
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Release:
    with ScratchFolder(warehouse.spark) as scratch:
        replay(warehouse, {entity: 2}, job, scratch.path("feed"))
    return warehouse.latest()


def stream_clean_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned students table, maintained by streaming upserts."""
    release = _replay_entity(
        create_warehouse_with_tables(spark, data_dir),
        STUDENTS,
        live_tables.maintain_clean_students,
    )
    return live_tables.read_live_table(release, live_tables.LIVE_STUDENTS)


def stream_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 company dimension, with versions closed and opened as loads arrive."""
    release = _replay_entity(
        create_warehouse_with_tables(spark, data_dir),
        COMPANIES,
        live_tables.maintain_dim_company,
    )
    return live_tables.read_live_table(release, live_tables.LIVE_DIM_COMPANY)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table, maintained by streaming upserts using prebuilt dimensions."""
    release = _replay_entity(
        create_warehouse_with_tables(spark, data_dir, *KEYED_DIMENSIONS),
        OFFERS,
        live_tables.maintain_fact,
    )
    return live_tables.read_live_table(release, live_tables.LIVE_FACT)


def stream_company_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer KPIs per company, retracting an offer line's previous contribution when it is updated."""
    release = _replay_entity(
        create_warehouse_with_tables(spark, data_dir, *CLEAN_PARENT_TABLES),
        OFFERS,
        live_tables.maintain_company_kpis,
    )
    return live_tables.read_company_kpis(release)


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer data quality scorecard per delivery; violations are written to the rejects table."""
    return _replay_entity(
        create_warehouse_with_tables(spark, data_dir), OFFERS, monitor.monitor_offers
    )[monitor.SCORECARD_TABLE]


def stream_late_parent_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is released and what is pending per offer line when some parent rows arrive after all offers."""
    warehouse = create_warehouse_with_tables(spark, data_dir)
    batch_counts = {**dict.fromkeys(PARENT_ENTITIES, 2), OFFERS: 1}
    with ScratchFolder(spark) as scratch:
        replay(
            warehouse,
            batch_counts,
            late_parents.maintain_clean_tables,
            scratch.path("feed"),
        )
    return late_parents.get_offer_line_states(warehouse.latest())
