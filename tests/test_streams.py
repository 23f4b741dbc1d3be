"""Tests that live tables converge to their specification regardless of row order, batching, replays or failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from hirelake.entities import COMPANIES, ENTITIES, OFFERS, PARENT_ENTITIES, STUDENTS
from hirelake.jobs.build import CLEAN_PARENT_TABLES, rebuild
from hirelake.plans.catalog import DIMENSIONS
from hirelake.streaming import batches, late_parents, live_tables
from hirelake.streaming.replay import read_raw_stream
from tests.support import (
    assert_same_rows,
    collect_dicts,
    stopped_at,
    collect_sorted_tuples,
    make_warehouse,
)


@pytest.fixture
def streamed(spark, data_dir, tmp_path):
    """Return a runner that streams raw batches to a job, crashing it after it commits the second to force a replay."""

    def run_stream(job, entity, input_batches, prebuilt_tables=()):
        warehouse = make_warehouse(spark, data_dir, tmp_path / "warehouse")
        source_dir = tmp_path / "feed"
        source_dir.mkdir()
        with warehouse.update() as update:
            rebuild(update, *prebuilt_tables)
        for batch_id, batch in enumerate(input_batches):
            pq.write_table(batch, source_dir / f"{batch_id}.parquet")
            if batch_id == 1:
                with stopped_at(1, after_publishing=True), pytest.raises(
                    StreamingQueryException
                ):
                    job(
                        read_raw_stream(spark, entity, str(source_dir)), warehouse
                    ).awaitTermination()
            else:
                job(
                    read_raw_stream(spark, entity, str(source_dir)), warehouse
                ).awaitTermination()
        return warehouse.latest()

    return run_stream


def split_into_random_batches(table):
    indices = random.Random(5).sample(range(len(table)), len(table))
    return [table.take(indices[start::3]) for start in range(3)]


def test_live_students_handle_out_of_order_rows(streamed, tables, specification):
    first, second, _ = split_into_random_batches(tables["raw_students"])
    release = streamed(
        live_tables.maintain_clean_students,
        STUDENTS,
        [first, second, tables["raw_students"]],
    )
    students_df = live_tables.read_live_table(release, live_tables.LIVE_STUDENTS)
    assert_same_rows(collect_dicts(students_df), specification["clean_students"])


def test_dim_company_handles_backlog_with_split_and_reordered_loads(
    spark, warehouse, tables, specification, tmp_path
):
    (tmp_path / "feed").mkdir()
    for batch_id, batch in enumerate(
        split_into_random_batches(tables["raw_companies"])
    ):
        pq.write_table(batch, tmp_path / "feed" / f"{batch_id}.parquet")
    backlog = read_raw_stream(spark, COMPANIES, str(tmp_path / "feed"), batch_bytes=1)
    with stopped_at(2, after_publishing=True), pytest.raises(StreamingQueryException):
        live_tables.maintain_dim_company(backlog, warehouse).awaitTermination()
    live_tables.maintain_dim_company(backlog, warehouse).awaitTermination()

    assert warehouse.latest().number == 3
    versions_df = live_tables.read_live_table(
        warehouse.latest(), live_tables.LIVE_DIM_COMPANY
    )
    assert_same_rows(collect_dicts(versions_df), specification["dim_company"])


def test_offers_are_buffered_until_all_parents_arrive(
    spark, data_dir, specification, tmp_path
):
    def make_batch(update, *entities):
        entity_dfs = (
            update[entity.raw_table].filter(lit(entity in entities))
            for entity in ENTITIES
        )
        return late_parents.union_entity_rows(*entity_dfs)

    with make_warehouse(spark, data_dir, tmp_path).update() as update:
        late_parents.hold_and_release(update, make_batch(update, OFFERS, STUDENTS))
        assert update[live_tables.live_table_name(OFFERS)].isEmpty()
        late_parents.hold_and_release(update, make_batch(update, *PARENT_ENTITIES))
    cleaned_df = live_tables.read_live_table(
        update, live_tables.live_table_name(OFFERS)
    )
    assert_same_rows(collect_dicts(cleaned_df), specification["clean_offers"])
    assert_same_rows(
        collect_dicts(late_parents.get_offer_line_states(update)),
        specification["stream_late_parent_release"],
    )


def test_fact_handles_batches_too_large_to_broadcast(
    streamed, tables, specification, monkeypatch
):
    monkeypatch.setattr(batches, "SMALL_BATCH_ROWS", 10)
    release = streamed(
        live_tables.maintain_fact,
        OFFERS,
        split_into_random_batches(tables["raw_offers"]),
        DIMENSIONS,
    )
    assert_same_rows(
        collect_dicts(live_tables.read_live_table(release, live_tables.LIVE_FACT)),
        specification["fact_placement"],
    )


def test_fact_excludes_offers_for_clean_students_missing_from_dimension(
    spark, data_dir, tmp_path
):
    with make_warehouse(spark, data_dir, tmp_path).update() as update:
        rebuild(update, "clean_students", *DIMENSIONS)
        update.replace("dim_student", update["dim_student"].filter("student_id = 'S1'"))
        live_tables.upsert_fact(update, update["raw_offers"])
        assert collect_sorted_tuples(
            update[live_tables.LIVE_FACT].select("student_id").distinct()
        ) == [("S1",)]


def test_company_kpis_retract_superseded_offers(streamed, tables, specification):
    input_batches = split_into_random_batches(tables["raw_offers"])
    release = streamed(
        live_tables.maintain_company_kpis, OFFERS, input_batches, CLEAN_PARENT_TABLES
    )
    assert_same_rows(
        collect_dicts(live_tables.read_company_kpis(release)),
        specification["stream_company_kpis"],
    )
