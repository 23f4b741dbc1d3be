"""Tests for incremental fact table loads against a row-by-row reference merge."""

from datetime import datetime

import pyarrow as pa
import pytest

from hirelake.entities import COLLEGES, ENTITIES, OFFERS, STUDENTS
from hirelake.jobs.backfill import BACKFILL_LOG, backfill_fact
from hirelake.jobs.build import build_tables
from hirelake.jobs.delivery import process_delivery
from hirelake.jobs.publish import publish_catalog
from hirelake.jobs.refresh import refresh_warehouse
from hirelake.plans.layers import Layers
from hirelake.plans.marts import offer_explorer
from hirelake.queries import gold
from hirelake.queries.definitions import read_sql_file
from hirelake.sources.landing import LandingZone
from tests.brute_force import (
    SqlOracle,
    index_by_offer_line,
    max_non_null,
    merge_incrementally,
    filter_past_high_water_marks,
)
from tests.samples import (
    write_landing_file,
    loaded,
    make_tables,
    make_record,
    write_tables,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_dicts,
    stopped_at,
    collect_sorted_tuples,
    make_warehouse,
)


@pytest.fixture(scope="module")
def first_fact(specification):
    return specification.loaded_before(gold.FIRST_RUN_TS)["fact_placement"]


@pytest.fixture(scope="module")
def rebuilt(specification):
    return specification["fact_placement"]


def run_backfill(oracle, cutoffs):
    """Return the expected fact rows and backfill log after one incremental run per cutoff."""
    fact_rows, log = [], []
    for run_no, cutoff in enumerate(cutoffs, start=1):
        source_rows = oracle.loaded_before(cutoff)["fact_placement"]
        delta_keys = index_by_offer_line(
            filter_past_high_water_marks(source_rows, fact_rows)
        ).keys()
        existing_keys = index_by_offer_line(fact_rows).keys()
        fact_rows = merge_incrementally(fact_rows, source_rows)
        log.append(
            {
                "run_no": run_no,
                "inserted_rows": len(delta_keys - existing_keys),
                "updated_rows": len(delta_keys & existing_keys),
                "fact_rows": len(fact_rows),
                "accepted_offers": sum(row["is_accepted"] for row in fact_rows),
                "max_updated_at": max_non_null(fact_rows, "updated_at"),
                "max_load_ts": max_non_null(fact_rows, "load_ts"),
            }
        )
    return fact_rows, log


def test_delta_contains_rows_past_either_high_water_mark(
    spark, data_dir, first_fact, rebuilt
):
    columns = (
        "offer_id",
        "offer_line_id",
        "offer_status",
        "ctc_lpa",
        "updated_at",
        "load_ts",
        "batch_id",
    )
    existing_by_key = index_by_offer_line(first_fact)
    expected = [
        {
            **{column: row[column] for column in columns},
            "merge_action": "update" if key in existing_by_key else "insert",
        }
        for key, row in index_by_offer_line(
            filter_past_high_water_marks(rebuilt, first_fact)
        ).items()
    ]
    assert {row["merge_action"] for row in expected} == {"update", "insert"}
    assert_same_rows(
        collect_dicts(gold.fact_incremental_delta(spark, data_dir)), expected
    )


def test_merge_upserts_delta_and_preserves_other_rows(
    spark, data_dir, first_fact, rebuilt
):
    assert_same_rows(
        collect_dicts(gold.fact_incremental_merge(spark, data_dir)),
        merge_incrementally(first_fact, rebuilt),
    )


def test_drift_reports_rows_that_differ_from_full_rebuild(
    spark, data_dir, first_fact, rebuilt
):
    merged_by_key = index_by_offer_line(merge_incrementally(first_fact, rebuilt))
    expected = []
    for key, rebuilt_row in index_by_offer_line(rebuilt).items():
        merged_row = merged_by_key.get(key, {})
        if changed_columns := {
            column
            for column in rebuilt_row
            if rebuilt_row[column] != merged_row.get(column)
        }:
            drift_type = (
                "keys" if changed_columns <= {"sk_student", "sk_company"} else "values"
            )
            expected.append(
                {
                    "offer_id": rebuilt_row["offer_id"],
                    "offer_line_id": rebuilt_row["offer_line_id"],
                    "drift": drift_type if merged_row else "missing",
                    "merged_sk_student": merged_row.get("sk_student"),
                    "rebuilt_sk_student": rebuilt_row["sk_student"],
                    "merged_sk_company": merged_row.get("sk_company"),
                    "rebuilt_sk_company": rebuilt_row["sk_company"],
                }
            )
    assert {row["drift"] for row in expected} == {"missing", "values", "keys"}
    assert_same_rows(collect_dicts(gold.fact_rebuild_drift(spark, data_dir)), expected)


def test_backfill_logs_metrics_per_run(spark, data_dir, specification):
    _, expected_log = run_backfill(specification, gold.BACKFILL_CUTOFFS)
    assert_same_rows(collect_dicts(gold.fact_backfill(spark, data_dir)), expected_log)


def test_interrupted_backfill_resumes_from_first_incomplete_run(
    spark, data_dir, specification, tmp_path
):
    warehouse = make_warehouse(spark, data_dir, tmp_path)
    cutoffs = [datetime(2020, 1, 1), datetime(2025, 1, 1), datetime(2025, 10, 1)]
    # The first release publishes the dimensions, so the fourth release belongs to the third run.
    with stopped_at(4), pytest.raises(SimulatedCrash):
        backfill_fact(warehouse, cutoffs, "catch_up")
    assert warehouse.latest()[BACKFILL_LOG].count() == 2

    expected_fact, expected_log = run_backfill(specification, cutoffs)
    assert_same_rows(
        collect_dicts(backfill_fact(warehouse, cutoffs, "catch_up")), expected_log
    )
    assert_same_rows(collect_dicts(warehouse.latest()["fact_placement"]), expected_fact)

    final_release_number = warehouse.latest().number
    backfill_fact(warehouse, cutoffs, "catch_up")
    assert warehouse.latest().number == final_release_number


def test_backfill_adds_dimension_versions_referenced_by_offers(spark, tmp_path):
    first_load_ts = datetime(2025, 1, 2)
    missed_load_ts = datetime(2025, 2, 2)
    rows_by_table = {
        entity.raw_table: loaded(entity, first_load_ts, make_record(entity))
        for entity in ENTITIES
    }
    warehouse = make_warehouse(
        spark,
        write_tables(tmp_path / "first", make_tables(**rows_by_table)),
        tmp_path / "warehouse",
    )
    refresh_warehouse(warehouse, at=datetime(2025, 1, 3))

    rows_by_table["raw_students"] += loaded(
        STUDENTS, missed_load_ts, make_record(STUDENTS, branch="Data")
    )
    rows_by_table["raw_colleges"] += loaded(
        COLLEGES, missed_load_ts, make_record(COLLEGES, college_id="K2")
    )
    rows_by_table["raw_offers"] += loaded(
        OFFERS,
        missed_load_ts,
        make_record(OFFERS, offer_id="J2", offer_date="2025-02-10", college_id="K2"),
    )
    warehouse = make_warehouse(
        spark,
        write_tables(tmp_path / "all", make_tables(**rows_by_table)),
        tmp_path / "warehouse",
    )
    backfill_fact(warehouse, [datetime(2025, 3, 1)], "catch_up")

    explorer_df = offer_explorer(Layers.of(warehouse.latest()))
    assert collect_sorted_tuples(
        explorer_df.select("offer_id", "branch", "college_id")
    ) == [("J1", "Civil", "K1"), ("J2", "Data", "K2")]


@pytest.mark.parametrize("cutoffs", [[], [datetime(2026, 1, 1), datetime(2025, 1, 1)]])
def test_backfill_rejects_empty_or_unsorted_cutoffs(warehouse, cutoffs):
    with pytest.raises(ValueError, match="ascending"):
        backfill_fact(warehouse, cutoffs, "catch_up")


def test_refresh_from_landing_files_computes_kpis_from_merged_fact(
    spark, data_dir, specification, rebuilt
):
    fact_rows = merge_incrementally(
        rebuilt, specification.with_landed_files(gold.REFRESH_RUN_TS)["fact_placement"]
    )
    assert len(fact_rows) > len(rebuilt)
    expected = SqlOracle({"fact_placement": pa.Table.from_pylist(fact_rows)}).query(
        read_sql_file("executive_summary")
    )
    assert_same_rows(collect_dicts(gold.landing_to_kpis_run(spark, data_dir)), expected)


def test_backdated_delivery_is_inserted_into_history_chronologically(spark, tmp_path):
    january, february, march = (datetime(2025, month, 2) for month in (1, 2, 3))

    def make_student(student_id, branch, updated_at):
        return make_record(
            STUDENTS, student_id=student_id, branch=branch, updated_at=str(updated_at)
        )

    rows_by_table = {
        entity.raw_table: loaded(entity, january, make_record(entity))
        for entity in ENTITIES
    }
    rows_by_table["raw_students"] = loaded(
        STUDENTS,
        january,
        *(
            make_student(student_id, "Civil", january)
            for student_id in ("S1", "S2", "S3")
        ),
    )
    rows_by_table["raw_students"] += loaded(
        STUDENTS,
        march,
        make_student("S1", "Data", march),
        make_student("S2", "Civil", march),
    )
    rows_by_table["raw_offers"] = loaded(
        OFFERS, march, make_record(OFFERS, offer_date="2025-03-10")
    )
    warehouse = make_warehouse(
        spark,
        write_tables(tmp_path / "raw", make_tables(**rows_by_table)),
        tmp_path / "warehouse",
    )
    build_tables(warehouse)
    write_landing_file(
        tmp_path / "landing",
        STUDENTS,
        "late",
        *(
            make_student(student_id, "Data", february)
            for student_id in ("S1", "S2", "S3")
        ),
    )
    marts = process_delivery(
        LandingZone(spark, str(tmp_path / "landing")), warehouse, at=february
    )

    assert collect_sorted_tuples(
        warehouse.latest()["student_history"].select(
            "student_id", "valid_from", "valid_to", "branch"
        )
    ) == [
        ("S1", january, february, "Civil"),
        ("S1", february, None, "Data"),
        ("S2", january, february, "Civil"),
        ("S2", february, march, "Data"),
        ("S2", march, None, "Civil"),
        ("S3", january, february, "Civil"),
        ("S3", february, None, "Data"),
    ]
    assert collect_sorted_tuples(
        marts["offer_explorer"].select("student_id", "branch")
    ) == [("S1", "Data")]
    raw_students_table = publish_catalog(warehouse.latest(), "backdated_")[
        "raw_students"
    ]
    assert spark.newSession().table(raw_students_table).count() == 8
