"""End-to-end CLI tests on a small warehouse with two weekly batches. All names are fictional."""

from decimal import Decimal

import pytest

from hirelake.cli import main
from hirelake.entities import COLLEGES, COMPANIES, OFFERS, STUDENTS
from hirelake.sources.warehouse import Warehouse
from tests.samples import write_landing_file, make_record
from tests.support import SimulatedCrash, stopped_at, collect_sorted_tuples


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Build a warehouse from two weekly batches. The second updates an offer, and its run crashes and is retried."""
    tmp_dir = tmp_path_factory.mktemp("cli")
    root = str(tmp_dir / "warehouse")
    landing_dir = tmp_dir / "landing"

    write_landing_file(
        landing_dir,
        STUDENTS,
        "week_1",
        make_record(STUDENTS),
        make_record(STUDENTS, student_id="S2"),
    )
    write_landing_file(landing_dir, COLLEGES, "week_1", make_record(COLLEGES))
    write_landing_file(
        landing_dir,
        COMPANIES,
        "week_1",
        make_record(COMPANIES),
        make_record(COMPANIES, company_id="E2", status="INACTIVE"),
    )
    write_landing_file(
        landing_dir,
        OFFERS,
        "week_1",
        make_record(OFFERS),
        make_record(OFFERS, offer_id="J2", student_id="S2", company_id="E2"),
    )
    assert main([root, "ingest", str(landing_dir)]) == 0
    assert main([root, "refresh", "--at", "2025-01-06"]) == 0
    assert main([root, "audit", "--strict"]) == 0

    overrides = {"updated_at": "2025-01-12 09:00:00"}
    updated_offer = make_record(OFFERS, offer_status=" joined", **overrides)
    new_offer = make_record(
        OFFERS, offer_id="J3", offer_date="2025-01-13", ctc_lpa=20, **overrides
    )
    write_landing_file(
        landing_dir,
        STUDENTS,
        "week_2",
        make_record(STUDENTS, branch="Data", **overrides),
    )
    write_landing_file(landing_dir, OFFERS, "week_2", updated_offer, new_offer)
    deliver_args = [root, "deliver", str(landing_dir), "--at", "2025-01-13"]
    with stopped_at(3), pytest.raises(SimulatedCrash):
        main(deliver_args)
    assert main(deliver_args) == 0
    return root


@pytest.fixture
def latest(spark, root):
    return Warehouse(spark, root).latest


def test_offers_join_to_student_version_as_of_offer_date(root, capsys):
    query = "SELECT offer_id, offer_status, branch FROM offer_explorer ORDER BY 1"
    assert main([root, "sql", query, "--role", "ROLE_ETL"]) == 0
    assert [line.split() for line in capsys.readouterr().out.splitlines()] == [
        ["OFFER_ID", "OFFER_STATUS", "BRANCH"],
        ["J1", "JOINED", "Civil"],
        ["J2", "OFFERED", "Civil"],
        ["J3", "OFFERED", "Data"],
    ]


def test_sql_prints_message_for_empty_result(root, capsys):
    assert (
        main([root, "sql", "SELECT * FROM company_insights WHERE company_id = 'E2'"])
        == 0
    )
    assert capsys.readouterr().out == "No rows.\n"


def test_show_prints_all_rows_and_enforces_role(root, capsys):
    assert main([root, "show", "dim_date"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1 + 3653
    assert (
        main([root, "show", "raw_students", "--role", "ROLE_INGEST", "--limit", "1"])
        == 0
    )
    assert capsys.readouterr().out.count("***MASKED***") == 2
    with pytest.raises(PermissionError):
        main([root, "show", "rejects", "--role", "ROLE_INGEST"])


def test_valid_deliveries_pass_schema_tests_and_release_checks(root, capsys):
    assert main([root, "verify"]) == 0
    output = capsys.readouterr().out
    assert (output.count("PASS"), output.count("True")) == (76, 11)


def test_strict_audit_fails_on_duplicate_keys(root, latest):
    assert main([root, "audit", "--strict"]) == 1
    audit_df = latest()["load_audit"].filter("entity = 'ALL_ENTITIES'")
    assert collect_sorted_tuples(audit_df.select("row_count", "status")) == [
        (0, "SUCCESS"),
        (2, "WARNING"),
    ]


def test_dashboard_cards(root, latest, capsys):
    assert main([root, "dashboard"]) == 0
    cards_df = latest()["dashboard_cards"].select(
        "total_offers", "placement_rate_pct", "avg_ctc", "median_ctc"
    )
    assert collect_sorted_tuples(cards_df) == [
        (3, Decimal("50.00"), Decimal("15.00"), Decimal("12.50"))
    ]
    assert main([root, "tables"]) == 0
    assert "dashboard_cards" in capsys.readouterr().out.splitlines()


def test_reports_are_saved_as_named_tables(root, latest):
    for name in ("student_change_log", "fact_rebuild_drift"):
        assert main([root, "report", name]) == 0
    assert collect_sorted_tuples(
        latest()["report_student_change_log"].drop("changed_at")
    ) == [("S1", "branch", "Civil", "Data")]
    assert latest()["report_fact_rebuild_drift"].isEmpty()


def test_export_applies_facet_filters_and_role(root, tmp_path):
    assert (
        main(
            [
                root,
                "export",
                str(tmp_path / "open"),
                "--offer-status",
                "OFFERED",
                "REJECTED",
            ]
        )
        == 0
    )
    lines = [
        line
        for path in (tmp_path / "open").glob("*.csv")
        for line in path.read_text().splitlines()[1:]
    ]
    assert [line.split(",")[0] for line in lines] == ["J3"]


def test_saved_models_score_new_offers(root, latest, tmp_path):
    assert (
        main([root, "train", str(tmp_path / "models"), "--before", "2025-01-13"]) == 0
    )
    assert main([root, "score", str(tmp_path / "models"), "--since", "2025-01-13"]) == 0
    assert collect_sorted_tuples(latest()["offer_scores"]) == [
        ("J3", 1, 1.0, pytest.approx(12.5), pytest.approx(7.5))
    ]


def test_maintenance_commands_without_data_changes_create_no_release(
    spark, root, latest, capsys
):
    initial_release_number = latest().number
    assert main([root, "triage"]) == 0
    assert capsys.readouterr().out.count("PARTIAL") == 6
    assert main([root, "withdraw", "week_9"]) == 0
    assert capsys.readouterr().out == "No rows.\n"
    assert main([root, "erase", "1990"]) == 0
    assert main([root, "publish", "--prefix", "weekly_"]) == 0
    assert spark.newSession().table("weekly_silver.stage_offers").count() == 4
    assert latest().number == initial_release_number


def test_stream_reads_entity_subdirectory(root, latest, tmp_path):
    latest()["raw_students"].write.parquet(str(tmp_path / "students"))
    assert main([root, "stream", "students", str(tmp_path)]) == 0
    assert collect_sorted_tuples(
        latest()["live_clean_students"].select("student_id", "branch")
    ) == [("S1", "Data"), ("S2", "Civil")]


def test_offers_orphaned_by_reload_count_only_in_metrics_without_college_join(
    spark, tmp_path
):
    root = str(tmp_path / "warehouse")
    for run_date, college_ids in (("2025-01-06", ["K1", "K2"]), ("2025-01-13", ["K1"])):
        landing_dir = tmp_path / run_date
        write_landing_file(landing_dir, STUDENTS, "full", make_record(STUDENTS))
        write_landing_file(landing_dir, COMPANIES, "full", make_record(COMPANIES))
        write_landing_file(
            landing_dir,
            COLLEGES,
            "full",
            *(
                make_record(COLLEGES, college_id=college_id)
                for college_id in college_ids
            )
        )
        write_landing_file(
            landing_dir,
            OFFERS,
            "full",
            make_record(OFFERS),
            make_record(OFFERS, offer_id="J2", college_id="K2"),
        )
        assert main([root, "load", str(landing_dir)]) == 0
        assert main([root, "refresh", "--at", run_date]) == 0
    assert main([root, "dashboard"]) == 0

    release = Warehouse(spark, root).latest()
    chart_values = dict(
        collect_sorted_tuples(release["dashboard_charts"].select("chart", "value"))
    )
    assert collect_sorted_tuples(release["dashboard_cards"].select("total_offers")) == [
        (2,)
    ]
    assert (chart_values["offers_by_industry"], chart_values["offers_by_status"]) == (
        2,
        1,
    )
