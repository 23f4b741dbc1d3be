"""Tests against hand-calculated metrics for a warehouse with five offers. All names are fictional."""

from datetime import datetime

import pytest

from hirelake.entities import COLLEGES, COMPANIES, OFFERS, STUDENTS
from hirelake.plans import explorer
from hirelake.plans.layers import Layers
from hirelake.queries import loading, marts, quality, reports
from tests.samples import loaded, make_tables, make_record, write_tables
from tests.support import collect_sorted_tuples

JANUARY = datetime(2025, 1, 2)
FEBRUARY = datetime(2025, 2, 2)
# The company's industry changes from Software to Banking in February.
OFFER_FIELDS = (
    "offer_id",
    "student_id",
    "offer_date",
    "offer_status",
    "ctc_lpa",
    "monthly_stipend",
)
FIVE_OFFERS = [
    ("J1", "S1", "2025-01-10", "JOINED", 10.0, 0.0),
    ("J2", "S1", "2025-01-10", "JOINED", 10.01, 0.0),
    ("J3", "S2", "2025-02-15", "ACCEPTED", 20.0, 1000.0),
    ("J4", "S2", "2025-02-15", "REJECTED", 30.0, None),
    ("J5", "S3", "1999-01-01", "OFFERED", 4.0, 0.0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    students = [
        make_record(STUDENTS),
        *(
            make_record(STUDENTS, student_id=student_id, branch="Data")
            for student_id in ("S2", "S3")
        ),
    ]
    updated_company = make_record(
        COMPANIES, industry="Banking", updated_at="2025-02-01 00:00:00"
    )
    files = {
        "students/b/whole.csv": ["id", "S4", "S5"],
        "students/b/short.csv": ["id", "S6", '"S7'],
    }
    tables = make_tables(
        raw_students=loaded(STUDENTS, JANUARY, *students),
        raw_colleges=loaded(COLLEGES, JANUARY, make_record(COLLEGES)),
        raw_companies=loaded(COMPANIES, JANUARY, make_record(COMPANIES))
        + loaded(COMPANIES, FEBRUARY, updated_company),
        raw_offers=loaded(
            OFFERS,
            FEBRUARY,
            *(
                make_record(OFFERS, **dict(zip(OFFER_FIELDS, row)))
                for row in FIVE_OFFERS
            )
        ),
        landing_lines=[
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        ],
        delivery_notes=[
            {"note_id": note_id, "file_name": name, "expected_rows": 2}
            for note_id, name in enumerate(files)
        ],
    )
    return write_tables(tmp_path_factory.mktemp("five_offers"), tables)


def format_rows(df):
    return [" ".join(map(str, row)) for row in collect_sorted_tuples(df)]


def test_executive_summary(spark, folder):
    expected = "5 3 3 2 60.00 66.67 66.67 14.80 10.01 4.00 30.00 250.00 1 1"
    assert format_rows(marts.executive_summary(spark, folder)) == [expected]


def test_college_performance(spark, folder):
    df = marts.college_performance(spark, folder)
    assert format_rows(df.select(df.columns[8:])) == [
        "Civil 2026 2 1 2 2 200.00 10.01 10.01 10.00 10.01",
        "Data 2026 3 2 1 0 0.00 18.00 20.00 4.00 30.00",
    ]


def test_company_insights_use_current_version_for_offer_predating_history(
    spark, folder
):
    df = marts.company_insights(spark, folder)
    assert format_rows(df.select("industry", *df.columns[9:])) == [
        "Banking 3 1 0 33.33 0.00 18.00 20.00 500.00",
        "Software 2 2 2 100.00 100.00 10.01 10.01 0.00",
    ]


def test_explorer_excludes_offer_outside_date_dimension(spark, folder):
    df = marts.offer_explorer(spark, folder).select(
        "offer_id", "offer_month_name", "industry"
    )
    assert format_rows(df) == [
        "J1 Jan Software",
        "J2 Jan Software",
        "J3 Feb Banking",
        "J4 Feb Banking",
    ]
    banking_metrics_df = explorer.compute_filtered_metrics(
        Layers.from_inputs(spark, folder), {"industry": ["Banking"]}
    )
    assert collect_sorted_tuples(banking_metrics_df) == [(2, 25, 1, 0)]


def test_company_versions(spark, folder):
    assert format_rows(reports.company_change_log(spark, folder)) == [
        "E1 2025-02-02 00:00:00 industry Software Banking"
    ]
    assert format_rows(quality.dq_version_timelines(spark, folder)) == [
        "company 1 2 2 0 0 0 0",
        "student 3 3 1 0 0 0 0",
    ]


def test_calendar_activity(spark, folder):
    assert format_rows(
        reports.calendar_activity(spark, folder).filter("offers_made + joins_due > 0")
    ) == [
        "20250110 2025-01-10 2025 1 1 Jan 2 Fri False 2 0",
        "20250215 2025-02-15 2025 1 2 Feb 7 Sat True 2 0",
        "20250701 2025-07-01 2025 3 7 Jul 27 Tue False 0 3",
    ]


def test_load_reconciliation(spark, folder):
    assert format_rows(loading.load_reconciliation(spark, folder)) == [
        "b RAW_STUDENTS 2 1 3 1 4 PARTIAL"
    ]
