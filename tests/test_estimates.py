"""Tests that approximate metrics are within tolerance and all other metrics match exactly."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hirelake.plans.estimates import CTC_PERCENTILES
from hirelake.plans.marts import EXECUTIVE_DISTINCT_COUNTS
from hirelake.queries import marts
from tests.brute_force import SqlOracle
from tests.samples import make_tables, read_tables, with_edge_case_rows, write_tables
from tests.support import assert_same_rows, collect_dicts, drop_columns


@pytest.fixture(scope="module")
def exact(data_root):
    """Return an oracle with the edge-case rows and enough distinct students to make sketch counts approximate."""
    return SqlOracle(with_edge_case_rows(read_tables(data_root / "sf0.01")))


@pytest.fixture(scope="module")
def folder(exact, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), exact.tables)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_percentile_within_tolerance(estimate, quantile, offers):
    ctc_values = [offer["ctc_lpa"] for offer in offers]
    assert sum(ctc < estimate for ctc in ctc_values) <= (quantile + 0.01) * len(
        ctc_values
    )
    assert sum(ctc > estimate for ctc in ctc_values) <= (1.01 - quantile) * len(
        ctc_values
    )


def test_executive_summary_approx(spark, folder, exact):
    approx_df = marts.executive_summary_approx(spark, folder)
    assert approx_df.dtypes == marts.executive_summary(spark, folder).dtypes
    [actual], [expected] = collect_dicts(approx_df), exact["executive_summary"]
    for name in EXECUTIVE_DISTINCT_COUNTS:
        assert actual[name] == approx_count(expected[name])
    assert_percentile_within_tolerance(actual["median_ctc"], 0.5, exact["clean_offers"])
    rate = Decimal(100 * actual["joined_offers"]) / actual["total_candidates"]
    assert actual["placement_rate_pct"] == rate.quantize(Decimal("0.01"), ROUND_HALF_UP)
    approx_columns = (*EXECUTIVE_DISTINCT_COUNTS, "median_ctc", "placement_rate_pct")
    assert drop_columns([actual], *approx_columns) == drop_columns(
        [expected], *approx_columns
    )


def test_executive_summary_approx_with_empty_input(spark, tmp_path):
    approx_df = marts.executive_summary_approx(
        spark, write_tables(tmp_path, make_tables())
    )
    assert_same_rows(
        collect_dicts(approx_df), SqlOracle(make_tables())["executive_summary"]
    )


def test_college_percentiles(spark, folder, exact):
    offers_by_college = defaultdict(list)
    for offer in exact["clean_offers"]:
        offers_by_college[offer["college_id"]].append(offer)
    approx_rows = collect_dicts(marts.college_performance_approx(spark, folder))
    assert sorted(row["college_id"] for row in approx_rows) == sorted(offers_by_college)
    for row in approx_rows:
        offers = offers_by_college[row["college_id"]]
        ctc_values = [offer["ctc_lpa"] for offer in offers]
        assert (row["total_offers"], row["min_ctc"], row["max_ctc"]) == (
            len(offers),
            min(ctc_values),
            max(ctc_values),
        )
        assert row["student_count"] == approx_count(
            len({offer["student_id"] for offer in offers})
        )
        for name, quantile in CTC_PERCENTILES.items():
            assert_percentile_within_tolerance(row[name], quantile, offers)


def test_reach_counts_distinct_candidates_per_period(spark, folder, exact):
    student_ids_by_group = defaultdict(list)
    for offer in exact["offer_explorer"]:
        offer_date = offer["offer_date"]
        for grain, period in (
            ("month", f"{offer_date:%Y-%m}"),
            ("year", f"{offer_date:%Y}"),
            ("all", "all"),
        ):
            student_ids_by_group[offer["industry"], grain, period].append(
                offer["student_id"]
            )
    reach_rows = marts.candidate_reach_approx(spark, folder).collect()
    assert len(reach_rows) == len(student_ids_by_group)
    for industry, grain, period, offer_count, candidate_count in reach_rows:
        assert offer_count == len(student_ids_by_group[industry, grain, period])
        assert candidate_count == approx_count(
            len(set(student_ids_by_group[industry, grain, period]))
        )
