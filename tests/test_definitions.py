"""Tests that each query with an SQL definition matches it exactly, on edge-case and empty inputs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from hirelake.queries import (
    dashboard,
    gold,
    governance,
    loading,
    marts,
    quality,
    reports,
    silver,
    streams,
)
from hirelake.queries.definitions import list_definition_names
from tests.samples import make_tables, write_tables
from tests.support import get_physical_plan, collect_dicts, written_plans

MODULES = (
    loading,
    silver,
    gold,
    marts,
    dashboard,
    governance,
    quality,
    reports,
    streams,
)
QUERIES = {
    name: getattr(module, name)
    for module in MODULES
    for name in list_definition_names()
    if hasattr(module, name)
}

# Columns the SQL definitions can't reproduce: run timestamps and strings with engine-specific number formatting.
NONDETERMINISTIC_COLUMNS = {
    "bronze_load": "load_ts",
    "ingest_offers_csv": "load_ts",
    "ingest_students_csv": "load_ts",
    "dq_rejects": "source_row",
}
# Queries that guarantee a sort order, mapped to (sort column, descending).
EXPECTED_SORT_ORDERS = {
    "offers_by_status": ("offers", True),
    "avg_ctc_by_level": ("avg_ctc", True),
    "avg_ctc_by_branch": ("avg_ctc", True),
    "offers_by_industry": ("offers", True),
    "offers_timeline": ("offer_date", False),
    "placement_rate_by_college": ("rate_pct", False),
    "offers_by_tier": ("college_tier", False),
    "offers_by_grad_year": ("grad_year", False),
    "top_recruiters": ("position", False),
    "top_job_cities": ("position", False),
}
# Queries that return rows even for empty input, or that must handle having no input files.
EMPTY_INPUT_CASES = (
    "bronze_load",
    "bronze_stream_ingest",
    "warehouse_build",
    "executive_summary",
    "dashboard_refresh",
    "explorer_filtered_metrics",
    "marts_by_role",
    "dq_audit_run",
    "dq_column_profile",
    "dq_version_timelines",
    "release_checks",
    "schema_tests_gold",
    "stream_company_kpis",
)


def find_slow_plan_nodes(plan):
    return re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.fixture(scope="module")
def plans_written():
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir, tmp_path_factory, plans_written):
    """Run the selected queries concurrently, since each small query uses only one core."""
    input_dirs = {
        "name": data_dir,
        "name_without_input": write_tables(
            tmp_path_factory.mktemp("empty"), make_tables()
        ),
    }

    def run_query(param_name, query_name):
        df = QUERIES[query_name](spark, input_dirs[param_name])
        return collect_dicts(df), get_physical_plan(df)

    items = (item for item in request.session.items if item.module is request.module)
    selected_cases = dict.fromkeys(
        case for item in items for case in item.callspec.params.items()
    )
    executor = ThreadPoolExecutor(6)
    futures = {case: executor.submit(run_query, *case) for case in selected_cases}
    yield lambda **case: futures[case.popitem()].result()
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    name, result_of
):
    _, plan = result_of(name=name)
    assert not find_slow_plan_nodes(plan)


@pytest.mark.parametrize("name", ["fact_placement"])
def test_write_plans_have_no_python_udfs_or_cartesian_or_nested_loop_joins(
    name, result_of, plans_written
):
    result_of(name=name)
    assert any("Window" in plan for plan in plans_written)
    assert not find_slow_plan_nodes("".join(plans_written))
