"""Tests for the warehouse build and for the jobs and readers that use a built warehouse."""

import csv
import json

import pytest
from pyspark.sql.functions import col, expr, lit
from hirelake.jobs import serve
from hirelake.jobs.build import build_tables, build_warehouse
from hirelake.jobs.publish import publish_catalog
from hirelake.jobs.refresh import refresh_warehouse
from hirelake.plans import checks, diagnostics, expectations, explorer
from hirelake.plans.catalog import LAYER_BY_RELATION, publish_view
from hirelake.plans.layers import Layers
from hirelake.plans.reports import REPORTS
from hirelake.queries.dashboard import DEFAULT_CHOICES
from hirelake.reader import AccessDenied, Reader
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_dicts,
    stopped_at,
    collect_sorted_tuples,
    make_warehouse,
)


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    """Return a warehouse whose build was interrupted partway and then resumed."""
    warehouse = make_warehouse(spark, data_dir, tmp_path_factory.mktemp("built"))
    with stopped_at(2), pytest.raises(SimulatedCrash):
        build_tables(warehouse, "nightly")
    partial_release = warehouse.latest()
    assert "fact_placement" not in partial_release

    build_warehouse(warehouse, "nightly")
    assert (
        warehouse.latest().tables["clean_students"]
        == partial_release.tables["clean_students"]
    )
    return warehouse


@pytest.fixture
def layers(built):
    return Layers.of(built.latest())


@pytest.mark.parametrize("name", LAYER_BY_RELATION)
def test_published_view_matches_specification(spark, layers, specification, name):
    publish_view(layers, name)
    assert_same_rows(collect_dicts(spark.table(name)), specification[name])


@pytest.mark.parametrize(
    "name",
    [
        "fact_key_resolution",
        "band_attribution_shift",
        "joining_schedule",
        "top_recruiters_per_college",
    ],
)
def test_report_on_stored_star_schema_matches_specification(
    layers, specification, name
):
    assert_same_rows(collect_dicts(REPORTS[name](layers)), specification[name])


def test_refresh_without_new_rows_changes_nothing(built, specification):
    refresh_warehouse(built)
    for name in ("dim_student", "dim_company", "fact_placement"):
        assert_same_rows(collect_dicts(built.latest()[name]), specification[name])


def test_checks_detect_corrupted_dimension(layers):
    versions = collect_dicts(
        layers["dim_company"].filter("company_id = 'E1'").orderBy("eff_start_ts")
    )
    referenced_keys = {
        key
        for (key,) in collect_sorted_tuples(
            layers["fact_placement"].select("sk_company").distinct()
        )
    }
    dropped_key = next(
        version["sk_company"]
        for version in versions[1:-1]
        if version["sk_company"] in referenced_keys
    )
    corrupted_is_current = col("is_current") | (
        col("sk_company") == versions[0]["sk_company"]
    )
    companies_df = (
        layers["dim_company"]
        .filter(col("sk_company") != dropped_key)
        .withColumn("is_current", corrupted_is_current)
    )
    corrupted_layers = layers.having(dim_company=companies_df)

    timeline_issues_df = diagnostics.version_timelines(corrupted_layers).select(
        "dimension", "keys_with_several_current", "gap_count"
    )
    assert collect_sorted_tuples(timeline_issues_df) == [
        ("company", 1, 1),
        ("student", 0, 0),
    ]
    invalid_current_df = diagnostics.miscurrent_versions(corrupted_layers).select(
        "surrogate_key", "current_versions"
    )
    assert collect_sorted_tuples(invalid_current_df) == [(versions[0]["sk_company"], 2)]
    orphans_df = checks.find_orphan_fact_rows(corrupted_layers).filter(
        "missing_company"
    )
    assert collect_sorted_tuples(orphans_df.select("sk_company").distinct()) == [
        (dropped_key,)
    ]
    assert (
        checks.find_all_violations(corrupted_layers).filter("check_no = 14").count()
        == 1
    )
    failed_checks_df = expectations.release_checks(corrupted_layers).filter(
        "NOT passed"
    )
    assert ("company_mart_total",) in collect_sorted_tuples(
        failed_checks_df.select("check_name")
    )


def test_timelines_report_overlaps_and_keys_without_current_version(layers):
    is_e1 = col("company_id") == "E1"
    corrupted_columns = {
        "eff_end_ts": expr("eff_end_ts + INTERVAL 1 SECOND"),
        "is_current": lit(False),
    }
    companies_df = (
        layers["dim_company"]
        .filter(is_e1)
        .withColumns(corrupted_columns)
        .union(layers["dim_company"].filter(~is_e1))
    )
    timeline_issues_df = diagnostics.version_timelines(
        layers.having(dim_company=companies_df)
    )
    expected_overlaps = layers["dim_company"].filter(is_e1).count() - 1
    actual = collect_sorted_tuples(
        timeline_issues_df.select("dimension", "keys_without_current", "overlap_count")
    )
    assert expected_overlaps > 0 and actual == [
        ("company", 1, expected_overlaps),
        ("student", 0, 0),
    ]


@pytest.fixture(scope="module")
def catalog(built):
    publish_catalog(built.latest(), "test_")
    return publish_catalog(built.latest(), "test_")


@pytest.mark.parametrize("name", LAYER_BY_RELATION)
def test_catalog_relation_is_readable_from_new_session(
    spark, catalog, specification, name
):
    df = (
        spark.newSession()
        .sql(f"SELECT * FROM {catalog[name]}")
        .drop("offer_period", "write_id")
    )
    assert_same_rows(collect_dicts(df), specification[name])


def test_csv_export_round_trips(layers, specification, scratch, tmp_path):
    serve.export_offers(layers, DEFAULT_CHOICES, str(tmp_path / "export"), scratch)
    exported = []
    for path in (tmp_path / "export").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            exported += csv.DictReader(file)
    expected = [
        {
            name.upper(): "" if value is None else str(value)
            for name, value in row.items()
        }
        for row in specification["selected_offers"]
    ]
    assert any("," in row["COMPANY_NAME"] for row in expected)
    assert_same_rows(exported, expected)


def test_unknown_facet_is_rejected(layers):
    with pytest.raises(ValueError, match="no such facet: salary"):
        explorer.filter_offers(layers, {"salary": ["high"]})


def test_readers_with_different_roles_are_isolated(built):
    ingest_reader, analyst_reader, etl_reader = (
        Reader(built, role) for role in ("ROLE_INGEST", "ROLE_ANALYST", "ROLE_ETL")
    )
    names_sql = "SELECT DISTINCT first_name FROM raw_students"
    statuses_sql = "SELECT DISTINCT status FROM DIM_COMPANY;"
    assert "Arvo" in set(etl_reader.fetch(names_sql)["FIRST_NAME"])
    assert (
        collect_sorted_tuples(ingest_reader.sql(names_sql)),
        collect_sorted_tuples(analyst_reader.sql(statuses_sql)),
    ) == ([("***MASKED***",)], [("ACTIVE",)])
    assert ("INACTIVE",) in collect_sorted_tuples(
        etl_reader.sql(
            f"WITH seen AS ({statuses_sql[:-1]}) SELECT * FROM seen -- all of them"
        )
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM raw_students",
        "SELECT * FROM dim_date WHERE EXISTS (SELECT 1 FROM stage_students)",
        "WITH unused AS (SELECT * FROM raw_students) SELECT 1",
        "SELECT * FROM parquet.`{raw}`",
        "SELECT * FROM test_bronze.raw_students",
        "SELECT (SELECT max(dob) FROM IDENTIFIER('test_silver.' || 'stage_students')) FROM dim_date",
        "SELECT input_file_name() FROM dim_date",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT TRANSFORM(year) USING 'cat' FROM dim_date",
        "CREATE TEMP VIEW x USING parquet OPTIONS (path '{raw}')",
        "SET spark.sql.runSQLOnFiles = true",
        "INSERT OVERWRITE DIRECTORY '{out}' USING parquet SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{out}' USING parquet SELECT * FROM one",
        "EXECUTE IMMEDIATE 'DROP VIEW test_sem.offer_explorer'",
        "SELECT 1); DROP VIEW test_sem.offer_explorer; (SELECT 1",
    ],
)
def test_reader_rejects_statements_outside_role_permissions(
    built, catalog, data_dir, tmp_path, statement
):
    with pytest.raises(AccessDenied):
        Reader(built, "ROLE_ANALYST").sql(
            statement.format(raw=f"{data_dir}/raw_students.parquet", out=tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_reader_caches_results_until_next_release(built):
    reader = Reader(built, "ROLE_ANALYST")
    query = "SELECT uuid() AS run"
    first_result = reader.fetch(query)
    assert reader.fetch(query).equals(first_result)
    serve.store_monthly_reach(built)
    assert not reader.fetch(query).equals(first_result)


def test_max_rows_applies_to_fetch_but_not_sql(built):
    reader = Reader(built, "ROLE_ANALYST", max_rows=10)
    assert reader.sql("SELECT * FROM dim_date").count() == 3653
    with pytest.raises(ValueError, match="more than 10 rows"):
        reader.fetch("SELECT * FROM dim_date")
