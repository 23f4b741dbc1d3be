"""Tests that Spark's physical plans include the optimizations needed for large and skewed tables."""

import re

import pytest

from hirelake.entities import OFFERS
from hirelake.operators.incremental import with_previous
from hirelake.operators.joins import lookup_join
from hirelake.plans import dashboard, governance
from hirelake.plans.catalog import relation
from hirelake.plans.layers import Layers
from hirelake.queries import quality
from hirelake.session import apply_skew_defaults
from hirelake.streaming import batches
from tests.support import (
    assert_same_rows,
    options,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    make_warehouse,
    written_plans,
)

# Make Spark plan queries on the small test tables as if they were large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with options(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def layers(spark, data_dir):
    return Layers.from_inputs(spark, data_dir)


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "name", ["clean_students", "clean_offers", "dim_student", "dim_company"]
)
def test_rows_are_partially_deduplicated_before_shuffle(layers, name):
    assert re.search(
        r"WindowGroupLimit .*, 1, Partial", get_physical_plan(layers[name])
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_key_sql = "if(id % 3 = 0, 0, id % 1000) AS key"
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        skewed_key_sql, "md5(string(id)) AS text"
    )
    lookup_df = spark.range(2000).selectExpr("id % 1000 AS key").groupBy("key").count()
    totals_df = (
        lookup_join(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg({"count": "sum", "text": "max"})
    )
    assert len(collect_sorted_tuples(totals_df)) == 1000
    assert "skew=true" in get_physical_plan(totals_df)


def test_skew_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    force_skew_join_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.unset(force_skew_join_key)
    session.conf.set(skew_factor_key, "9")
    apply_skew_defaults(session)
    assert (
        session.conf.get(force_skew_join_key),
        session.conf.get(skew_factor_key),
    ) == ("true", "9")


def test_fact_table_matches_specification_with_broadcast_disabled(
    layers, specification
):
    fact_df = layers["fact_placement"]
    assert_same_rows(collect_dicts(fact_df), specification["fact_placement"])
    assert "Broadcast" not in get_physical_plan(fact_df)


@pytest.mark.parametrize("name", ["fact_placement", "offer_explorer"])
def test_as_of_joins_compute_each_dimension_history_once(layers, name):
    with written_plans() as plans:
        plans.append(get_physical_plan(relation(layers, name)))
    window_partition_keys = re.findall(
        r"lead\(valid_from.*?windowspecdefinition\((\w+)#", "".join(plans)
    )
    assert sorted(window_partition_keys) == ["company_id", "student_id"]


def test_silver_schema_tests_scan_raw_parents_once_for_staging_and_once_for_cleaning(
    spark, data_dir
):
    with written_plans() as plans:
        plans.append(get_physical_plan(quality.schema_tests_silver(spark, data_dir)))
    assert [
        len(re.findall(rf"Location: .*raw_{name}", "".join(plans)))
        for name in ("students", "companies")
    ] == [2, 2]


def test_joining_latest_rows_to_stored_rows_adds_no_extra_shuffle(layers):
    joined_df = with_previous(
        layers["clean_students"], layers["raw_students"], ["student_id"], ["load_ts"]
    )
    assert get_physical_plan(joined_df).count("Exchange") == 2


def test_chart_query_prunes_unused_columns(layers):
    with written_plans() as plans:
        plans.append(get_physical_plan(dashboard.offers_by_industry(layers)))
    scanned_columns = get_scanned_columns("".join(plans))
    assert "industry" in scanned_columns
    assert not scanned_columns & {
        "role_title",
        "job_city",
        "first_name",
        "program",
        "college_name",
        "company_name",
    }


def test_masked_columns_are_not_scanned(layers):
    scanned_columns = get_scanned_columns(
        get_physical_plan(governance.read_as_role(layers, "raw_students", "role_etl"))
    )
    assert "student_id" in scanned_columns
    assert not scanned_columns & {"first_name", "last_name", "dob"}


@pytest.mark.parametrize(("limit", "is_broadcast"), [(5, True), (4, False)])
def test_micro_batch_is_broadcast_only_within_row_limit(
    spark, data_dir, tmp_path, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(batches, "SMALL_BATCH_ROWS", limit)
    release = make_warehouse(spark, data_dir, tmp_path).latest()
    stored_df = batches.MicroBatch(
        release, OFFERS, release["raw_offers"].limit(5)
    ).stored("raw_offers")
    assert ("BroadcastHashJoin" in get_physical_plan(stored_df)) == is_broadcast
