"""Tests that wide rows are shuffled as little as possible, even when joined to tables too large to broadcast."""

import itertools
import re
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, expr

from hirelake.entities import OFFERS, PARENT_ENTITIES
from hirelake.functions.bundles import with_packed_strings
from hirelake.functions.keys import key_bytes
from hirelake.jobs.build import rebuild
from hirelake.operators import incremental, ranking
from hirelake.operators.column_tests import Unique, run_column_tests
from hirelake.operators.joins import flag_orphans_wide
from hirelake.operators.summaries import summarize
from hirelake.plans import checks, diagnostics, fact, governance, past
from hirelake.plans.layers import Layers
from hirelake.queries import gold, quality
from hirelake.queries.workspace import materialize_star_schema
from hirelake.streaming.batches import MicroBatch
from tests.support import (
    evaluate_column_function,
    make_df,
    options,
    collect_sorted_tuples,
    make_warehouse,
    written_plans,
)


def get_shuffle_schemas(df):
    """Return a mapping of column name to type for each shuffle in the DataFrame's physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    schemas = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            schemas.append(
                dict(re.findall(r"(\w+):(\w+)", node.schema().catalogString()))
            )
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return schemas


def count_shuffles_with_column(column, shuffles):
    return sum(column in schema for schema in shuffles)


@contextmanager
def written_shuffles():
    """Capture the shuffle schemas of every DataFrame written to Parquet within the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        shuffles.extend(get_shuffle_schemas(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles


@pytest.fixture
def layers(spark, data_dir):
    """Return layers whose raw parent tables are hinted to use sort-merge joins, simulating large tables."""
    base = Layers.from_inputs(spark, data_dir)
    return base.having(
        **{
            parent.raw_table: base[parent.raw_table].hint("merge")
            for parent in PARENT_ENTITIES
        }
    )


def test_cleaning_shuffles_offers_once(layers):
    with written_shuffles() as shuffles:
        shuffles += get_shuffle_schemas(layers["clean_offers"])
    assert count_shuffles_with_column("role_title", shuffles) == 1


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_flags_null_and_unmatched_keys_regardless_of_duplicates(
    spark, scratch, threshold
):
    df = make_df(spark, "id string", zip([None, "A", "A", "a", "a"]))
    parents_df = make_df(spark, "id string", zip(["a", "a", "b", None]))
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        flagged = collect_sorted_tuples(
            flag_orphans_wide(df, {"orphan": parents_df}, scratch)
        )
    assert flagged == [
        (None, True),
        ("A", True),
        ("A", True),
        ("a", False),
        ("a", False),
    ]


def test_update_cleans_up_intermediate_results(spark, data_dir, tmp_path):
    with make_warehouse(spark, data_dir, tmp_path).update() as update:
        update.replace("clean_offers", Layers.of(update)["clean_offers"])
        assert any(tmp_path.glob("_scratch/*/*"))
    assert not any(tmp_path.glob("_scratch/*"))


def test_marts_join_dimensions_on_binary_keys(spark, data_dir):
    star = materialize_star_schema(spark, data_dir)
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_shuffle_schemas(star.offers("grad_year", "company_is_current"))
    assert {dtype for schema in shuffles for dtype in schema.values()} == {
        "binary",
        "int",
        "boolean",
    }


def test_key_bytes_keeps_distinct_strings_distinct(spark):
    encoded = evaluate_column_function(
        spark,
        key_bytes,
        "string",
        [None, "ab" * 16, "AB" * 16, "61", "a", "0a", "", "é"],
    )
    assert (encoded[0], len(encoded[1]), len(set(map(bytes, encoded[1:])))) == (
        None,
        17,
        7,
    )


def test_fact_write_shuffles_clean_offers_once(spark, layers, warehouse, scratch):
    cleaned = layers.having(clean_offers=scratch.keep(layers["clean_offers"]))
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with warehouse.update() as update, written_shuffles() as shuffles:
            files = update.replace(
                "fact_placement", cleaned["fact_placement"]
            ).inputFiles()
    assert [
        count_shuffles_with_column(column, shuffles)
        for column in ("ctc_lpa", "role_title", "sk_student")
    ] == [1, 0, 0]
    num_months = len(update.tables["fact_placement"].paths)
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files) <= num_months + num_tasks


@pytest.mark.parametrize("crowded_rows", [0, 50, 1000])
def test_newest_per_time_returns_same_rows_for_skewed_keys(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr(ranking, "CROWDED_ROWS", crowded_rows)
    df = spark.range(300).selectExpr(
        "if(id % 2 = 0, NULL, id % 7) AS key", "id % 5 AS time", "id"
    )
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_tuples(
            ranking.newest_per_time(df, ["key"], ["id"], "time").selectExpr(
                "*", "spark_partition_id()"
            )
        )
    assert [row[:3] for row in actual] == collect_sorted_tuples(
        ranking.keep_newest(df, ["key", "time"], ["id"])
    )
    assert len({(key, partition_id) for key, *_, partition_id in actual}) == len(
        {key for key, *_ in actual}
    )


def test_surrogate_keys_are_compressed_on_disk(spark, warehouse, tmp_path):
    with warehouse.update() as update:
        update.replace(
            "keys",
            spark.range(10_000, numPartitions=1).selectExpr("md5(string(id)) AS key"),
        )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 10_000 * 20
    )


def test_backfill_does_not_shuffle_offers_to_look_up_parent_arrival_times(layers):
    shuffles = get_shuffle_schemas(
        past.build_offer_timeline(layers, gold.BACKFILL_CUTOFFS)
    )
    assert {"since" in schema for schema in shuffles if "ctc_lpa" in schema} == {True}


def test_drift_detection_compares_hashes_with_microsecond_precision(spark, data_dir):
    stored_df = gold.fact_placement(spark, data_dir)
    offer_line = stored_df.first()
    shifted_ts = f"if(sk_fact_placement = '{offer_line.sk_fact_placement}', load_ts + INTERVAL 1 MICROSECOND, load_ts)"
    with options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_shuffles() as shuffles:
        drift_df = fact.detect_drift(
            stored_df.withColumn("load_ts", expr(shifted_ts)), stored_df
        )
    assert [list(schema.values()) for schema in shuffles] == [
        ["string", "bigint", "binary"]
    ] * 2
    assert [row[:3] for row in collect_sorted_tuples(drift_df)] == [
        (offer_line.offer_id, offer_line.offer_line_id, "values")
    ]


def test_large_upsert_does_not_shuffle_existing_rows(spark, warehouse):
    def make_offer_lines(start, end):
        return spark.range(start, end).selectExpr(
            "md5(string(id)) AS id", "DATE '2025-01-05' AS offer_date"
        )

    with warehouse.update() as update, options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}
    ):
        update.replace("fact_placement", make_offer_lines(0, 10_000))
        with written_shuffles() as shuffles:
            update.upsert("fact_placement", make_offer_lines(9_990, 20_000), ["id"])
    assert (
        count_shuffles_with_column("offer_date", shuffles),
        warehouse.latest()["fact_placement"].count(),
    ) == (0, 20_000)


def test_foreign_key_check_does_not_shuffle_fact(spark, data_dir):
    star = materialize_star_schema(spark, data_dir)
    with written_shuffles() as shuffles:
        shuffles += get_shuffle_schemas(
            checks.find_orphan_fact_rows(
                star.having(dim_student=star["dim_student"].hint("merge"))
            )
        )
    assert count_shuffles_with_column("role_title", shuffles) == 0


def test_orphan_check_does_not_shuffle_raw_offers(layers):
    with written_shuffles() as shuffles:
        shuffles += get_shuffle_schemas(checks.find_record_violations(layers))
    assert count_shuffles_with_column("role_title", shuffles) == 0


def test_fact_materialized_only_for_checks_uses_zstd(layers):
    assert any(
        ".zstd." in file for file in checks.find_orphan_fact_rows(layers).inputFiles()
    )


def test_packed_strings_round_trip_byte_for_byte(spark):
    # Synthetic edge cases: control characters and invalid UTF-8.
    edge_cases = [
        None,
        b"",
        b"a",
        b"\x1f",
        b"\x1b",
        b"\x1bn",
        b"\x1bs",
        b"\x1be\x1f",
        b"caf\xe9",
        b"\xf0",
        "🙂".encode(),
    ]
    expected = [
        (first, 1, middle, last)
        for first, middle, last in itertools.product(edge_cases, repeat=3)
    ]
    binary_df = make_df(spark, "a binary, id int, b binary, c binary", expected)
    string_df = binary_df.withColumns(
        {name: col(name).cast("string") for name in "abc"}
    )
    result_df = with_packed_strings(
        string_df, [], lambda packed_df: packed_df.repartition("id")
    )
    assert collect_sorted_tuples(
        result_df.withColumns({name: col(name).cast("binary") for name in "abc"})
    ) == collect_sorted_tuples(binary_df)


def test_rebuild_shuffles_strings_as_one_packed_column(spark, data_dir, tmp_path):
    with make_warehouse(
        spark, data_dir, tmp_path
    ).update() as update, written_shuffles() as shuffles:
        rebuild(update, "clean_students", "student_history")
    assert count_shuffles_with_column(
        "_bundle", shuffles
    ) and not count_shuffles_with_column("program", shuffles)


def test_offer_batch_is_ranked_in_one_packed_shuffle(spark, data_dir, tmp_path):
    release = make_warehouse(spark, data_dir, tmp_path).latest()
    shuffles = get_shuffle_schemas(
        MicroBatch(release, OFFERS, release["raw_offers"]).winners(
            "live_fact_placement", whole=True
        )
    )
    assert (
        count_shuffles_with_column("_bundle", shuffles),
        count_shuffles_with_column("role_title", shuffles),
    ) == (1, 0)


def test_role_marts_do_not_shuffle_surrogate_keys_as_strings(spark, data_dir):
    role_layers = governance.apply_role_policies(
        materialize_star_schema(spark, data_dir), "ROLE_ANALYST"
    )
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_shuffle_schemas(role_layers["offer_explorer"])
    assert (
        shuffles
        and not count_shuffles_with_column("sk_student", shuffles)
        and not count_shuffles_with_column("sk_company", shuffles)
    )


def test_column_tests_group_hashes_as_binary(spark):
    keys_df = make_df(
        spark, "key string", zip(["ab", "ab", "AB", "61", "a"])
    ).repartition(2)
    results_df = run_column_tests([Unique("keys", "key")], lambda _: keys_df)
    assert [
        schema["value"]
        for schema in get_shuffle_schemas(results_df)
        if "value" in schema
    ] == ["binary"]
    assert results_df.first().failures == 1


def test_live_table_edit_does_not_shuffle_retained_rows(spark, warehouse):
    df = spark.range(100).selectExpr(
        "id", "TIMESTAMP_NTZ '2025-01-05 00:00:00' AS load_ts"
    )
    with warehouse.update() as update:
        update.replace("live_clean_offers", df)
        with written_shuffles() as shuffles:
            update.edit(
                "live_clean_offers",
                lambda stored_df: stored_df.filter("id = 0"),
                lambda stored_df: stored_df.filter("id > 0"),
            )
    assert (shuffles, warehouse.latest()["live_clean_offers"].count()) == ([], 99)


@pytest.mark.parametrize("removed", [0, 1, 4])
def test_upsert_retains_null_and_duplicate_keys_regardless_of_delete_count(
    spark, warehouse, removed
):
    df = make_df(spark, "id int", zip([None, 9, 9, 0, 1, 2, 3]))
    with warehouse.update() as update:
        update.replace("ids", df)
        update.upsert("ids", df.limit(0), ["id"], remove=df.filter(col("id") < removed))
    assert collect_sorted_tuples(warehouse.latest()["ids"]) == list(
        zip([None, *range(removed, 4), 9, 9])
    )


def test_duplicate_key_check_groups_by_key_columns_with_bounded_partition_size(
    spark, data_dir
):
    session = spark.newSession()
    scan_size_key = "spark.sql.files.maxPartitionBytes"
    shuffle_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(scan_size_key, "1MB")
    session.conf.unset(shuffle_size_key)
    assert (
        count_shuffles_with_column(
            "entity", get_shuffle_schemas(quality.dq_duplicate_keys(session, data_dir))
        )
        == 0
    )
    assert (session.conf.get(scan_size_key), session.conf.get(shuffle_size_key)) == (
        "1MB",
        "16MB",
    )


def test_quarantine_does_not_shuffle_offers(layers):
    with written_shuffles() as shuffles:
        shuffles += get_shuffle_schemas(diagnostics.find_invalid_offers(layers))
    assert count_shuffles_with_column("role_title", shuffles) == 0


def test_incremental_run_does_not_shuffle_surrogate_keys(spark, data_dir):
    with written_shuffles() as shuffles:
        shuffles += get_shuffle_schemas(gold.fact_incremental_delta(spark, data_dir))
    assert shuffles and not any(
        name.startswith("sk_") for schema in shuffles for name in schema
    )


def test_summary_without_distinct_counts_shuffles_partial_aggregates_once(spark):
    df = spark.range(1000).selectExpr(
        "id % 2 AS team", "CAST(id / 100 AS decimal(6,2)) AS amount"
    )
    summary_df = summarize(df, ["team"], "amount", {"size": count("*")}, {})
    assert [
        count_shuffles_with_column(column, get_shuffle_schemas(summary_df))
        for column in ("team", "amount")
    ] == [1, 0]
    assert collect_sorted_tuples(summary_df.select("team", "size", "median")) == [
        (0, 500, Decimal("4.99")),
        (1, 500, Decimal("5.00")),
    ]


def test_role_policies_derive_tables_lazily(spark, data_dir):
    star = materialize_star_schema(spark, data_dir)
    with written_shuffles() as shuffles:
        role_layers = governance.apply_role_policies(star, "ROLE_ANALYST")
    assert shuffles == []
    assert role_layers["clean_offers"].count() == star["fact_placement"].count()


def test_hot_key_version_lookup_does_not_reshuffle_offers(spark, data_dir, scratch):
    star = materialize_star_schema(spark, data_dir)
    eff_start_expr = "TIMESTAMP_NTZ '2025-01-05 00:00:00' AS eff_start_ts"
    extra_students_df = spark.range(100_000).selectExpr(
        "md5(string(id)) AS student_id", eff_start_expr, "true AS is_current"
    )
    students_df = scratch.keep(
        star["dim_student"].unionByName(extra_students_df, allowMissingColumns=True)
    )
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        keyed_df = star.having(dim_student=students_df).keyed(star["clean_offers"])
        assert (
            count_shuffles_with_column("_stretch", get_shuffle_schemas(keyed_df)) == 0
        )
        assert collect_sorted_tuples(keyed_df) == collect_sorted_tuples(
            star["fact_placement"]
        )


def test_incremental_run_does_not_rank_unchanged_offers(spark, data_dir, layers):
    with mock.patch(
        "hirelake.plans.cleaning.keep_newest", wraps=ranking.keep_newest
    ) as keep_newest_spy:
        gold.fact_incremental_delta(spark, data_dir)
    is_old = f"load_ts < TIMESTAMP_NTZ '{gold.FIRST_RUN_TS}'"
    (ranked_df,) = keep_newest_spy.call_args.args
    assert (
        5 * ranked_df.filter(is_old).count()
        < layers.valid(OFFERS).filter(is_old).count()
    )


@pytest.mark.parametrize(
    "highest",
    [[], [(2, 2)], [(4, 2)], [(1, 3)], [(None, 2)], [(2, None)], [(None, None)]],
)
def test_incremental_candidates_yield_same_changes_as_full_input(
    spark, scratch, highest
):
    def to_timestamps(days):
        return tuple(day and datetime(2025, 1, day) for day in days)

    watermark_cols = ["edit", "load"]
    schema = "edit timestamp_ntz, load timestamp_ntz"
    versions = [
        to_timestamps(days) for days in itertools.product([None, 1, 2, 3, 4], repeat=2)
    ]
    pairs = [
        *enumerate(itertools.product(versions, repeat=2)),
        (None, [to_timestamps((2, 2)), to_timestamps((1, 3))]),
    ]
    source_df = make_df(
        spark,
        f"id int, {schema}",
        [(key, *version) for key, pair in pairs for version in pair],
    )
    stored_df = make_df(spark, schema, map(to_timestamps, highest))

    def collect_changes(df):
        return collect_sorted_tuples(
            incremental.filter_past_high_water_marks(
                ranking.keep_newest(df, ["id"], watermark_cols),
                stored_df,
                watermark_cols,
            )
        )

    assert collect_changes(
        incremental.select_incremental_candidates(
            source_df, stored_df, ["id"], watermark_cols, scratch
        )
    ) == collect_changes(source_df)


def test_keys_are_deduplicated_before_parent_join(spark, scratch):
    with written_plans() as plans:
        flag_orphans_wide(
            spark.range(100).selectExpr("id % 5 AS id"),
            {"orphan": spark.range(3)},
            scratch,
        )
    (plan,) = plans
    assert plan.index("Join") < plan.index("Aggregate")
