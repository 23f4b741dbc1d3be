"""Data quality expectations for a built warehouse: declarative column tests and cross-table reconciliation checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hirelake.entities import FLAG_VALUES, OFFER_STATUSES, PARENT_ENTITIES
from hirelake.functions.columns import stack
from hirelake.functions.keys import key_bytes
from hirelake.operators.column_tests import (
    AcceptedValues,
    ColumnTest,
    NotNull,
    Relationship,
    Unique,
    run_column_tests,
)
from hirelake.operators.combine import union_all
from hirelake.plans.catalog import relation
from hirelake.plans.checks import (
    FACT_FOREIGN_KEYS,
    find_orphan_fact_rows,
    is_open_ended,
)
from hirelake.plans.dimensions import CALENDAR_DAYS
from hirelake.plans.governance import mart_volumes
from hirelake.plans.layers import Layers
from hirelake.plans.marts import MARTS
from hirelake.sources.scratch import ScratchFolder


def _not_null_tests(model: str, *columns: str) -> list[ColumnTest]:
    return [NotNull(model, column) for column in columns]


def _unique_not_null_tests(model: str, *columns: str) -> list[ColumnTest]:
    return [
        *_not_null_tests(model, *columns),
        *(Unique(model, column) for column in columns),
    ]


_PARENT_IDS = tuple(parent.id for parent in PARENT_ENTITIES)
_SCD2_COLUMNS = ("hash_diff", "eff_start_ts", "eff_end_ts", "is_current")

SILVER_TESTS = (
    *_not_null_tests("stage_students", "student_id", "cgpa"),
    *_not_null_tests("stage_colleges", "college_id"),
    *_not_null_tests("stage_companies", "company_id"),
    *_not_null_tests(
        "stage_offers",
        "offer_id",
        "offer_line_id",
        *_PARENT_IDS,
        "ctc_lpa",
        "offer_status",
    ),
    AcceptedValues("stage_offers", "offer_status", OFFER_STATUSES),
    *_unique_not_null_tests("clean_students", "student_id"),
    *_not_null_tests("clean_students", "cgpa_band"),
    *_unique_not_null_tests("clean_colleges", "college_id"),
    *_unique_not_null_tests("clean_companies", "company_id"),
    *_not_null_tests("clean_offers", "offer_id", *_PARENT_IDS, "is_joined"),
    *(
        Relationship("clean_offers", parent.id, parent.clean_table, parent.id)
        for parent in PARENT_ENTITIES
    ),
    AcceptedValues("clean_offers", "is_joined", FLAG_VALUES),
)
GOLD_TESTS = (
    *_unique_not_null_tests("dim_student", "sk_student"),
    *_not_null_tests("dim_student", "student_id", *_SCD2_COLUMNS),
    *_unique_not_null_tests("dim_company", "sk_company"),
    *_not_null_tests("dim_company", "company_id", *_SCD2_COLUMNS),
    *_unique_not_null_tests("dim_college", "sk_college", "college_id"),
    *_unique_not_null_tests("dim_date", "sk_date", "date_value"),
    *_unique_not_null_tests("fact_placement", "sk_fact_placement"),
    *_not_null_tests(
        "fact_placement",
        "offer_id",
        "offer_line_id",
        "ctc_lpa",
        "is_joined",
        "offer_status",
    ),
    *_not_null_tests("fact_placement", *(key for _, key, _, _ in FACT_FOREIGN_KEYS)),
    *(
        Relationship("fact_placement", key, dimension, dimension_key)
        for _, key, dimension, dimension_key in FACT_FOREIGN_KEYS
    ),
    AcceptedValues("fact_placement", "is_joined", FLAG_VALUES),
    AcceptedValues("fact_placement", "offer_status", OFFER_STATUSES),
    *_not_null_tests("executive_summary", "total_offers", "avg_ctc"),
    *_not_null_tests("college_performance", "college_id", "college_name"),
    *_not_null_tests("company_insights", "company_id", "company_name"),
    *_not_null_tests("offer_explorer", "offer_id", "student_id", "ctc_lpa"),
)

# Release checks, as (check name, observed metric, expected metric or constant).
RELEASE_CHECKS = (
    ("student_open_versions", "open_students", "clean_students"),
    ("company_open_versions", "open_companies", "clean_companies"),
    ("college_rows", "dim_college", "clean_colleges"),
    ("calendar_days", "dim_date", CALENDAR_DAYS),
    ("fact_rows", "fact_placement", "clean_offers"),
    ("star_integrity", "broken_fact_rows", 0),
    ("fact_grain", "fact_keys", "fact_placement"),
    ("summary_total", "executive_summary", "fact_placement"),
    ("college_mart_total", "college_performance", "fact_placement"),
    ("company_mart_total", "company_insights", "fact_placement"),
    ("explorer_rows", "offer_explorer", "fact_placement"),
)


def get_column_test_results(
    layers: Layers, tests: Sequence[ColumnTest] = (*SILVER_TESTS, *GOLD_TESTS)
) -> DataFrame:
    """Return one row per column test with its failure count."""
    return run_column_tests(tests, partial(relation, layers))


def with_materialized_parents(layers: Layers, scratch: ScratchFolder) -> Layers:
    """Return layers for SILVER_TESTS with the cleaned parent tables pruned to the tested columns and materialized.

    The parent tests and offer cleaning then reuse them, and Spark knows their size when planning joins.
    """
    columns_by_table = {parent.clean_table: {parent.id} for parent in PARENT_ENTITIES}
    for test in SILVER_TESTS:
        if test.model in columns_by_table:
            columns_by_table[test.model].add(test.column)
    parent_dfs = {
        name: layers[name].select(*sorted(columns))
        for name, columns in columns_by_table.items()
    }
    return layers.having(**scratch.keep_all(parent_dfs))


def release_checks(layers: Layers) -> DataFrame:
    """Return one row per release check with its observed and expected values and whether they match."""
    tables = (
        "clean_students",
        "clean_colleges",
        "clean_companies",
        "clean_offers",
        "dim_college",
        "dim_date",
    )
    dfs_to_count = {
        **{name: layers[name] for name in (*tables, "fact_placement")},
        "open_students": layers["dim_student"].filter(
            col("is_current") & is_open_ended()
        ),
        "open_companies": layers["dim_company"].filter(
            col("is_current") & is_open_ended()
        ),
        "broken_fact_rows": find_orphan_fact_rows(layers),
        "fact_keys": layers["fact_placement"]
        .select(key_bytes("sk_fact_placement").alias("key"))
        .dropna()
        .distinct(),
    }
    count_dfs = (
        df.selectExpr(f"'{name}' AS figure", "count(*) AS value")
        for name, df in dfs_to_count.items()
    )
    volumes_df = mart_volumes({name: mart(layers) for name, mart in MARTS.items()})
    metrics_df = union_all(
        [*count_dfs, volumes_df.selectExpr("mart AS figure", "offers AS value")]
    )
    metrics_map_df = metrics_df.selectExpr(
        "map_from_entries(collect_list(struct(figure, value))) AS figures"
    )

    def resolve_metric(metric: str | int):
        return (
            col("figures")[metric]
            if isinstance(metric, str)
            else lit(metric).cast("bigint")
        )

    check_rows = (
        (lit(name), resolve_metric(observed), resolve_metric(expected))
        for name, observed, expected in RELEASE_CHECKS
    )
    results_df = metrics_map_df.select(
        stack(check_rows, "check_name", "observed", "expected")
    )
    return results_df.withColumn("passed", expr("observed = expected"))
