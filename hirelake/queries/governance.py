"""Queries that compare the same data across roles to show the effect of the access policies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirelake.jobs.audit import REJECTS, run_audit
from hirelake.jobs.build import build_tables
from hirelake.jobs.load import LOAD_AUDIT
from hirelake.operators.combine import create_local_dataframe, union_all
from hirelake.plans import governance
from hirelake.plans.catalog import (
    LAYER_BY_RELATION,
    PUBLISHED_RELATIONS,
    RAW_TABLES,
    publish_views,
)
from hirelake.queries.workspace import (
    load_input_layers,
    materialize_star_schema,
    create_warehouse_with_tables,
)
from hirelake.reader import AccessDenied, Reader
from hirelake.sources.scratch import ScratchFolder

# One representative role for each distinct outcome of the column masks and row-level policies.
MASK_VIEWER_ROLES = ("ROLE_ETL", "ROLE_INGEST")
ROW_POLICY_VIEWER_ROLES = ("ROLE_ETL", "ACCOUNTADMIN", "ROLE_ANALYST")
SQL_VIEWER_ROLES = ("ROLE_ADMIN", "ROLE_ETL", "ROLE_INGEST", "ROLE_ANALYST", "ROLE_APP")


def _union_role_views(
    roles: Sequence[str], get_view: Callable[[str], DataFrame]
) -> DataFrame:
    return union_all(
        get_view(role).select(lit(role).alias("viewer_role"), "*") for role in roles
    )


def masked_students(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = MASK_VIEWER_ROLES
) -> DataFrame:
    """Return the raw student rows for each role, with names and birth dates masked for unprivileged roles."""
    layers = load_input_layers(spark, data_dir)
    return _union_role_views(
        roles, lambda role: governance.read_as_role(layers, "raw_students", role)
    )


def row_policy_dimensions(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROW_POLICY_VIEWER_ROLES
) -> DataFrame:
    """Return the college and company rows visible to each role."""
    layers = load_input_layers(spark, data_dir)
    return _union_role_views(
        roles, lambda role: governance.visible_dimension_rows(layers, role)
    )


def marts_by_role(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROW_POLICY_VIEWER_ROLES
) -> DataFrame:
    """Publish the four marts for each role as views named ROLE_MART, and count the offers in each view."""
    layers = materialize_star_schema(spark, data_dir)

    def publish_and_count_offers(role: str) -> DataFrame:
        marts = publish_views(
            governance.apply_role_policies(layers, role),
            PUBLISHED_RELATIONS["semantic"],
            prefix=f"{role}_",
        )
        return governance.mart_volumes(marts)

    return _union_role_views(roles, publish_and_count_offers)


def role_sql_access(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = SQL_VIEWER_ROLES
) -> DataFrame:
    """Query every relation of a built and audited warehouse as each role, and report access and row counts."""
    warehouse = create_warehouse_with_tables(spark, data_dir)
    build_tables(warehouse)
    run_audit(warehouse)

    def check_relation_access(reader: Reader, name: str) -> DataFrame:
        try:
            df = reader.sql(f"SELECT * FROM {name}")
        except AccessDenied:
            denied_df = create_local_dataframe(
                spark, [(name, False)], "relation string, allowed boolean"
            )
            return denied_df.selectExpr(
                "*", "bigint(NULL) AS visible_rows", "bigint(NULL) AS masked_rows"
            )
        masked_count_expr = (
            f"count_if(first_name = '{governance.MASKED_NAME}')"
            if "first_name" in df.columns
            else "0L"
        )
        count_exprs = "count(*) AS visible_rows", f"{masked_count_expr} AS masked_rows"
        return df.selectExpr(f"'{name}' AS relation", "true AS allowed", *count_exprs)

    def check_all_relations(reader: Reader) -> DataFrame:
        return union_all(
            check_relation_access(reader, name)
            for name in (*RAW_TABLES, *LAYER_BY_RELATION, REJECTS, LOAD_AUDIT)
        )

    results_by_role = ScratchFolder(spark).keep_all(
        {role: check_all_relations(Reader(warehouse, role)) for role in roles}
    )
    return _union_role_views(roles, results_by_role.get)
