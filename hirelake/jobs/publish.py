"""Publish a release to the Spark catalog so that any session can query it with SQL.

Catalog entries persist if a metastore is configured; otherwise they last until the application ends. No column masks
or row policies are applied. A session that has already read a table must run REFRESH TABLE to see a newer release.
"""

from __future__ import annotations

import os.path
import uuid

from hirelake.entities import ENTITIES, Entity
from hirelake.plans.catalog import PUBLISHED_RELATIONS, RAW_TABLES
from hirelake.plans.mart_views import build_mart_queries
from hirelake.plans.staging import stage
from hirelake.sources.filesystem import Folder
from hirelake.sources.layout import PARTITIONING_BY_TABLE
from hirelake.sources.warehouse import WRITE_ID, Release

SCHEMAS = {
    "bronze": RAW_TABLES,
    "silver": (*PUBLISHED_RELATIONS["staging"], *PUBLISHED_RELATIONS["silver"]),
    "gold": PUBLISHED_RELATIONS["gold"],
    "sem": PUBLISHED_RELATIONS["semantic"],
}
SCHEMA_BY_TABLE = {name: schema for schema, names in SCHEMAS.items() for name in names}


def publish_catalog(release: Release, prefix: str = "") -> dict[str, str]:
    """Register a built release's tables and views in the four layer schemas and return their qualified names.

    The tables are external, so no data is copied and replacing a catalog entry does not affect its files.
    """
    spark = release.spark
    qualified_names = {
        name: f"{prefix}{schema}.{name}" for name, schema in SCHEMA_BY_TABLE.items()
    }
    table_names = (
        *RAW_TABLES,
        *PUBLISHED_RELATIONS["silver"],
        *PUBLISHED_RELATIONS["gold"],
    )
    for name in table_names:
        if name not in release:
            raise ValueError(f"{name} isn't built yet")
        if (
            spark.catalog.tableExists(qualified_names[name])
            and spark.catalog.getTable(qualified_names[name]).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{qualified_names[name]} wasn't published from a warehouse; choose another prefix"
            )

    for schema in SCHEMAS:
        location = _sql_string_literal(f"{release.root}/_schemas/{schema}")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{schema} LOCATION {location}")
    for name in table_names:
        temp_table = f"{qualified_names[name]}_{uuid.uuid4().hex}"
        _create_table(release, name, temp_table)
        spark.sql(f"DROP TABLE IF EXISTS {qualified_names[name]}")
        spark.sql(f"ALTER TABLE {temp_table} RENAME TO {qualified_names[name]}")
    staging_queries = {
        entity.stage_table: _build_staging_query(
            release, entity, qualified_names[entity.raw_table]
        )
        for entity in ENTITIES
    }
    for name, query in (staging_queries | build_mart_queries(f"{prefix}gold")).items():
        spark.sql(f"CREATE OR REPLACE VIEW {qualified_names[name]} AS {query}")
    return qualified_names


def _create_table(release: Release, name: str, target_table: str) -> None:
    table = release.tables[name]
    sql = release.spark.sql
    if name not in PARTITIONING_BY_TABLE:
        sql(
            f"CREATE TABLE {target_table} ({table.schema}) USING parquet LOCATION {_sql_string_literal(_resolve_table_location(release, name))}"
        )
        return
    partition_col = PARTITIONING_BY_TABLE[name].column
    table_location = _sql_string_literal(f"{release.root}/{name}")
    storage_clause = f"USING parquet PARTITIONED BY ({partition_col} string, {WRITE_ID} string) LOCATION {table_location}"
    sql(f"CREATE TABLE {target_table} ({table.schema}) {storage_clause}")
    partition_clauses = []
    for location in release.locations(table):
        write_id, partition_value = (
            segment.partition("=")[2] for segment in location.split("/")[-2:]
        )
        partition_clauses.append(
            f"PARTITION ({partition_col} = '{partition_value}', {WRITE_ID} = '{write_id}') LOCATION {_sql_string_literal(location)}"
        )
    if partition_clauses:
        sql(f"ALTER TABLE {target_table} ADD {' '.join(partition_clauses)}")


def _resolve_table_location(release: Release, name: str) -> str:
    """Return a path or glob pattern that matches all of a table's data directories."""
    locations = release.locations(release.tables[name])
    if not locations:
        empty_folder = Folder(release.spark, f"{release.root}/_schemas/empty")
        empty_folder.make()
        return empty_folder.location
    if len(locations) == 1:
        return locations[0]
    common_parent = os.path.commonprefix(locations).rpartition("/")[0]
    return (
        common_parent
        + "/{"
        + ",".join(location.removeprefix(f"{common_parent}/") for location in locations)
        + "}"
    )


def _build_staging_query(release: Release, entity: Entity, raw_table: str) -> str:
    """Generate the staging view's SQL from its analyzed plan. This relies on staging being a single projection."""
    project_list = (
        stage(entity, release[entity.raw_table])
        ._jdf.queryExecution()
        .analyzed()
        .projectList()
    )
    return f"SELECT {', '.join(project_list.apply(index).sql() for index in range(project_list.size()))} FROM {raw_table}"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
