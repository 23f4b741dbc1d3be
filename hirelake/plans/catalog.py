"""Catalog of the relations published in each warehouse layer, with helpers to register them as temp views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from hirelake.entities import ENTITIES
from hirelake.operators.combine import union_all
from hirelake.plans.layers import Layers
from hirelake.plans.marts import MARTS

RAW_TABLES = tuple(entity.raw_table for entity in ENTITIES)
DIMENSIONS = ("dim_student", "dim_company", "dim_college", "dim_date")

# Silver and gold are materialized tables. Staging and the semantic marts are views, computed on read.
PUBLISHED_RELATIONS = {
    "staging": tuple(entity.stage_table for entity in ENTITIES),
    "silver": tuple(entity.clean_table for entity in ENTITIES),
    "gold": (*DIMENSIONS, "fact_placement"),
    "semantic": tuple(MARTS),
}
LAYER_BY_RELATION = {
    name: layer for layer, names in PUBLISHED_RELATIONS.items() for name in names
}


def relation(layers: Layers, name: str) -> DataFrame:
    """Look up a table, derived relation or mart by name."""
    return MARTS[name](layers) if name in MARTS else layers[name]


def publish_view(layers: Layers, name: str, prefix: str = "") -> DataFrame:
    """Register a relation as a session-scoped temp view and return its DataFrame."""
    df = relation(layers, name)
    df.createOrReplaceTempView(f"`{prefix}{name}`")
    return df


def publish_views(
    layers: Layers, names: Iterable[str] = LAYER_BY_RELATION, prefix: str = ""
) -> dict[str, DataFrame]:
    """Register a temp view for each named relation. Defaults to all published relations."""
    return {name: publish_view(layers, name, prefix) for name in names}


def count_rows_by_relation(relations: dict[str, DataFrame]) -> DataFrame:
    """Return the layer and row count of each published relation."""
    return union_all(
        df.agg(
            lit(name).alias("relation"),
            lit(LAYER_BY_RELATION[name]).alias("layer"),
            count("*").alias("row_count"),
        )
        for name, df in relations.items()
    )
