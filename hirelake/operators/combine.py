"""Helpers to union DataFrames and create them from local data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow embeds them in the query plan, so Spark knows their size."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=schema.names), schema)
