"""Test helpers for building DataFrames, comparing rows and simulating job crashes."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.jobs.build import attach_raw_tables
from hirelake.sources.inputs import InputTables
from hirelake.sources.warehouse import Warehouse


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate_column_function(spark, function, data_type, values):
    """Apply a column function to values of SQL type `data_type` and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_tuples(
            df.repartition(2).select("place", function("value"))
        )
    ]


def _to_row_multiset(rows):
    def normalize_value(value):
        return f"{value:.9g}" if isinstance(value, float) else value

    return Counter(
        tuple((name, normalize_value(value)) for name, value in row.items())
        for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts have the same rows in any order. Duplicate counts and column order must match."""
    actual = _to_row_multiset(actual)
    expected = _to_row_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (unexpected, missing) == ([], [])


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def get_physical_plan(df):
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write, from any thread, while the context is active."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def make_warehouse(spark, data_dir, root):
    warehouse = Warehouse(spark, str(root))
    attach_raw_tables(warehouse, InputTables(spark, str(data_dir)))
    return warehouse


@contextmanager
def options(spark, settings):
    """Temporarily override Spark session configuration."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(crash_attempt, *, after_publishing=False):
    """Simulate a crash just before or just after the n-th release publish within the context."""
    original_publish = Warehouse._publish
    attempts = count(1)

    def publish_with_crash(warehouse, update):
        if next(attempts) != crash_attempt:
            return original_publish(warehouse, update)
        if after_publishing:
            original_publish(warehouse, update)
        raise SimulatedCrash

    with mock.patch.object(Warehouse, "_publish", publish_with_crash):
        yield
