"""Helpers for running NumPy and Arrow code over a DataFrame in batches of a few megabytes."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.sources.filesystem import TempFolder
from hirelake.sources.scratch import get_checkpoint_dir

# Intermediate arrays are many times larger than the input text, so Spark's batches are split further.
BATCH_BYTES = 2 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def with_computed_columns(
    df: DataFrame, schema: str, compute: Callable[..., Iterable[tuple]], *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing existing columns with the same names.

    `compute` takes one list of values per input and returns one tuple per row. Only `inputs` are serialized to Python.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(spark_schema))

    @arrow_udf(spark_schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        arrays = [
            pa.array(list(compute(*values_of(chunk))), arrow_type)
            for chunk in _split_batch(batch, BATCH_BYTES)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *arrays])

    output_cols = {name.lower() for name in spark_schema.names}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in output_cols
    ]
    # Wrap the UDF in a generator (`inline`) so a downstream filter on its output doesn't evaluate it a second time.
    return df.select(*passthrough_cols, inline(array(compute_udf(*inputs))))


def map_batches(
    df: DataFrame,
    schema: str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream each partition through `transform`, which yields any number of batches, each a sequence of columns."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        ):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def values_of(batch: pa.RecordBatch | pa.Table) -> list[list]:
    """Convert each column to a list of Python values."""
    return [column.to_pylist() for column in batch.columns]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*values_of(batch)))


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk fits in `max_bytes` or is a single row, preserving row order."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from _split_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors through the checkpoint directory, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = TempFolder(spark, get_checkpoint_dir(spark), "hirelake")
    zip_name = f"hirelake_{uuid.uuid4().hex}.zip"
    folder.create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.location}/{zip_name}")
    _shipped_contexts.add(spark.sparkContext)
