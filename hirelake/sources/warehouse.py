"""Copy-on-write Parquet tables with atomic commits, so that a job takes effect either fully or not at all.

Spark writes every result to a new directory. A job commits by adding a small JSON manifest, the release, which lists
the directories of each table and the last completed step of each job. A warehouse supports one writer at a time and
any number of readers.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract
from pyspark.sql.types import StructType

from hirelake.functions.bundles import with_packed_strings
from hirelake.session import run_concurrently
from hirelake.sources.filesystem import Folder, TempFolder
from hirelake.sources.layout import PARTITIONING_BY_TABLE
from hirelake.sources.scratch import ScratchFolder

logger = logging.getLogger(__name__)

# Each write's directory is named like a partition, so that partition discovery finds the real partitions below it.
WRITE_ID = "write_id"
# Much of the star schema's data is hex strings, which zstd halves and the default Parquet codec does not compress.
COMPRESSION = "zstd"

type Transform = Callable[[DataFrame], DataFrame]


class DuplicateKeyError(ValueError):
    """Raised when an upsert source has duplicate keys, which would make the result nondeterministic."""


class Table(NamedTuple):
    """A table's DDL schema and data directories. Paths are relative to the warehouse unless they are external."""

    schema: str
    paths: list[str]


class Release(Mapping[str, DataFrame]):
    """A published snapshot of the warehouse: its tables by name, unaffected by later releases."""

    # Scratch space for a transaction's intermediate results, deleted when the transaction ends.
    scratch: ScratchFolder | None = None

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        tables: dict[str, Table],
        steps: dict[str, list],
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = tables
        self.steps = steps

    def includes(self, job: str, run_id: str, step: int) -> bool:
        """Return whether `run_id` is the job's latest run and has already published `step` or a later one."""
        latest_run_id, last_step = self.steps.get(job, (None, -1))
        return run_id == latest_run_id and step <= last_step

    def with_partitions(self, name: str) -> DataFrame:
        """Read a table with its partition column appended, if it has one. Filters on that column prune partitions."""
        return self._scan(name, self.tables[name])

    def locations(self, table: Table) -> list[str]:
        return [
            path if urlsplit(path).scheme else f"{self.root}/{path}"
            for path in table.paths
        ]

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def _read(self, name: str, table: Table) -> DataFrame:
        df = self._scan(name, table)
        return (
            df.drop(PARTITIONING_BY_TABLE[name].column)
            if name in PARTITIONING_BY_TABLE
            else df
        )

    def _scan(self, name: str, table: Table) -> DataFrame:
        if name not in PARTITIONING_BY_TABLE:
            return self.spark.read.schema(table.schema).parquet(*self.locations(table))
        reader = self.spark.read.schema(
            f"{table.schema}, {WRITE_ID} string, {PARTITIONING_BY_TABLE[name].column} string"
        )
        if table.paths:
            reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.parquet(*self.locations(table)).drop(WRITE_ID)


class Transaction(Release):
    """The next release while it is being written. Reads include the transaction's uncommitted changes."""

    def __init__(
        self, base: Release, created_dirs: list[TempFolder], scratch: ScratchFolder
    ):
        super().__init__(
            base.spark, base.root, base.number + 1, dict(base.tables), dict(base.steps)
        )
        self._made = created_dirs
        self.scratch = scratch

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows as stored."""
        self.tables[name] = self._write(name, df)
        return self[name]

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self.tables.setdefault(name, Table(_schema_to_ddl(schema), []))

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table. The data is never copied or modified."""
        self.tables[name] = Table(
            _schema_to_ddl(schema), [Folder(self.spark, path).location]
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table, creating it if needed, and return only the appended rows as stored."""
        self._require_columns(name, df)
        added = self._write(name, df)
        self._extend(name, added)
        return self._read(name, added)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df` into the table, matching on non-null `keys`, and return the upserted rows as stored.

        Stored rows whose keys appear in `remove` are deleted. Only directories that contain a replaced or deleted row
        are rewritten. Duplicate keys in `df` raise DuplicateKeyError.
        """
        self._require_columns(name, df)
        added = self._write(name, df)
        source_df = self._read(name, added)
        keys_df = (
            source_df.select(*keys)
            if remove is None
            else source_df.select(*keys).union(remove.select(*keys))
        )
        delete_matched = partial(self._take_out, name, keys_df)
        run_concurrently(
            self.spark,
            [
                partial(_validate_unique_keys, name, source_df.select(*keys)),
                delete_matched,
            ],
        )
        self._extend(name, added)
        return source_df

    def restate(
        self, name: str, before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Replace the stored rows in `before_df` with `after_df`, applying only the differences."""
        self.upsert(
            name,
            after_df.subtract(before_df),
            keys,
            remove=before_df.join(after_df, list(keys), "left_anti"),
        )

    def edit(self, name: str, row_filter: Transform, transform: Transform) -> None:
        """Apply `transform` to all rows of the table directories in which `row_filter` matches at least one row."""
        table = self.tables[name]
        if not table.paths:
            return
        df = self[name].withColumn(
            "_folder", regexp_extract("_metadata.file_path", "(.*)/", 1)
        )
        # Safe to collect: at most one row per directory in the release, regardless of table size.
        affected_paths = sorted(
            self._path_of(uri)
            for (uri,) in row_filter(df).select("_folder").distinct().collect()
        )
        if not set(affected_paths) <= set(table.paths):
            raise ValueError(f"{name} is attached and can't be changed")
        if affected_paths:
            rewritten = self._write(
                name,
                transform(self._read(name, Table(table.schema, affected_paths))),
                regroup=False,
            )
            self.tables[name] = Table(
                table.schema,
                sorted(set(table.paths).difference(affected_paths)) + rewritten.paths,
            )

    def _take_out(self, name: str, delete_keys_df: DataFrame) -> None:
        """Delete the stored rows whose keys appear in `delete_keys_df`.

        Usually either few rows are deleted or few remain. Their keys are materialized first, so that Spark can
        broadcast them and avoid shuffling the stored rows.
        """
        if not self.tables[name].paths:
            return
        keys = delete_keys_df.columns
        stored_keys_df = self[name].select(*keys)
        matched_keys_df = self.scratch.keep(
            stored_keys_df.join(delete_keys_df, keys, "left_semi")
        )

        def make_key_filter(keys_df: DataFrame, how: str) -> Transform:
            return lambda df: df.join(
                keys_df, [df[key].eqNullSafe(keys_df[key]) for key in keys], how
            )

        if not (delete_count := matched_keys_df.count()):
            return
        drop_matched = make_key_filter(matched_keys_df, "left_anti")
        if 2 * delete_count > stored_keys_df.count():
            drop_matched = make_key_filter(
                self.scratch.keep(drop_matched(stored_keys_df)), "left_semi"
            )
        self.edit(name, make_key_filter(matched_keys_df, "left_semi"), drop_matched)

    def _require_columns(self, name: str, df: DataFrame) -> None:
        self.create(name, df.schema)
        if self.tables[name].schema != _schema_to_ddl(df.schema):
            raise ValueError(
                f"{name} has the columns ({self.tables[name].schema}), not ({_schema_to_ddl(df.schema)})"
            )

    def _extend(self, name: str, added: Table) -> None:
        self.tables[name] = Table(added.schema, self.tables[name].paths + added.paths)

    def _path_of(self, uri: str) -> str:
        """Normalize a directory URI to its manifest path. Spark renders an empty authority as file:/ or file:///."""
        return unquote(uri).replace(":///", ":/", 1).removeprefix(f"{self.root}/")

    def _write(self, name: str, df: DataFrame, regroup: bool = True) -> Table:
        folder = TempFolder(
            self.spark, f"{self.root}/{name}", f"{WRITE_ID}={self.number}"
        )
        self._made.append(folder)
        path = folder.location.removeprefix(f"{self.root}/")
        if name not in PARTITIONING_BY_TABLE:
            df.write.option("compression", COMPRESSION).parquet(folder.location)
            return Table(_schema_to_ddl(df.schema), [path])
        column, expression, needs_rebalance = PARTITIONING_BY_TABLE[name]
        output_df = df.withColumn(column, expr(expression))
        if needs_rebalance and regroup:
            # Unlike a repartition, a rebalance spreads a large partition over many tasks.
            output_df = with_packed_strings(
                output_df,
                [column],
                lambda packed_df: packed_df.hint("rebalance", column),
            )
        output_df.write.option("compression", COMPRESSION).partitionBy(column).parquet(
            folder.location
        )
        return Table(
            _schema_to_ddl(df.schema),
            [f"{path}/{partition}" for partition in folder.matches(f"{column}=*")],
        )


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _validate_unique_keys(name: str, keys: DataFrame) -> None:
    if (
        duplicate_key := keys.groupBy(*keys.columns)
        .count()
        .filter("count > 1")
        .drop("count")
        .first()
    ):
        raise DuplicateKeyError(
            f"the source for {name} holds the key {tuple(duplicate_key)} more than once"
        )


def _release_file_name(number: int) -> str:
    return f"{number:012d}.json"


class Warehouse:
    """A directory of tables and their releases. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).location
        self._releases = Folder(spark, f"{self.root}/_releases")
        self._made: list[TempFolder] = []

    def latest(self) -> Release:
        """Return the latest published release, or an empty one for a new warehouse."""
        # Release numbers are contiguous, so an exponential search finds the latest without listing the directory.
        number, step = 0, 1
        while step:
            found = self._releases.exists(_release_file_name(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if not number:
            return Release(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._releases.read_text(_release_file_name(number)))
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Release(self.spark, self.root, number, tables, manifest["steps"])

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and publish its changes atomically on exit, unless the block raises."""
        with ScratchFolder(self.spark, f"{self.root}/_scratch") as scratch:
            txn = Transaction(self.latest(), self._made, scratch)
            yield txn
        self._publish(txn)

    def _publish(self, txn: Transaction) -> None:
        manifest = {
            "tables": {name: table._asdict() for name, table in txn.tables.items()},
            "steps": txn.steps,
        }
        self._releases.create(
            _release_file_name(txn.number), json.dumps(manifest).encode()
        )
        logger.info("published release %d", txn.number)

    def apply_once(
        self,
        job: str,
        run_id: str,
        step: int,
        apply_changes: Callable[[Transaction], object],
    ) -> None:
        """Apply and publish a step of a job's latest run idempotently, skipping it if it is already published."""
        if self.latest().includes(job, run_id, step):
            logger.info(
                "skipping step %d of %s, which is already published", step, run_id
            )
            return
        logger.info("starting step %d of %s", step, run_id)
        with self.update() as txn:
            apply_changes(txn)
            txn.steps[job] = [run_id, step]

    def unused_folders(self) -> list[str]:
        """List data directories that the latest release doesn't reference: superseded or left by unfinished jobs."""
        referenced_paths = {
            path for table in self.latest().tables.values() for path in table.paths
        }
        root = Folder(self.spark, self.root)
        write_glob = f"[!_]*/{WRITE_ID}=*"
        partitions = set(root.matches(f"{write_glob}/*=*"))
        unpartitioned = set(root.matches(write_glob)) - {
            path.rpartition("/")[0] for path in partitions
        }
        return sorted(
            f"{self.root}/{path}"
            for path in (partitions | unpartitioned) - referenced_paths
        )

    def remove_own_superseded(self) -> None:
        """Delete the directories written by this instance that the latest release doesn't reference."""
        referenced_dirs = {
            path.split("/")[1]
            for table in self.latest().tables.values()
            for path in table.paths
        }
        for folder in self._made:
            if folder.location.rpartition("/")[2] not in referenced_dirs:
                folder.remove()
