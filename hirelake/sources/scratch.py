"""Scratch space that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.session import run_concurrently
from hirelake.sources.filesystem import TempFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir. Only a session on a single machine may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A fresh folder under `parent`, by default spark.checkpoint.dir.

    Used as a context manager it is removed at the end. Otherwise it stays, for results that are read later.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._folder = TempFolder(
            spark, parent or get_checkpoint_dir(spark), "hirelake"
        )

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return the path of `name` inside the scratch directory."""
        return f"{self._folder.location}/{name}"

    def keep(self, df: DataFrame, **options: str) -> DataFrame:
        """Materialize `df` as Parquet and read it back, truncating its lineage.

        `options` are passed to the Parquet writer.
        """
        path = self.path(uuid.uuid4().hex)
        df.write.options(**options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_all[Name](self, dfs: Mapping[Name, DataFrame]) -> dict[Name, DataFrame]:
        """Materialize several independent DataFrames concurrently using `keep`."""
        materialized_dfs = run_concurrently(
            self._spark, (partial(self.keep, df) for df in dfs.values())
        )
        return dict(zip(dfs, materialized_dfs))
