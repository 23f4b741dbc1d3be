"""Micro-batches of raw records and lookups of the warehouse rows relevant to them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from hirelake.entities import OFFERS, PARENT_ENTITIES, Entity
from hirelake.functions.columns import as_text
from hirelake.operators.incremental import filter_newer_than_stored
from hirelake.plans.cleaning import get_latest_records
from hirelake.plans.layers import Layers
from hirelake.plans.staging import stage
from hirelake.sources.warehouse import Release

# Batches up to this size broadcast their keys as distinct 64-bit hashes: at most 8 MB, regardless of key length.
SMALL_BATCH_ROWS = 1_000_000


def is_small_batch(df: DataFrame) -> bool:
    """Return whether the batch is small enough to broadcast its keys in `prefilter_by_key_hash`."""
    return df.count() <= SMALL_BATCH_ROWS


def prefilter_by_key_hash(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose key hash matches one in the small `keys` DataFrame, using a broadcast semi join."""
    key_hash = xxhash64(*map(as_text, keys.columns))
    hashes_df = broadcast(keys.select(key_hash.alias("_key_hash")).distinct())
    return df.join(hashes_df, key_hash == col("_key_hash"), "left_semi")


class MicroBatch:
    """A batch of incoming raw records for one entity.

    A stored table can be a million times larger than a batch, so the keys of a small batch are broadcast to filter
    the table as it is scanned, and only the matching rows are shuffled. A large batch is joined to the full tables.
    """

    def __init__(self, release: Release, entity: Entity, raw: DataFrame):
        self._release = release
        self._entity = entity
        self._raw = raw
        self._staged = stage(entity, raw)

    @cached_property
    def _is_small(self) -> bool:
        return is_small_batch(self._raw)

    def _narrowed(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        return prefilter_by_key_hash(df, keys) if self._is_small else df

    def stored(self, table: str) -> DataFrame | None:
        """Return a superset of the rows matching the batch's business keys, or None if `table` doesn't exist yet."""
        df = self._release.get(table)
        return (
            None
            if df is None
            else self._narrowed(df, self._staged.select(*self._entity.keys))
        )

    def raw_parent_ids(self) -> dict[Entity, DataFrame]:
        """Return a superset of the IDs in each raw parent table that the batch's offers reference, unnormalized."""
        ids = {
            parent: self._release[parent.raw_table].select(parent.id)
            for parent in PARENT_ENTITIES
        }
        return {
            parent: self._narrowed(df, self._raw.select(parent.id)).distinct()
            for parent, df in ids.items()
        }

    @cached_property
    def layers(self) -> Layers:
        """The warehouse layers with the batch as the entity's staging data and a superset of its referenced parents."""
        overrides = {self._entity.stage_table: self._staged}
        for parent in PARENT_ENTITIES if self._entity is OFFERS else ():
            table = (
                parent.dimension_table
                if parent.dimension_table in self._release
                else parent.clean_table
            )
            if table in self._release:
                overrides[table] = self._narrowed(
                    self._release[table], self._staged.select(parent.id)
                )
        # During a refresh, the clean tables can contain parents that have no dimension key yet.
        excluded_tables = [
            parent.clean_table
            for parent in PARENT_ENTITIES
            if parent.dimension_table in self._release
        ]
        return Layers.of(self._release, outdated=excluded_tables).having(**overrides)

    @property
    def valid(self) -> DataFrame:
        """The batch's valid rows; offers are validated against the parent records in the warehouse."""
        return self.layers.valid(self._entity)

    def winners(
        self, table: str, carry: Sequence[str] = (), whole: bool = False
    ) -> DataFrame:
        """Return the latest valid record for each key if it is newer than the one stored in `table`.

        The stored record's `carry` columns are included in `previous`.
        """
        entity = self._entity
        latest_df = get_latest_records(entity, self.valid, whole)
        return filter_newer_than_stored(
            latest_df, self.stored(table), entity.keys, entity.recency, carry
        )
