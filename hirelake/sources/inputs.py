"""A directory of input tables, each stored at NAME.parquet."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from hirelake.entities import ENTITIES, FACETS

SCHEMAS = {
    **{entity.raw_table: entity.raw_schema for entity in ENTITIES},
    # CSV files pending ingestion, one row per line.
    "landing_lines": "file_name string, line_no bigint, line_text string",
    # Control totals that senders report for their files.
    "delivery_notes": "note_id bigint, file_name string, expected_rows bigint, sent_at timestamp_ntz",
    # Saved filter selections from the offer explorer.
    "explorer_selections": "selection_id bigint, "
    + ", ".join(f"{facet} array<string>" for facet in FACETS),
}


class InputTables(Mapping[str, DataFrame]):
    """Input tables by name. Each is read on access, using its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
