"""The landing zone: read CSV files under folder/batch/name and parse them into typed raw records.

A file is either a plain file, offers/batch_7/offers.csv, or a staged directory of part files ordered by name,
folder=offers/batch=batch_7/file=DIGEST/part-*. The second form lets many tasks write one large file and supports any
file name: a lookup table next to the directories maps each digest to its original name.
Unless it is gzipped, either form is read in splits, so no task holds a whole file.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split_part,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from hirelake.entities import ENTITIES, Entity
from hirelake.functions.columns import first_match, timestamp_ntz_literal
from hirelake.functions.delimited import field_value, is_malformed, split_line
from hirelake.functions.parsing import real_number, whole_number
from hirelake.operators.combine import union_all
from hirelake.operators.numbering import add_row_numbers_by_chunk
from hirelake.sources.filesystem import Folder
from hirelake.sources.scratch import ScratchFolder

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_NUMBER_PARSERS = {LongType(): whole_number, DoubleType(): real_number}
_PART_FILE_PATTERN = r"\Afolder=[^/]+/batch=[^/]+/file=([0-9a-f]+)/part-"
_FILE_NAMES = "file_names"
# Hidden names that Spark's readers skip. The glob is an approximate match and the regex is an exact one.
_HIDDEN_GLOB = "{[_.]*,*._COPYING_}"
_HIDDEN_PATH_PATTERN = re.compile(
    r"/(\.|_metadata|_common_metadata|_[^=/]*(/|$))|\._COPYING_(/|$)"
)


def is_entity_file(entities: Sequence[Entity]) -> Column:
    """Check whether file_name has the form folder/batch/name, where the folder belongs to one of `entities`."""
    folder_pattern = "|".join(entity.folder for entity in entities)
    return col("file_name").rlike(rf"(?s)\A({folder_pattern})/[^/]+/.")


def batch_from_file_name() -> Column:
    """Extract the batch ID from file_name."""
    return split_part("file_name", lit("/"), lit(2))


def entity_from_file_name() -> Column:
    """Derive the entity label from file_name."""
    return first_match(
        (col("file_name").startswith(f"{entity.folder}/"), entity.label)
        for entity in ENTITIES
    )


class LandingZone:
    """A directory for incoming files, with one subdirectory per entity."""

    def __init__(
        self, spark: SparkSession, root: str, entities: Sequence[Entity] = ENTITIES
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.location
        self.entities = entities

    def stage(self, lines_df: DataFrame) -> None:
        """Write complete files from rows of file_name, line_no and line_text. Only this zone's entities are staged."""
        partition_cols = {
            "folder": substring_index("file_name", "/", 1),
            "batch": regexp_replace(
                left(batch_from_file_name(), lit(64)), r"[^\w-]", "_"
            ),
            "file": sha2("file_name", 256),
        }
        filtered_df = lines_df.filter(is_entity_file(self.entities))
        names_df = (
            filtered_df.select("file_name")
            .distinct()
            .withColumn("file", partition_cols["file"])
        )
        names_df.write.mode("append").parquet(f"{self.root}/{_FILE_NAMES}")
        partitioned_df = filtered_df.repartitionByRange(
            "file_name", "line_no"
        ).withColumns(partition_cols)
        sorted_df = partitioned_df.sortWithinPartitions(
            *partition_cols, "line_no"
        ).select(*partition_cols, "line_text")
        sorted_df.write.mode("append").partitionBy(*partition_cols).text(
            self.root, lineSep="\r\n"
        )

    def lines(self) -> DataFrame:
        """Read the lines of all landed files except `skipped_files`, as input for `number`."""
        if not self._folder.exists():
            raise FileNotFoundError(f"there is no landing zone at {self.root}")
        return self._read(list(filter(self._folder.exists, self._top_folders())))

    def skipped_files(self) -> list[str]:
        """List the plain files that Spark skips because a path segment marks them as hidden or in progress."""
        hidden = (
            path
            for entity in self.entities
            for path in self._folder.files_under(entity.folder, _HIDDEN_GLOB)
        )
        return sorted(
            path
            for path in hidden
            if _HIDDEN_PATH_PATTERN.search(path) and not path.endswith("/_SUCCESS")
        )

    def arrivals(self, batch_bytes: int) -> DataFrame:
        """Stream newly discovered paths, regardless of file age, in batches of about `batch_bytes`, for `lines_of`."""
        reader = self._spark.readStream.format("binaryFile").schema(
            _FILE_LISTING_SCHEMA
        )
        reader = reader.options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxBytesPerTrigger=batch_bytes,
        )
        return reader.load(
            self.root + "/{" + ",".join(self._top_folders()) + "}"
        ).select("path")

    def lines_of(self, paths_df: DataFrame) -> DataFrame:
        """Read the lines of the files in one micro-batch from `arrivals`, as input for `number`.

        A directory of part files must be moved into place atomically. It is read in full by the batch that contains
        its first part.
        """
        # Safe to collect: there is one row per file, and the stream has already built this list on the driver.
        paths = {path.removeprefix(f"{self.root}/") for (path,) in paths_df.collect()}
        part_files = {path for path in paths if re.match(_PART_FILE_PATTERN, path)}
        part_dirs = {part_file.rpartition("/")[0] for part_file in part_files}
        new_dirs = {
            part_dir
            for part_dir in part_dirs
            if min(self._folder.matches(f"{part_dir}/part-*")) in part_files
        }
        return self._read((paths - part_files) | new_dirs)

    def number(self, lines_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Number the lines of each file and return folder, file_name, row_number, line_text and malformed.

        row_number counts a file's records from 1. It is 0 for the header and null for blank lines; those rows are
        kept so that a file with no records is still registered as received.
        """
        part_order = [length("path"), "path", "block"]
        is_non_blank = trim("line_text") != ""
        flagged_df = lines_df.withColumn("malformed", is_malformed("line_text"))
        numbered_df = add_row_numbers_by_chunk(
            flagged_df,
            ["path", "block"],
            self._file(),
            part_order,
            scratch,
            is_non_blank,
            self._names(),
        )
        return numbered_df.selectExpr(
            "folder",
            "group AS file_name",
            "position - 1 AS row_number",
            "line_text",
            "malformed",
        )

    def _top_folders(self) -> list[str]:
        return [name for entity in self.entities for name in _folder_names(entity)]

    def _read(self, paths: Collection[str]) -> DataFrame:
        """Read the lines of the files at or below the given relative paths, treated as literals rather than globs."""
        reader = self._spark.read.schema("value string").options(**_TEXT_OPTIONS)

        def read_entity_lines(entity: Entity) -> DataFrame:
            entity_paths = sorted(
                path
                for path in paths
                if path.partition("/")[0] in _folder_names(entity)
            )
            escaped_paths = (
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in entity_paths
            )
            return _with_file_metadata(
                reader.text([f"{self.root}/{path}" for path in escaped_paths]), entity
            )

        return union_all(map(read_entity_lines, self.entities))

    def _file(self) -> Column:
        """Derive a file identifier from the `path` URI: the digest for a staged file, otherwise folder/batch/name."""
        encoded_path = regexp_replace(
            "path", rf"\A[^/]*(//[^/]*)?(/[^/]+){{{self._folder.depth}}}/", ""
        )
        rel_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return when(
            rel_path.rlike(_PART_FILE_PATTERN),
            regexp_extract(rel_path, _PART_FILE_PATTERN, 1),
        ).otherwise(rel_path)

    def _names(self) -> DataFrame | None:
        if not self._folder.exists(_FILE_NAMES):
            return None
        names_df = self._spark.read.schema("file string, file_name string").parquet(
            f"{self.root}/{_FILE_NAMES}"
        )
        return names_df.distinct().toDF("group", "name")


def _folder_names(entity: Entity) -> tuple[str, str]:
    """Return the entity's directory names for plain files and for staged part files."""
    return entity.folder, f"folder={entity.folder}"


def _with_file_metadata(text_df: DataFrame, entity: Entity) -> DataFrame:
    return text_df.selectExpr(
        f"'{entity.folder}' AS folder",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def parse_raw_records(
    entity: Entity, lines_df: DataFrame, load_ts: datetime
) -> DataFrame:
    """Parse the entity's well-formed numbered lines into its raw schema and add lineage columns.

    Missing fields and unparseable numbers become null. Extra fields are dropped.
    """
    field_cols = {
        field.name: field_value("fields", index)
        for index, field in enumerate(entity.fields)
    }
    numeric_cols = {
        field.name: _NUMBER_PARSERS[field.dataType](field.name)
        for field in entity.fields
        if field.dataType in _NUMBER_PARSERS
    }
    return (
        lines_df.filter(
            f"folder = '{entity.folder}' AND row_number > 0 AND NOT malformed"
        )
        .withColumn("fields", split_line("line_text"))
        .withColumns(field_cols)
        .withColumns(
            {
                **numeric_cols,
                "load_ts": timestamp_ntz_literal(load_ts),
                "batch_id": batch_from_file_name(),
            }
        )
        .select(*entity.raw_schema.names)
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the numbered lines that are skipped because of invalid quoting."""
    malformed_df = lines_df.filter("row_number > 0 AND malformed")
    return malformed_df.select(
        "file_name", "row_number", entity_from_file_name().alias("entity"), "line_text"
    )


def find_lines_with_parse_errors(lines_df: DataFrame) -> DataFrame:
    """Return the numbered lines that are skipped as malformed, or loaded despite an incorrect field count."""
    expected = first_match(
        (col("folder") == entity.folder, len(entity.fields)) for entity in ENTITIES
    )
    field_count = when(~col("malformed"), size(split_line("line_text")))
    error_type = when(field_count < expected, "too_few_fields").when(
        field_count > expected, "too_many_fields"
    )
    return lines_df.filter(
        (col("row_number") > 0) & ~field_count.eqNullSafe(expected)
    ).select(
        "file_name",
        "row_number",
        entity_from_file_name().alias("entity"),
        error_type.otherwise("malformed").alias("problem"),
        field_count.alias("field_count"),
        "line_text",
    )
