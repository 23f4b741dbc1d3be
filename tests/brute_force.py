"""Brute-force reference implementations used as test oracles: DuckDB for the SQL definitions, Python for the rest."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.entities import ENTITIES
from hirelake.queries.definitions import get_standalone_sql


class SqlOracle:
    """Evaluates the SQL definitions in DuckDB against in-memory Arrow tables."""

    def __init__(self, tables):
        self.tables = tables

    def query(self, sql):
        with duckdb.connect() as connection:
            for name, table in self.tables.items():
                connection.from_arrow(table).create(name)
            return connection.sql(sql).to_arrow_table().to_pylist()

    def __getitem__(self, name):
        return self.query(get_standalone_sql(name))

    def loaded_before(self, cutoff):
        is_before_cutoff = pc.field("load_ts") < cutoff
        return SqlOracle(
            {
                entity.raw_table: self.tables[entity.raw_table].filter(is_before_cutoff)
                for entity in ENTITIES
            }
        )

    def with_landed_files(self, load_ts):
        """Return a new oracle with the parsed landing lines appended to the raw tables."""
        tables = dict(self.tables)
        for entity in ENTITIES:
            raw_table = tables[entity.raw_table]
            new_rows = parse_files(entity, tables["landing_lines"].to_pylist(), load_ts)
            tables[entity.raw_table] = pa.concat_tables(
                [raw_table, pa.Table.from_pylist(new_rows, raw_table.schema)]
            )
        return SqlOracle(tables)


def parse_line(line):
    """Parse a CSV line character by character. Return its values, or None if the quoting is malformed."""
    values, text, state = [], "", "before"
    for char in line + ",":
        if state == "quoted":
            state, text = ("closed", text) if char == '"' else (state, text + char)
        elif char == ",":
            values.append(text.rstrip(" ") if state == "plain" else text)
            text, state = "", "before"
        elif char == '"' and state in ("before", "closed"):
            text = text + '"' * (state == "closed")
            state = "quoted"
        elif state in ("closed", "after"):
            if char != " ":
                return None
            state = "after"
        elif state == "plain" or char != " ":
            text, state = text + char, "plain"
    return (
        None
        if state == "quoted"
        else [None if value in ("", "NULL", "null") else value for value in values]
    )


def _parse_value(text, type_name):
    if text is None or type_name == "string":
        return text
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) or math.isinf(float(text)):
        return None
    if type_name == "double":
        return float(text)
    rounded = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**63) <= rounded < 2**63 else None


def parse_files(entity, lines, load_ts):
    """Parse the landing lines of the entity's files into raw rows with lineage columns."""
    lines_by_file, rows = {}, []
    for line in sorted(lines, key=lambda line: line["line_no"]):
        if line["file_name"].startswith(f"{entity.folder}/") and line[
            "line_text"
        ].strip(" "):
            lines_by_file.setdefault(line["file_name"], []).append(line["line_text"])
    for file_name, (_, *data_lines) in lines_by_file.items():
        for row_number, values in enumerate(map(parse_line, data_lines), start=1):
            if values is not None:
                padded = zip(entity.fields, values + [None] * len(entity.fields))
                fields = {
                    field.name: _parse_value(value, field.dataType.typeName())
                    for field, value in padded
                }
                lineage = {
                    "load_ts": load_ts,
                    "file_name": file_name,
                    "row_number": row_number,
                    "batch_id": file_name.split("/")[1],
                }
                rows.append(fields | lineage)
    return rows


def index_by_offer_line(rows):
    return {(row["offer_id"], row["offer_line_id"]): row for row in rows}


def max_non_null(rows, column):
    return max((row[column] for row in rows if row[column] is not None), default=None)


def filter_past_high_water_marks(rows, stored_rows):
    """Return rows whose `updated_at` or `load_ts` exceeds its high-water mark, or all rows if nothing is stored."""
    high_water_marks = {
        column: max_non_null(stored_rows, column)
        for column in ("updated_at", "load_ts")
    }

    def exceeds_high_water_mark(row):
        return any(
            None not in (row[column], mark) and row[column] > mark
            for column, mark in high_water_marks.items()
        )

    return [row for row in rows if not stored_rows or exceeds_high_water_mark(row)]


def merge_incrementally(stored_rows, rebuilt_rows):
    """Return the expected fact rows after an incremental run, given the result of a full rebuild."""
    return list(
        (
            index_by_offer_line(stored_rows)
            | index_by_offer_line(
                filter_past_high_water_marks(rebuilt_rows, stored_rows)
            )
        ).values()
    )
