"""Column expressions for parsing a CSV line into fields.

Spark's CSV reader tolerates malformed quoting and supports only one null token. Deliveries must be validated line
by line, so the CSV dialect is defined here as two regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from hirelake.functions.columns import ColumnOrName, any_of, to_column

# Field values that mean null, quoted or not.
NULL_TOKENS = ("", "NULL", "null")

# Possessive quantifiers keep matching linear in the field length.
_FIELD_PATTERN = r' *+(?:"(?:[^"]++|"")*+" *+|(?!")[^,]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def is_malformed(line: ColumnOrName) -> Column:
    """Check whether a quoted field is unterminated or has extra text after its closing quote."""
    line = to_column(line)
    return line.contains('"') & ~line.rlike(_LINE_PATTERN)


def split_line(line: ColumnOrName) -> Column:
    """Split a well-formed line into trimmed, unquoted fields.

    A single array transform handles all fields. Per-field expressions would generate code too large for the JVM to compile.
    """
    line = to_column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    can_split_on_commas = ~any_of(
        line.contains(substring) for substring in ('"', " ,", ", ")
    )
    return when(can_split_on_commas, split(trim(line), ",")).otherwise(
        transform(raw_fields, _unquote_field)
    )


def _unquote_field(raw_field: Column) -> Column:
    field = trim(raw_field)
    return when(
        field.startswith('"'), regexp_replace(field, r'\A"|"("|\z)', "$1")
    ).otherwise(field)


def field_value(fields: ColumnOrName, index: int) -> Column:
    """Return the field at zero-based `index`, or null if it is missing or is a null token."""
    field = get(fields, index)
    return when(~field.isin(*NULL_TOKENS), field)
