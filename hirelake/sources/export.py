"""CSV exports for end users and spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Quotes are doubled as in RFC 4180 and whitespace is preserved. Null is an empty field and an empty string is "".
EXPORT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files, each with a header of upper-case column names."""
    df.toDF(*(column.upper() for column in df.columns)).write.options(
        **EXPORT_OPTIONS
    ).csv(path)
