"""Lossless packing of multiple string columns into a single column."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_SEPARATOR, _ESCAPE = "\x1f", "\x1b"


def pack_columns(columns: Iterable[str]) -> Column:
    """Pack columns into one delimited string. Packed values match only if all their fields are null-safe equal."""

    def encode_column(column: str) -> str:
        escaped_sql = f"replace(replace(string(`{column}`), '{_ESCAPE}', '{_ESCAPE}e'), '{_SEPARATOR}', '{_ESCAPE}s')"
        return f"coalesce({escaped_sql}, '{_ESCAPE}n')"

    return expr(f"concat_ws('{_SEPARATOR}', {', '.join(map(encode_column, columns))})")


def _unpack_column_sql(column: str, index: int) -> str:
    field_sql = f"substring_index(substring_index(`{column}`, '{_SEPARATOR}', {index + 1}), '{_SEPARATOR}', -1)"
    return f"replace(replace(nullif({field_sql}, '{_ESCAPE}n'), '{_ESCAPE}s', '{_SEPARATOR}'), '{_ESCAPE}e', '{_ESCAPE}')"


def with_packed_strings(
    df: DataFrame,
    excluded_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pack the string columns not in `excluded_cols`, apply a shuffling `transform`, then unpack them.

    `transform` must pass the packed data through without reading it. Packing reduces shuffle size because per-column
    overhead is comparable to a short string. It also prevents column pruning, so use it only when every output column
    is needed.
    """
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in excluded_cols
    ]
    if not string_cols:
        return transform(df)
    result_df = transform(
        df.withColumn("_bundle", pack_columns(string_cols)).drop(*string_cols)
    )
    select_exprs = {
        name: f"`{name}`" for name in result_df.columns if name != "_bundle"
    }
    select_exprs |= {
        name: f"{_unpack_column_sql('_bundle', index)} AS `{name}`"
        for index, name in enumerate(string_cols)
    }
    return result_df.selectExpr(
        *(
            select_exprs[name]
            for name in dict.fromkeys([*df.columns, *select_exprs])
            if name in select_exprs
        )
    )
