"""Faceted filtering: a row must match every facet that has selected values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    size,
    struct,
)

from hirelake.functions.columns import all_of, first_match, stack
from hirelake.operators.joins import lookup_join
from hirelake.operators.numbering import add_row_numbers
from hirelake.sources.scratch import ScratchFolder

type Choices = Mapping[str, Sequence[str | None] | None]


def filter_by_facets(df: DataFrame, filters: Choices) -> DataFrame:
    """Keep rows that match a selected value in every facet. Null filter values and empty filters are ignored."""
    for facet, values in filters.items():
        if selected_values := [value for value in values or () if value is not None]:
            df = df.filter(col(facet).isin(selected_values))
    return df


def get_facet_values(
    df: DataFrame, facets: Sequence[str], scratch: ScratchFolder
) -> DataFrame:
    """Return the distinct non-null values of each facet, numbered from 1 in ascending order."""
    unpivoted_df = df.select(
        stack(((lit(facet), facet) for facet in facets), "facet", "value")
    )
    numbered_df = add_row_numbers(
        unpivoted_df.filter("value IS NOT NULL").distinct(), "facet", ["value"], scratch
    )
    return numbered_df.withColumn("position", col("position").cast("int"))


def match_selections(
    df: DataFrame, selections_df: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Join each row to every saved selection it matches, adding the selection's non-facet columns.

    `selections_df` has an array of selected values per facet. To avoid a cross join, each selection is indexed by
    the values of its first non-empty facet and looked up with an equi-join. Selections with no filters are indexed
    under a sentinel key that is emitted for every row.
    """
    filter_cols = {facet: f"_chosen_{facet}" for facet in facets}
    filters_df = selections_df.withColumns(
        {
            name: coalesce(array_distinct(array_compact(facet)), array())
            for facet, name in filter_cols.items()
        }
    ).drop(*facets)
    match_all_key = lit("")

    def build_index_entry(facet: Column, values: Column) -> Column:
        return struct(facet.alias("facet"), values.alias("values"))

    entry = first_match(
        (size(name) > 0, build_index_entry(lit(facet), col(name)))
        for facet, name in filter_cols.items()
    )
    entry = entry.otherwise(build_index_entry(match_all_key, array(match_all_key)))
    index_df = filters_df.select(
        "*", entry["facet"].alias("_facet"), explode(entry["values"]).alias("_value")
    )

    join_keys = [
        (match_all_key, match_all_key),
        *((lit(facet), facet) for facet in facets),
    ]
    probe_df = df.select("*", stack(join_keys, "_facet", "_value"))
    is_match = all_of(
        (size(name) == 0) | array_contains(name, col(facet))
        for facet, name in filter_cols.items()
    )
    return lookup_join(
        probe_df, index_df, ["_value", "_facet"], "inner", is_match
    ).drop("_facet", "_value", *filter_cols.values())
