"""Point-in-time joins: look up the version of an SCD Type 2 dimension that was effective on a given date.

Most keys have few versions, so a join on the key with a date filter is enough. For a hot key, that would compare
each of its many rows with each of its many versions. Its closed versions are instead exploded into the short date
buckets they overlap and matched by a second join on key and bucket.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, to_date, when

from hirelake.operators.joins import lookup_join
from hirelake.sources.scratch import ScratchFolder

# Keys with more versions than this are treated as hot. The threshold affects only performance, never the result.
HOT_KEY_VERSION_THRESHOLD = 16
BUCKET_DAYS = 16


def join_as_of(
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    date_col: str,
    columns: Mapping[str, str],
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Add `columns` (output name to dimension column) from the version of each row's key effective on `date_col`.

    `dim_df` is a gap-free SCD Type 2 dimension with eff_start_ts, eff_end_ts and is_current. A version's start date
    is inclusive and its end date exclusive, so if several versions open on the same day, only the last can match.
    Falls back to the current version if the date is null or no version covers it.

    If `scratch` is given, the versions of hot keys are materialized first so that Spark knows their size: as long as
    they can be broadcast, the rows aren't shuffled for the second join.
    """
    ranges_df = _build_validity_ranges(dim_df, key, columns)
    buckets_df = _collect_versions_by_bucket(
        _build_validity_ranges(dim_df.filter("NOT is_current"), key, columns), key
    )
    buckets_df = scratch.keep(buckets_df) if scratch else buckets_df
    in_range = expr(f"coalesce(`{date_col}` >= _from AND `{date_col}` < _until, false)")
    matches_date = when(col("_is_current"), ~in_range).otherwise(in_range)
    joined_df = lookup_join(
        df, _collect_versions_by_key(ranges_df, key), [key], where=matches_date
    )
    joined_df = joined_df.selectExpr(
        "* EXCEPT (_from, _until)", f"{_stretch(f'`{date_col}`')} AS _stretch"
    )
    joined_df = lookup_join(joined_df, buckets_df, [key, "_stretch"], where=in_range)
    version_exprs = (
        f"nvl2(_closed, _closed.`{name}`, _version.`{name}`) AS `{name}`"
        for name in columns
    )
    return joined_df.selectExpr(*df.columns, *version_exprs)


def _build_validity_ranges(
    dim_df: DataFrame, key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the versions that are current or cover at least one day, with each key's first date and a hot-key flag."""
    ranges_df = dim_df.select(
        key,
        col("is_current").alias("_is_current"),
        to_date("eff_start_ts").alias("_from"),
        to_date("eff_end_ts").alias("_until"),
        struct(*(col(source).alias(name) for name, source in columns.items())).alias(
            "_version"
        ),
    )
    key_window = Window.partitionBy(key)
    closed_count = count_if(~col("_is_current")).over(key_window)
    return ranges_df.filter("_is_current OR _from < _until").withColumns(
        {
            "_first": F.min("_from").over(key_window),
            "_busy": closed_count >= HOT_KEY_VERSION_THRESHOLD,
        }
    )


def _collect_versions_by_key(ranges_df: DataFrame, key: str) -> DataFrame:
    """Return all current versions, plus the closed versions of keys that aren't hot.

    A current version matches every date that the key's other returned versions don't cover, so its `_from` and
    `_until` hold their combined range instead of its own.
    """
    return ranges_df.filter("_is_current OR NOT _busy").selectExpr(
        key,
        "_is_current",
        "CASE WHEN NOT _is_current THEN _from WHEN NOT _busy THEN _first END AS _from",
        "if(_is_current, _from, _until) AS _until",
        "_version",
    )


def _collect_versions_by_bucket(ranges_df: DataFrame, key: str) -> DataFrame:
    """Explode the closed versions of hot keys into one row per date bucket they overlap."""
    return ranges_df.filter("_busy AND NOT _is_current").selectExpr(
        key,
        f"explode(sequence({_stretch('_from')}, {_stretch('_until - 1')})) AS _stretch",
        "_from",
        "_until",
        "_version AS _closed",
    )


def _stretch(date_expr: str) -> str:
    return f"unix_date({date_expr}) div {BUCKET_DAYS}"
