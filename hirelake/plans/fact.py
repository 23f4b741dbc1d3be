"""Placement fact table: one row per cleaned offer line, keyed to student and company versions as of the offer date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, md5, unhex, when

from hirelake.entities import OFFERS
from hirelake.functions.bundles import pack_columns, with_packed_strings
from hirelake.functions.columns import any_of
from hirelake.functions.keys import date_key, surrogate_key, version_key
from hirelake.operators.incremental import filter_past_high_water_marks, with_previous
from hirelake.operators.joins import join_range_partitioned, lookup_join
from hirelake.operators.point_in_time import join_as_of
from hirelake.sources.scratch import ScratchFolder

FACT_COLUMNS = (
    "sk_fact_placement",
    "offer_id",
    "offer_line_id",
    "sk_offer_date",
    "sk_join_date",
    "sk_student",
    "sk_company",
    "sk_college",
    "student_id",
    "company_id",
    "college_id",
    "offer_date",
    "expected_join_date",
    "role_title",
    "offer_level",
    "ctc_lpa",
    "monthly_stipend",
    "job_city",
    "hiring_mode",
    "offer_status",
    "is_joined",
    "is_accepted",
    "updated_at",
    "load_ts",
    "batch_id",
)
VERSION_KEYS = ("sk_student", "sk_company")

# An incremental run selects offers updated or loaded after the stored fact table's high-water marks.
HIGH_WATER_MARK_COLUMNS = ("updated_at", "load_ts")


def fact_rows(
    offers: DataFrame,
    dim_student: DataFrame,
    dim_company: DataFrame,
    dim_college: DataFrame,
    extra_columns: Sequence[str] = (),
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Build fact rows from cleaned offers, sorted by offer date, with the offers' `extra_columns` appended.

    The offers are scanned twice. Only their IDs and dates go through the lookups, which resolve each version's
    effective start. Surrogate keys are derived from that after the last shuffle, because they would double its size.
    """
    join_keys = ("offer_date", *OFFERS.keys)
    resolved = offers.select(*join_keys, "student_id", "company_id", "college_id")
    resolved = lookup_join(
        resolved,
        dim_college.selectExpr("college_id", "true AS has_college"),
        ["college_id"],
    )
    resolved = join_as_of(
        resolved,
        dim_student,
        "student_id",
        "offer_date",
        {"student_since": "eff_start_ts"},
        scratch,
    )
    resolved = join_as_of(
        resolved,
        dim_company,
        "company_id",
        "offer_date",
        {"company_since": "eff_start_ts"},
        scratch,
    )
    resolved = resolved.drop("student_id", "company_id", "college_id")
    joined = with_packed_strings(
        offers, join_keys, lambda df: join_range_partitioned(df, resolved, join_keys)
    )
    surrogate_keys = {
        "sk_fact_placement": surrogate_key(*OFFERS.keys),
        "sk_offer_date": date_key("offer_date"),
        "sk_join_date": date_key("expected_join_date"),
        "sk_student": version_key("student_id", "student_since"),
        "sk_company": version_key("company_id", "company_since"),
        "sk_college": when(col("has_college"), surrogate_key("college_id")),
    }
    return joined.withColumns(surrogate_keys).selectExpr(*FACT_COLUMNS, *extra_columns)


def select_changed_offers(
    clean_offers: DataFrame, stored_fact: DataFrame | None
) -> DataFrame:
    """Select the cleaned offers that an incremental run must merge into the stored fact table."""
    return filter_past_high_water_marks(
        clean_offers, stored_fact, HIGH_WATER_MARK_COLUMNS
    )


def detect_drift(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the offer lines where an incrementally merged fact table differs from a full rebuild.

    Merging leaves stale surrogate keys on unchanged lines ('keys'). It also misses older rows that only became
    valid through a late-arriving parent, for either a new line ('missing') or an existing one ('values').
    """
    rebuilt, merged = _filter_mismatched_lines(
        rebuilt, merged, ScratchFolder(rebuilt.sparkSession)
    )
    drifted = _diff_fact_rows(
        rebuilt, merged, "drift", absent="missing", values="values", keys="keys"
    )
    return drifted.selectExpr(
        *OFFERS.keys,
        "drift",
        "other.sk_student AS merged_sk_student",
        "sk_student AS rebuilt_sk_student",
        "other.sk_company AS merged_sk_company",
        "sk_company AS rebuilt_sk_company",
    )


def find_changed_lines(
    before: DataFrame, after: DataFrame, scratch: ScratchFolder | None = None
) -> DataFrame:
    """Return lines missing from `after` ('removed'), or with changed values ('restated') or keys ('rekeyed')."""
    before, after = _filter_mismatched_lines(
        before, after, scratch or ScratchFolder(before.sparkSession)
    )
    changed = _diff_fact_rows(
        before, after, "change", absent="removed", values="restated", keys="rekeyed"
    )
    report_columns = ("offer_status", "ctc_lpa", "batch_id", *VERSION_KEYS)
    old_new_exprs = (
        expr
        for name in report_columns
        for expr in (f"{name} AS old_{name}", f"other.{name} AS new_{name}")
    )
    return changed.selectExpr(*OFFERS.keys, "change", *old_new_exprs)


def _filter_mismatched_lines(
    fact: DataFrame, other: DataFrame, scratch: ScratchFolder
) -> list[DataFrame]:
    """Filter both fact tables to the lines of `fact` that are missing or different in `other`.

    Most lines match and are ruled out by a row hash. The remaining keys are materialized so Spark can broadcast them.
    """
    keys = list(OFFERS.keys)
    row_hash = unhex(md5(pack_columns(FACT_COLUMNS))).alias("_digest")
    mismatched = fact.select(*keys, row_hash).join(
        other.select(*keys, row_hash), [*keys, "_digest"], "left_anti"
    )
    mismatched_keys = scratch.keep(mismatched.select(*keys))
    return [df.join(mismatched_keys, keys, "left_semi") for df in (fact, other)]


def _diff_fact_rows(
    fact: DataFrame,
    other: DataFrame,
    label_column: str,
    *,
    absent: str,
    values: str,
    keys: str,
) -> DataFrame:
    """Return the rows that differ in `other`, with its values as a struct and the change type in `label_column`."""
    compare_columns = [
        column
        for column in FACT_COLUMNS
        if column not in ("sk_fact_placement", *OFFERS.keys)
    ]
    joined = with_previous(fact, other, OFFERS.keys, compare_columns).withColumnRenamed(
        "previous", "other"
    )
    differs = {
        column: F.expr(f"NOT {column} <=> other.{column}") for column in compare_columns
    }
    change_type = (
        when(isnull("other"), absent)
        .when(
            any_of(
                differs[column]
                for column in compare_columns
                if column not in VERSION_KEYS
            ),
            values,
        )
        .when(any_of(differs[column] for column in VERSION_KEYS), keys)
    )
    return joined.withColumn(label_column, change_type).filter(isnotnull(label_column))
