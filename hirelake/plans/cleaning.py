"""Validate staged data and deduplicate it to the latest valid record per business key.

Validation runs before deduplication, so a newer invalid record never replaces an older valid one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from hirelake.entities import OFFER_STATUSES, Entity
from hirelake.functions.bundles import with_packed_strings
from hirelake.functions.columns import all_of
from hirelake.functions.measures import band
from hirelake.operators.ranking import keep_newest

# Valid CGPA range, bands by lower bound, and the fallback band for anything lower.
CGPA_RANGE = (0, 10)
CGPA_BANDS = ((9, "9+ Excellent"), (8, "8-9 Very Good"), (7, "7-8 Good"))
LOWEST_BAND = "6-7 Average"

# Default values for null attributes.
COLLEGE_DEFAULTS = {
    "ownership": "Unknown",
    "tier": "Tier-3",
    "category": "General",
    "status": "ACTIVE",
}
COMPANY_DEFAULTS = {
    "industry": "Other",
    "hq_country": "India",
    "size_band": "Medium",
    "status": "ACTIVE",
}

# Lineage columns used only to break ties during deduplication. They are not published.
TIEBREAK_COLUMNS = ("file_name", "row_number")


def _with_column_after(
    df: DataFrame, after_column: str, name: str, value: Column
) -> DataFrame:
    columns = df.columns
    position = columns.index(after_column) + 1
    return df.withColumn(name, value).selectExpr(
        *columns[:position], name, *columns[position:]
    )


def filter_valid_students(staged_df: DataFrame) -> DataFrame:
    """Keep students with a non-null ID and an in-range CGPA, and add the CGPA band."""
    valid_df = staged_df.filter(
        isnotnull("student_id") & col("cgpa").between(*CGPA_RANGE)
    )
    return _with_column_after(
        valid_df, "cgpa", "cgpa_band", band("cgpa", CGPA_BANDS, LOWEST_BAND)
    )


def filter_valid_colleges(staged_df: DataFrame) -> DataFrame:
    """Keep colleges with a non-null ID and fill null attributes with defaults."""
    return staged_df.filter("college_id IS NOT NULL").fillna(COLLEGE_DEFAULTS)


def filter_valid_companies(staged_df: DataFrame) -> DataFrame:
    """Keep companies with a non-null ID and fill null attributes with defaults."""
    return staged_df.filter("company_id IS NOT NULL").fillna(COMPANY_DEFAULTS)


def offer_validation_rules() -> dict[str, Column]:
    """Return the row-level conditions a staged offer must satisfy, keyed by reject reason."""
    return {
        "missing_key": expr("offer_id IS NOT NULL AND offer_line_id IS NOT NULL"),
        "invalid_ctc": expr("ctc_lpa > 0"),
        "invalid_status": col("offer_status").isin(*OFFER_STATUSES),
    }


def filter_valid_offers(staged_df: DataFrame) -> DataFrame:
    """Keep valid offers and derive `is_joined` and `is_accepted`. Foreign keys are not checked here."""
    offers_df = staged_df.filter(all_of(offer_validation_rules().values()))
    offers_df = offers_df.withColumn(
        "is_joined", expr("int(offer_status = 'JOINED' OR is_joined <=> 1)")
    )
    is_accepted = expr("int(offer_status IN ('ACCEPTED', 'JOINED'))")
    return _with_column_after(offers_df, "is_joined", "is_accepted", is_accepted)


def get_latest_records(
    entity: Entity, valid_df: DataFrame, whole: bool = False
) -> DataFrame:
    """Return the latest valid record per key, with all lineage. `whole` shrinks the shuffle if every column is used."""
    deduplicate = partial(keep_newest, keys=entity.keys, recency=entity.recency)
    return (
        with_packed_strings(valid_df, (*entity.keys, *entity.recency), deduplicate)
        if whole
        else deduplicate(valid_df)
    )


def build_clean_table(
    entity: Entity, valid_df: DataFrame, whole: bool = False
) -> DataFrame:
    """Deduplicate the entity's valid records and drop the tiebreak columns."""
    return get_latest_records(entity, valid_df, whole).drop(*TIEBREAK_COLUMNS)
