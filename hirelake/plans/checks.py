"""Fourteen data quality checks on the raw tables and the star schema, with violations reported as reject rows.

Raw values are checked as stored: untrimmed, case-sensitive and including duplicates. Checks on the same rows
share a single scan, where each check adds a boolean column named after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, expr, isnull, lit

from hirelake.entities import (
    COLLEGES,
    COMPANIES,
    ENTITIES,
    OFFER_STATUSES,
    OFFERS,
    PARENT_ENTITIES,
    STUDENTS,
    Entity,
)
from hirelake.functions.columns import any_of, stack
from hirelake.functions.keys import key_bytes
from hirelake.operators.combine import create_local_dataframe, union_all
from hirelake.operators.history import OPEN_END_TS
from hirelake.operators.joins import flag_orphans_wide
from hirelake.plans.cleaning import CGPA_RANGE
from hirelake.plans.dimensions import SCD2_DIMENSIONS
from hirelake.plans.layers import Layers
from hirelake.plans.staging import staged_value
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import COMPRESSION


class QualityCheck(NamedTuple):
    number: int
    entity: str
    flag: str
    reason: str


# Check definitions, including the entity and reason written to their reject rows.
QUALITY_CHECKS = (
    QualityCheck(1, STUDENTS.label, "repeated_student", "Duplicate STUDENT_ID"),
    QualityCheck(2, COLLEGES.label, "repeated_college", "Duplicate COLLEGE_ID"),
    QualityCheck(3, COMPANIES.label, "repeated_company", "Duplicate COMPANY_ID"),
    QualityCheck(4, OFFERS.label, "repeated_offer", "Duplicate offer"),
    QualityCheck(5, STUDENTS.label, "lacks_critical_field", "Null critical fields"),
    QualityCheck(6, STUDENTS.label, "cgpa_out_of_range", "Invalid CGPA"),
    QualityCheck(7, OFFERS.label, "invalid_ctc", "Invalid CTC"),
    QualityCheck(8, OFFERS.label, "invalid_status", "Invalid offer status"),
    QualityCheck(9, OFFERS.label, "orphan_student", "Orphan student"),
    QualityCheck(10, OFFERS.label, "orphan_college", "Orphan college"),
    QualityCheck(11, OFFERS.label, "orphan_company", "Orphan company"),
    QualityCheck(12, OFFERS.label, "invalid_date_order", "Join date before offer date"),
    QualityCheck(13, "FACT_PLACEMENT", "broken_key", "Broken foreign key"),
    QualityCheck(
        14,
        "DIM_STUDENT_AND_COMPANY",
        "closed_but_current",
        "Invalid SCD2 active record",
    ),
)
OFFER_FLAGS = tuple(check.flag for check in QUALITY_CHECKS if 7 <= check.number <= 12)
CRITICAL_STUDENT_FIELDS = ("student_id", "college_id", "grad_year", "cgpa")

# Fact table foreign keys, as (flag, fact column, dimension table, dimension column).
FACT_FOREIGN_KEYS = (
    ("missing_student", "sk_student", "dim_student", "sk_student"),
    ("missing_company", "sk_company", "dim_company", "sk_company"),
    ("missing_college", "sk_college", "dim_college", "sk_college"),
    ("missing_date", "sk_offer_date", "dim_date", "sk_date"),
)


def _null_as_false(condition: Column) -> Column:
    """Treat null as false, so a violation condition that evaluates to null passes the check."""
    return condition.eqNullSafe(True)


def flag_duplicate_keys(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return one row per business key, flagged if it is duplicated. Nulls are grouped like any other value."""
    return raw_df.groupBy(*entity.keys).agg(
        (count("*") > 1).alias(f"repeated_{entity.name}")
    )


def flag_students(raw_df: DataFrame) -> DataFrame:
    """Add a flag column per check to the raw students. A NaN CGPA counts as out of range."""
    return raw_df.withColumns(
        {
            "lacks_critical_field": any_of(map(isnull, CRITICAL_STUDENT_FIELDS)),
            "cgpa_out_of_range": _null_as_false(~col("cgpa").between(*CGPA_RANGE)),
        }
    )


def days_joined_early() -> Column:
    """Return how many days a raw offer's join date precedes its offer date, or null unless both dates parse."""
    return datediff(staged_value("offer_date"), staged_value("expected_join_date"))


def flag_offer_values(raw_df: DataFrame) -> DataFrame:
    """Add flag columns to the raw offers for the checks that need no other table."""
    return raw_df.withColumns(
        {
            "invalid_ctc": ~_null_as_false(col("ctc_lpa") > 0),
            "invalid_status": _null_as_false(
                ~staged_value("offer_status").isin(*OFFER_STATUSES)
            ),
            "invalid_date_order": _null_as_false(days_joined_early() > 0),
        }
    )


def raw_parent_ids(layers: Layers) -> dict[Entity, DataFrame]:
    """Return the distinct IDs of each raw parent table, without normalizing them."""
    return {
        parent: layers[parent.raw_table].select(parent.id).distinct()
        for parent in PARENT_ENTITIES
    }


def flag_offers(
    raw_df: DataFrame, parent_ids: dict[Entity, DataFrame], scratch: ScratchFolder
) -> DataFrame:
    """Add all OFFER_FLAGS columns to the raw offers."""
    ids_by_flag = {
        f"orphan_{parent.name}": ids_df for parent, ids_df in parent_ids.items()
    }
    return flag_orphans_wide(flag_offer_values(raw_df), ids_by_flag, scratch)


def find_orphan_fact_rows(layers: Layers) -> DataFrame:
    """Return fact rows with a null or unmatched foreign key, with one flag column per key."""
    fact_df = layers["fact_placement"]
    scratch = layers.scratch()
    fact_df = (
        fact_df
        if layers.holds("fact_placement")
        else scratch.keep(fact_df, compression=COMPRESSION)
    )
    keyed_df = fact_df.withColumns(
        {f"_{fk}": key_bytes(fk) for _, fk, _, _ in FACT_FOREIGN_KEYS}
    )
    keys_by_flag = {
        flag: layers[table].select(key_bytes(pk).alias(f"_{fk}"))
        for flag, fk, table, pk in FACT_FOREIGN_KEYS
    }
    return (
        flag_orphans_wide(keyed_df, keys_by_flag, scratch)
        .filter(any_of(keys_by_flag))
        .select(*fact_df.columns, *keys_by_flag)
    )


def is_open_ended() -> Column:
    """Return whether an SCD2 version's end date is the open-ended sentinel."""
    return expr(f"date(eff_end_ts) = DATE '{OPEN_END_TS.date()}'")


def build_reject_rows(
    flagged_df: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    """Build one reject row per input row and failed check, with `source_columns` as a JSON array of strings."""
    checks = [check for check in QUALITY_CHECKS if check.flag in flagged_df.columns]
    string_exprs = [f"string(`{column}`)" for column in source_columns]
    has_lineage = "file_name" in source_columns
    failed_df = flagged_df.filter(any_of(check.flag for check in checks)).selectExpr(
        *(check.flag for check in checks),
        f"{string_exprs[0]} AS first_value",
        "file_name" if has_lineage else "CAST(NULL AS string) AS file_name",
        "row_number" if has_lineage else "CAST(NULL AS bigint) AS row_number",
        f"to_json(array({', '.join(string_exprs)})) AS source_row",
    )
    check_rows = (
        (lit(number), lit(entity), lit(reason), flag)
        for number, entity, flag, reason in checks
    )
    unpivoted_df = failed_df.select(
        stack(check_rows, "check_no", "entity", "reject_reason", "failed"),
        "first_value",
        "file_name",
        "row_number",
        "source_row",
    )
    return unpivoted_df.filter("failed").drop("failed")


def find_record_violations(layers: Layers) -> DataFrame:
    """Return violations of the eight row-level checks on raw data, each traceable to a file and row number."""
    student_rejects_df = build_reject_rows(
        flag_students(layers["raw_students"]), STUDENTS.raw_schema.names
    )
    flagged_offers_df = flag_offers(
        layers["raw_offers"], raw_parent_ids(layers), layers.scratch()
    )
    return student_rejects_df.unionByName(
        build_reject_rows(flagged_offers_df, OFFERS.raw_schema.names)
    )


def find_all_violations(layers: Layers) -> DataFrame:
    """Return violations of all fourteen checks."""
    scd2_flag_dfs = (
        layers[dimension.table].select(
            col(dimension.surrogate).alias("key"),
            (col("is_current") & ~is_open_ended()).alias("closed_but_current"),
        )
        for dimension in SCD2_DIMENSIONS
    )
    orphans_df = find_orphan_fact_rows(layers).withColumn("broken_key", lit(True))
    return union_all(
        [
            *(
                build_reject_rows(
                    flag_duplicate_keys(entity, layers[entity.raw_table]), entity.keys
                )
                for entity in ENTITIES
            ),
            find_record_violations(layers),
            build_reject_rows(orphans_df, layers["fact_placement"].columns),
            build_reject_rows(union_all(scd2_flag_dfs), ["key"]),
        ]
    )


def summarize_check_results(rejects_df: DataFrame) -> DataFrame:
    """Return one row per check with its violation count in `rejects_df` and a PASSED or FAILED status."""
    checks_df = create_local_dataframe(
        rejects_df.sparkSession,
        [check[:2] for check in QUALITY_CHECKS],
        "check_no int, entity string",
    )
    return checks_df.join(
        rejects_df.groupBy("check_no").count(), "check_no", "left"
    ).selectExpr(
        "check_no",
        "entity",
        "coalesce(count, 0) AS violations",
        "if(count > 0, 'FAILED', 'PASSED') AS status",
    )
