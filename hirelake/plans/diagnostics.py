"""Diagnostic reports on failed checks and dropped rows, detailed enough to raise with the data provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    shiftright,
    trim,
    when,
)

from hirelake.entities import (
    ENTITIES,
    FLAG_VALUES,
    HIRING_MODES,
    OFFER_LEVELS,
    OFFER_STATUSES,
    OFFERS,
    Entity,
)
from hirelake.functions.columns import as_text, first_match, stack
from hirelake.operators.combine import create_local_dataframe, union_all
from hirelake.operators.joins import flag_orphans
from hirelake.plans import checks
from hirelake.plans.cleaning import offer_validation_rules
from hirelake.plans.dimensions import SCD2_DIMENSIONS, Scd2Dimension
from hirelake.plans.fact import detect_drift
from hirelake.plans.layers import UNKNOWN_PARENT_FLAGS, Layers
from hirelake.plans.staging import staged_value

ACCEPTED_CODES = {
    "offer_status": OFFER_STATUSES,
    "offer_level": OFFER_LEVELS,
    "hiring_mode": HIRING_MODES,
    "is_joined": FLAG_VALUES,
}


def summarize_loaded_files(layers: Layers) -> DataFrame:
    """Return the row count, null ID count and last row number of each file loaded into the raw tables."""
    raw_df = union_all(
        layers[entity.raw_table].selectExpr(
            "file_name",
            "batch_id",
            f"'{entity.label}' AS entity",
            f"{entity.id} IS NULL AS keyless",
            "row_number",
        )
        for entity in ENTITIES
    )
    return raw_df.groupBy("file_name", "batch_id", "entity").agg(
        count("*").alias("row_count"),
        count_if("keyless").alias("keyless_rows"),
        F.max("row_number").alias("last_row_number"),
    )


def summarize_deliveries(audit_df: DataFrame) -> DataFrame:
    """Aggregate a load's audit entries by batch and entity. Extra rows in one file don't offset another's shortfall."""
    partial_files = count_if(col("status") != "SUCCESS")
    return audit_df.groupBy("batch_id", "entity").agg(
        count("*").alias("files"),
        partial_files.alias("partial_files"),
        *(
            F.sum(column).alias(column)
            for column in ("row_count", "malformed_rows", "expected_rows")
        ),
        when(partial_files == 0, "SUCCESS").otherwise("PARTIAL").alias("status"),
    )


def file_completeness(layers: Layers) -> DataFrame:
    """Count the missing and duplicate row numbers in each loaded file.

    Row numbers are dense, so they are counted with 64-bit bitmaps, which shuffles one row per 64 input rows.
    """
    raw_df = union_all(
        layers[entity.raw_table].selectExpr(
            f"'{entity.label}' AS entity", "file_name", "row_number", "load_ts"
        )
        for entity in ENTITIES
    )
    per_bucket_df = raw_df.groupBy(
        "entity", "file_name", shiftright("row_number", 6)
    ).agg(
        count("*").alias("stored"),
        expr("bit_count(bit_or(shiftleft(1L, int(row_number & 63)))) AS present"),
        F.min("row_number").alias("first"),
        F.max("row_number").alias("last"),
        F.min("load_ts").alias("load_ts"),
    )
    per_file_df = per_bucket_df.groupBy("entity", "file_name").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("present").alias("distinct_rows"),
        (F.sum("stored") - F.sum("present")).alias("repeated_rows"),
        F.min("first").alias("first_row_number"),
        F.max("last").alias("last_row_number"),
        (F.max("last") - F.min("first") - F.sum("present") + 1).alias("missing_rows"),
        F.min("load_ts").alias("first_load_ts"),
    )
    return per_file_df.withColumn(
        "is_complete",
        expr("first_row_number = 1 AND missing_rows = 0 AND repeated_rows = 0"),
    )


def duplicate_keys(layers: Layers) -> DataFrame:
    """Return raw keys with multiple rows. Updates span batches; max_rows_in_batch > 1 indicates a true duplicate."""

    def find_duplicates(entity: Entity) -> DataFrame:
        per_batch_df = (
            layers[entity.raw_table].groupBy(*entity.keys, "batch_id").count()
        )
        per_key_df = per_batch_df.groupBy(*entity.keys).agg(
            F.sum("count").alias("row_count"),
            count("*").alias("batch_count"),
            F.max("count").alias("max_rows_in_batch"),
        )
        return per_key_df.filter("row_count > 1").selectExpr(
            f"'{entity.label}' AS entity",
            f"{entity.id} AS key_value",
            (
                "offer_line_id"
                if entity is OFFERS
                else "CAST(NULL AS bigint) AS offer_line_id"
            ),
            f"* EXCEPT ({', '.join(entity.keys)})",
        )

    return union_all(map(find_duplicates, ENTITIES))


def student_faults(layers: Layers) -> DataFrame:
    """Return raw student rows with a null critical field or an out-of-range CGPA."""
    null_fields = concat_ws(
        ",", *(when(isnull(field), field) for field in checks.CRITICAL_STUDENT_FIELDS)
    )
    invalid_df = checks.flag_students(layers["raw_students"]).filter(
        "lacks_critical_field OR cgpa_out_of_range"
    )
    return invalid_df.select(
        "file_name",
        "row_number",
        "student_id",
        null_fields.alias("null_fields"),
        "cgpa_out_of_range",
    )


def offer_faults(layers: Layers) -> DataFrame:
    """Return raw offers with a null or non-positive CTC, an unknown status or a join date before the offer date."""
    flags = ("invalid_ctc", "invalid_status", "invalid_date_order")
    days_early = when(col("invalid_date_order"), checks.days_joined_early())
    invalid_df = checks.flag_offer_values(layers["raw_offers"]).filter(
        " OR ".join(flags)
    )
    return invalid_df.select(
        "file_name", "row_number", *OFFERS.keys, *flags, days_early.alias("days_early")
    )


def orphan_keys(layers: Layers) -> DataFrame:
    """Return raw offer foreign keys missing from their raw parent table, and whether they match after trimming."""
    offers_df = layers["raw_offers"]

    def find_orphans(parent: Entity, ids_df: DataFrame) -> DataFrame:
        referenced_df = offers_df.groupBy(parent.id).agg(
            count("*").alias("orphan_rows"), F.min("load_ts").alias("first_load_ts")
        )
        # Both sides already have one row per ID, so the join has no skew and can reuse their partitioning.
        unmatched_df = referenced_df.join(ids_df, parent.id, "left_anti").withColumn(
            "trimmed", trim(parent.id)
        )
        trimmed_ids_df = ids_df.select(trim(parent.id).alias("trimmed")).distinct()
        return flag_orphans(unmatched_df, trimmed_ids_df, "still_orphan").selectExpr(
            f"'{parent.name}' AS parent",
            f"{parent.id} AS key_value",
            "orphan_rows",
            "first_load_ts",
            "NOT still_orphan AS found_when_trimmed",
        )

    return union_all(
        find_orphans(parent, ids_df)
        for parent, ids_df in checks.raw_parent_ids(layers).items()
    )


def star_integrity(layers: Layers) -> DataFrame:
    """Return fact rows with unmatched foreign keys. In a correct build, only dates outside dim_date are unmatched."""
    flags = (flag for flag, *_ in checks.FACT_FOREIGN_KEYS)
    return checks.find_orphan_fact_rows(layers).selectExpr(
        "sk_fact_placement", *OFFERS.keys, "sk_offer_date", *flags
    )


def rebuild_drift(layers: Layers) -> DataFrame:
    """Return offer lines that differ between the stored fact table and a full rebuild from the cleaned offers."""
    return detect_drift(
        layers["fact_placement"],
        layers.scratch().keep(layers.keyed(layers["clean_offers"])),
    )


def miscurrent_versions(layers: Layers) -> DataFrame:
    """Return expired SCD2 versions that are still flagged as current, as happens after an interrupted run."""
    current_df = union_all(
        layers[dimension.table]
        .filter("is_current")
        .select(
            lit(dimension.entity.name).alias("dimension"),
            col(dimension.surrogate).alias("surrogate_key"),
            col(dimension.key).alias("natural_key"),
            "eff_start_ts",
            "eff_end_ts",
            count("*")
            .over(Window.partitionBy(dimension.key))
            .alias("current_versions"),
        )
        for dimension in SCD2_DIMENSIONS
    )
    return current_df.filter(~checks.is_open_ended())


def version_timelines(layers: Layers) -> DataFrame:
    """Count each SCD2 dimension's timeline errors that would make a point-in-time lookup miss or duplicate rows."""

    def summarize_timelines(dimension: Scd2Dimension) -> DataFrame:
        window = Window.partitionBy(dimension.key).orderBy("eff_start_ts", "eff_end_ts")
        versions_df = layers[dimension.table].withColumn(
            "next_start", lead("eff_start_ts").over(window)
        )
        per_key_df = versions_df.groupBy(dimension.key).agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current"),
            count_if(col("eff_end_ts") < col("next_start")).alias("gaps"),
            count_if(col("eff_end_ts") > col("next_start")).alias("overlaps"),
        )
        return per_key_df.agg(
            lit(dimension.entity.name).alias("dimension"),
            count("*").alias("natural_keys"),
            F.sum("versions").alias("versions"),
            F.max("versions").alias("most_versions"),
            count_if(col("current") == 0).alias("keys_without_current"),
            count_if(col("current") > 1).alias("keys_with_several_current"),
            F.sum("gaps").alias("gap_count"),
            F.sum("overlaps").alias("overlap_count"),
        )

    return union_all(map(summarize_timelines, SCD2_DIMENSIONS)).fillna(0)


def unexpected_codes(layers: Layers) -> DataFrame:
    """Return staged offer codes outside their accepted values, with row counts and first and last load times."""
    invalid_code_exprs = (
        (lit(column), when(~col(column).isin(*accepted_values), as_text(column)))
        for column, accepted_values in ACCEPTED_CODES.items()
    )
    codes_df = (
        layers["stage_offers"]
        .select("load_ts", stack(invalid_code_exprs, "column_name", "value"))
        .filter("value IS NOT NULL")
    )
    return codes_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count"),
        F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("last_load_ts"),
    )


def column_profile(layers: Layers) -> DataFrame:
    """Profile each business column: null counts, distinct count and number of values that staging failed to parse."""
    columns = list(
        enumerate((entity, name) for entity in ENTITIES for name in entity.fields.names)
    )

    def unpivot_columns(entity: Entity) -> DataFrame:
        entity_columns = (
            (index, name)
            for index, (column_entity, name) in columns
            if column_entity is entity
        )
        stack_rows = (
            (lit(index), as_text(staged_value(name)), isnull(name))
            for index, name in entity_columns
        )
        return layers[entity.raw_table].select(
            stack(stack_rows, "number", "value", "raw_is_null")
        )

    value_counts_df = (
        union_all(map(unpivot_columns, ENTITIES))
        .groupBy("number", "value")
        .agg(
            count("*").alias("occurrences"), count_if("raw_is_null").alias("raw_nulls")
        )
    )
    stats_df = value_counts_df.groupBy("number").agg(
        F.sum("occurrences").alias("row_count"),
        F.sum("raw_nulls").alias("raw_nulls"),
        expr("sum(if(value IS NULL, occurrences, 0)) AS staged_nulls"),
        expr("sum(if(value IS NULL, occurrences - raw_nulls, 0)) AS lost_values"),
        count("value").alias("staged_distinct"),
    )
    column_rows = [(index, entity.label, name) for index, (entity, name) in columns]
    columns_df = create_local_dataframe(
        layers.spark, column_rows, "number int, entity string, column_name string"
    )
    return columns_df.join(stats_df, "number", "left").drop("number").fillna(0)


def find_invalid_offers(layers: Layers) -> DataFrame:
    """Return the staged offers rejected during cleaning, with the first matching reject reason as `outcome`."""
    offers_df = layers["stage_offers"]
    reasons = [
        (~rule.eqNullSafe(True), reason)
        for reason, rule in offer_validation_rules().items()
    ]
    reasons += [(col(reason), reason) for reason in UNKNOWN_PARENT_FLAGS.values()]
    flagged_df = layers.flag_unknown_parents(offers_df)
    return flagged_df.select(
        *offers_df.columns, first_match(reasons).alias("outcome")
    ).filter("outcome IS NOT NULL")


def summarize_offer_outcomes(layers: Layers, invalid_df: DataFrame) -> DataFrame:
    """Count offer rows by batch and outcome. Rows that are neither kept nor in `invalid_df` count as superseded."""
    clean_df = layers["clean_offers"].selectExpr("batch_id", "'kept' AS outcome")
    outcome_counts_df = (
        invalid_df.select("batch_id", "outcome")
        .unionByName(clean_df)
        .groupBy("batch_id", "outcome")
        .count()
    )
    count_dfs = [
        layers["raw_offers"].selectExpr(
            "batch_id", "'superseded' AS outcome", "1L AS count"
        ),
        outcome_counts_df.selectExpr(
            "batch_id",
            "stack(2, outcome, count, 'superseded', -count) AS (outcome, count)",
        ),
    ]
    totals_df = (
        union_all(count_dfs)
        .groupBy("batch_id", "outcome")
        .agg(F.sum("count").alias("row_count"))
    )
    return totals_df.filter("row_count > 0")
