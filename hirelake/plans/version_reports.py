"""Reports on student and company change history, and on how SCD2 versioning affects the metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from hirelake.entities import COMPANIES, LOAD_ORDER
from hirelake.functions.columns import timestamp_ntz_literal, stack
from hirelake.functions.measures import count_flagged, mean
from hirelake.operators.compare import diff_attributes
from hirelake.operators.history import OPEN_END_TS
from hirelake.operators.joins import lookup_join
from hirelake.operators.ranking import keep_newest
from hirelake.operators.spells import compute_state_intervals
from hirelake.plans.dimensions import (
    COMPANY_DIMENSION,
    STUDENT_DIMENSION,
    SCD2_DIMENSIONS,
    Scd2Dimension,
)
from hirelake.plans.layers import Layers


def company_versions_by_update_time(layers: Layers) -> DataFrame:
    """Build company versions by source update time, so that late-arriving rows are ordered correctly."""
    timestamped_df = layers.valid(COMPANIES).filter("updated_at IS NOT NULL")
    updates_df = keep_newest(timestamped_df, ["company_id", "updated_at"], LOAD_ORDER)
    return compute_state_intervals(
        updates_df, ["company_id"], COMPANY_DIMENSION.tracked, "updated_at"
    ).select(
        "company_id",
        *COMPANY_DIMENSION.tracked,
        col("started_at").alias("valid_from"),
        coalesce("ended_at", timestamp_ntz_literal(OPEN_END_TS)).alias("valid_to"),
        isnull("ended_at").alias("is_current"),
        col("row_count").alias("source_rows"),
    )


def change_log(layers: Layers, dimension: Scd2Dimension) -> DataFrame:
    """Return one row per tracked attribute that changed between consecutive versions of a dimension."""
    version_window = Window.partitionBy(dimension.key).orderBy("eff_start_ts")
    versions_df = layers[dimension.table].withColumn(
        "before", lag(struct(*dimension.tracked)).over(version_window)
    )
    changes_df = diff_attributes(
        versions_df.filter("before IS NOT NULL"), "before", dimension.tracked
    )
    return changes_df.selectExpr(
        dimension.key,
        "eff_start_ts AS changed_at",
        "attribute",
        "old_value",
        "new_value",
    )


def students_as_of(layers: Layers, days: Sequence[date]) -> DataFrame:
    """Count students by program and CGPA band as of the start of each day in a short list of report dates."""
    as_of_date = explode(array(*(expr(f"DATE '{day}'") for day in days)))
    as_of_ts = col("as_of_date").cast("timestamp_ntz")
    effective_versions_df = (
        layers["dim_student"]
        .withColumn("as_of_date", as_of_date)
        .filter((col("eff_start_ts") <= as_of_ts) & (as_of_ts < col("eff_end_ts")))
    )
    return effective_versions_df.groupBy("as_of_date", "program", "cgpa_band").agg(
        count("*").alias("students"),
        count_if(~col("is_current")).alias("since_changed"),
    )


def untracked_drift(layers: Layers) -> DataFrame:
    """Find untracked attributes that are stale in current student versions, as changing them creates no version."""
    untracked_columns = STUDENT_DIMENSION.untracked
    current_df = layers["dim_student"].filter("is_current")
    recorded_df = current_df.select(
        "student_id", "eff_start_ts", struct(*untracked_columns).alias("recorded")
    )
    return diff_attributes(
        layers["clean_students"].join(recorded_df, "student_id"),
        "recorded",
        untracked_columns,
    ).selectExpr(
        "student_id",
        "attribute",
        "old_value AS dimension_value",
        "new_value AS latest_value",
        "eff_start_ts AS version_start",
    )


def band_attribution_shift(layers: Layers) -> DataFrame:
    """Aggregate offer outcomes by the CGPA band recorded for the offer and the student's current band."""
    offers_df = layers.offers("student_id", "cgpa_band", "is_joined", "ctc_lpa")
    current_bands_df = (
        layers["dim_student"]
        .filter("is_current")
        .selectExpr("student_id", "cgpa_band AS band_now")
    )
    by_bands = lookup_join(offers_df, current_bands_df, ["student_id"]).groupBy(
        col("cgpa_band").alias("band_at_offer"), "band_now"
    )
    return by_bands.agg(
        count("*").alias("offers"),
        count_distinct("student_id").alias("students"),
        count_flagged("is_joined").alias("joined_offers"),
        mean("ctc_lpa").alias("avg_ctc"),
    )


def key_resolution(layers: Layers) -> DataFrame:
    """Count, per month, the fact table's key lookups that match a point-in-time version and those that fall back."""
    entity_names = [dimension.entity.name for dimension in SCD2_DIMENSIONS]
    columns = (
        f"{name}_{column}"
        for name in entity_names
        for column in ("id", "eff_start_ts", "eff_end_ts", "is_current")
    )

    def build_resolution_columns(name: str) -> tuple:
        in_effective_range = expr(
            f"offer_date >= date({name}_eff_start_ts) AND offer_date < date({name}_eff_end_ts)"
        )
        resolution = (
            when(isnull("offer_date"), "undated")
            .when(~in_effective_range, "fallback")
            .when(col(f"{name}_is_current"), "as_of_current")
            .otherwise("as_of_past")
        )
        return lit(name), resolution, f"{name}_id", f"{name}_eff_start_ts"

    lookups_df = layers.offers("offer_date", *columns).select(
        trunc("offer_date", "month").alias("offer_month"),
        stack(
            map(build_resolution_columns, entity_names),
            "dimension",
            "resolution",
            "natural_key",
            "version_start",
        ),
    )
    return lookups_df.groupBy("dimension", "offer_month", "resolution").agg(
        count("*").alias("offer_lines"),
        count_distinct("natural_key", "version_start").alias("versions"),
    )
