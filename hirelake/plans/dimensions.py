"""Dimension tables: student and company (SCD Type 2), college (SCD Type 1) and date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    dayname,
    expr,
    month,
    monthname,
    quarter,
    weekday,
    weekofyear,
    year,
)

from hirelake.entities import COLLEGES, COMPANIES, STUDENTS, Entity
from hirelake.functions.bundles import with_packed_strings
from hirelake.functions.columns import timestamp_ntz_literal
from hirelake.functions.keys import date_key, surrogate_key
from hirelake.operators.history import (
    build_history,
    build_scd2_dimension,
    drop_stale_states,
)
from hirelake.operators.ranking import newest_per_time

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2029, 12, 31)
CALENDAR_DAYS = (LAST_DAY - FIRST_DAY).days + 1


@dataclass(frozen=True)
class Scd2Dimension:
    """An SCD2 dimension. Each version stores all `attributes`; a change to a `tracked` one creates a new version."""

    entity: Entity
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def table(self) -> str:
        return self.entity.dimension_table

    @property
    def history_table(self) -> str:
        return f"{self.entity.name}_history"

    @property
    def key(self) -> str:
        return self.entity.id

    @property
    def surrogate(self) -> str:
        return f"sk_{self.entity.name}"

    @property
    def untracked(self) -> tuple[str, ...]:
        return tuple(
            attribute for attribute in self.attributes if attribute not in self.tracked
        )

    def snapshot(self, clean_df: DataFrame, at: datetime) -> DataFrame:
        """Return a snapshot of the cleaned table with `valid_from` set to `at`."""
        return clean_df.select(
            self.key,
            *self.attributes,
            "updated_at",
            timestamp_ntz_literal(at).alias("valid_from"),
        )

    def snapshots_per_load(self, valid_df: DataFrame) -> DataFrame:
        """Return the new or updated records that a snapshot after each load would capture."""
        deduplicate = partial(
            newest_per_time,
            keys=[self.key],
            recency=self.entity.recency,
            time="load_ts",
        )
        per_load_df = with_packed_strings(
            valid_df, set(valid_df.columns).difference(self.tracked), deduplicate
        )
        snapshots_df = per_load_df.selectExpr(
            self.key, *self.attributes, "updated_at", "load_ts AS valid_from"
        )
        return drop_stale_states(snapshots_df, self.key, "updated_at")

    def history(self, valid_df: DataFrame) -> DataFrame:
        """Build the version history from the valid records of all loads."""
        return build_history(self.snapshots_per_load(valid_df), self.key, self.tracked)

    def dimension(self, history_df: DataFrame) -> DataFrame:
        """Build the dimension table from its version history."""
        return build_scd2_dimension(
            history_df, self.key, self.surrogate, self.attributes, self.tracked
        )


STUDENT_DIMENSION = Scd2Dimension(
    STUDENTS,
    attributes=(
        "first_name",
        "last_name",
        "gender",
        "college_id",
        "program",
        "branch",
        "grad_year",
        "cgpa",
        "cgpa_band",
        "segment",
        "city",
        "state",
        "country",
    ),
    tracked=("program", "branch", "grad_year", "cgpa_band", "segment", "city", "state"),
)
COMPANY_DIMENSION = Scd2Dimension(
    COMPANIES,
    attributes=(
        "company_name",
        "industry",
        "hq_country",
        "size_band",
        "hiring_city",
        "hiring_state",
        "status",
        "partner_since",
    ),
    tracked=("industry", "size_band", "hiring_city", "hiring_state", "status"),
)
SCD2_DIMENSIONS = (STUDENT_DIMENSION, COMPANY_DIMENSION)
HISTORIES = tuple(dimension.history_table for dimension in SCD2_DIMENSIONS)


def dim_college(clean_colleges_df: DataFrame) -> DataFrame:
    """Build the SCD1 college dimension. Later loads overwrite attributes but never change the surrogate key."""
    return clean_colleges_df.select(
        surrogate_key("college_id").alias("sk_college"), *COLLEGES.fields.names
    )


def is_in_calendar(date_column: str) -> Column:
    """Return whether the date exists in dim_date. The dimension has no gaps, so a range check avoids a join."""
    return expr(f"{date_column} BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'")


def dim_date(spark: SparkSession) -> DataFrame:
    """Build the date dimension: one row per day, with ISO week numbers and three-letter English month and day names."""
    dates_df = spark.range(CALENDAR_DAYS, numPartitions=1).selectExpr(
        f"DATE '{FIRST_DAY}' + int(id) AS date_value"
    )
    return dates_df.select(
        date_key("date_value").alias("sk_date"),
        "date_value",
        year("date_value").alias("year"),
        quarter("date_value").alias("quarter"),
        month("date_value").alias("month"),
        monthname("date_value").alias("month_name"),
        weekofyear("date_value").alias("week_of_year"),
        dayname("date_value").alias("day_of_week"),
        (weekday("date_value") >= 5).alias("is_weekend"),
    )
