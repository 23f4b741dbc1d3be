"""Resolve warehouse relations by name, reading them if stored and deriving them from their inputs otherwise.

Every report takes `Layers`, so the same code runs against a built warehouse or ad hoc against raw tables.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from hirelake.entities import (
    COLLEGES,
    COMPANIES,
    ENTITIES,
    OFFERS,
    PARENT_ENTITIES,
    STUDENTS,
    Entity,
)
from hirelake.functions.columns import any_of, timestamp_ntz_literal
from hirelake.functions.keys import key_bytes
from hirelake.operators.incremental import select_incremental_candidates
from hirelake.operators.joins import flag_orphans_wide, lookup_join
from hirelake.operators.point_in_time import join_as_of
from hirelake.plans.cleaning import (
    build_clean_table,
    filter_valid_colleges,
    filter_valid_companies,
    filter_valid_offers,
    filter_valid_students,
)
from hirelake.plans.dimensions import (
    COMPANY_DIMENSION,
    STUDENT_DIMENSION,
    dim_college,
    dim_date,
    is_in_calendar,
)
from hirelake.plans.fact import HIGH_WATER_MARK_COLUMNS, fact_rows
from hirelake.plans.staging import stage
from hirelake.sources.inputs import InputTables
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import COMPRESSION, Release

DERIVATIONS: dict[str, Callable[[Layers], DataFrame]] = {
    "stage_students": lambda layers: stage(STUDENTS, layers["raw_students"]),
    "stage_colleges": lambda layers: stage(COLLEGES, layers["raw_colleges"]),
    "stage_companies": lambda layers: stage(COMPANIES, layers["raw_companies"]),
    "stage_offers": lambda layers: stage(OFFERS, layers["raw_offers"]),
    "valid_students": lambda layers: filter_valid_students(layers["stage_students"]),
    "valid_colleges": lambda layers: filter_valid_colleges(layers["stage_colleges"]),
    "valid_companies": lambda layers: filter_valid_companies(layers["stage_companies"]),
    "valid_offers": lambda layers: filter_valid_offers(
        layers.with_known_parents(layers["stage_offers"])
    ),
    "clean_students": lambda layers: build_clean_table(
        STUDENTS, layers["valid_students"]
    ),
    "clean_colleges": lambda layers: build_clean_table(
        COLLEGES, layers["valid_colleges"]
    ),
    "clean_companies": lambda layers: build_clean_table(
        COMPANIES, layers["valid_companies"]
    ),
    "clean_offers": lambda layers: build_clean_table(OFFERS, layers["valid_offers"]),
    "student_history": lambda layers: STUDENT_DIMENSION.history(
        layers["valid_students"]
    ),
    "company_history": lambda layers: COMPANY_DIMENSION.history(
        layers["valid_companies"]
    ),
    "dim_student": lambda layers: STUDENT_DIMENSION.dimension(
        layers["student_history"]
    ),
    "dim_company": lambda layers: COMPANY_DIMENSION.dimension(
        layers["company_history"]
    ),
    "dim_college": lambda layers: dim_college(layers["clean_colleges"]),
    "dim_date": lambda layers: dim_date(layers.spark),
    "fact_placement": lambda layers: layers.keyed(layers.whole("clean_offers")),
}

# Attributes that each dimension can add to an offer, as {output alias: dimension column}.
DIMENSION_ATTRIBUTES = {
    STUDENTS: {
        **{
            column: column
            for column in ("program", "branch", "grad_year", "cgpa", "cgpa_band")
        },
        **{
            f"student_{column}": column
            for column in ("gender", "city", "state", "segment")
        },
        **{
            f"student_{column}": column
            for column in ("eff_start_ts", "eff_end_ts", "is_current")
        },
    },
    COMPANIES: {
        **{column: column for column in ("company_name", "industry", "size_band")},
        **{f"company_{column}": column for column in ("hiring_city", "hiring_state")},
        **{
            f"company_{column}": column
            for column in ("eff_start_ts", "eff_end_ts", "is_current")
        },
    },
    COLLEGES: {
        **{column: column for column in ("sk_college", "college_name")},
        **{
            f"college_{column}": column
            for column in ("tier", "category", "ownership", "city", "state")
        },
    },
}
CALENDAR_ATTRIBUTES = {
    f"offer_{column}": column for column in ("year", "quarter", "month", "month_name")
}
ARRIVAL_COLUMNS = {parent: f"{parent.name}_arrival" for parent in PARENT_ENTITIES}
UNKNOWN_PARENT_FLAGS = {parent: f"unknown_{parent.name}" for parent in PARENT_ENTITIES}


class Layers:
    """Access by name to the relations in `tables` and to those that can be derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        outdated: Collection[str] = (),
        scratch: ScratchFolder | None = None,
    ):
        self.spark = spark
        self._tables = tables
        self._outdated = frozenset(outdated)
        self._scratch = scratch
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_inputs(cls, spark: SparkSession, folder: str) -> Layers:
        """Create layers derived from a folder of input tables."""
        return cls(spark, InputTables(spark, folder))

    @classmethod
    def of(cls, release: Release, outdated: Collection[str] = ()) -> Layers:
        """Create layers over a warehouse release. The `outdated` relations are recomputed even if stored."""
        return cls(release.spark, release, outdated, release.scratch)

    def scratch(self) -> ScratchFolder:
        """Return the scratch folder of the underlying update or, without one, a folder that is not cleaned up."""
        return self._scratch or ScratchFolder(self.spark)

    def holds(self, name: str) -> bool:
        """Return whether the relation is read from `tables` rather than derived."""
        return name in self._tables and name not in self._outdated

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if not self.holds(name) and name not in DERIVATIONS:
                raise KeyError(f"there is no table {name}")
            self._frames[name] = (
                self._tables[name] if self.holds(name) else DERIVATIONS[name](self)
            )
        return self._frames[name]

    def whole(self, name: str) -> DataFrame:
        """Return a relation for callers that read every column, which allows a cheaper plan for cleaned tables."""
        for entity in ENTITIES:
            if name == entity.clean_table and not self.holds(name):
                return build_clean_table(entity, self.valid(entity), whole=True)
        return self[name]

    def having(self, **overrides: DataFrame) -> Layers:
        """Return a copy of these layers with the named relations overridden by the given DataFrames."""
        return Layers(
            self.spark,
            ChainMap(overrides, self._tables),
            self._outdated - overrides.keys(),
            self._scratch,
        )

    def loaded(
        self, *, since: datetime = datetime.min, before: datetime = datetime.max
    ) -> Layers:
        """Return layers derived only from the raw rows with `load_ts` in [`since`, `before`)."""
        in_period = (col("load_ts") >= timestamp_ntz_literal(since)) & (
            col("load_ts") < timestamp_ntz_literal(before)
        )
        raw_tables = {
            entity.raw_table: self[entity.raw_table].filter(in_period)
            for entity in ENTITIES
        }
        return Layers(self.spark, raw_tables, scratch=self._scratch)

    def since_run(self, stored_fact: DataFrame | None) -> Layers:
        """Return layers that skip ranking unchanged offer lines but give the same `select_changed_offers` result."""
        if self.holds("clean_offers"):
            return self
        candidates = select_incremental_candidates(
            self.valid(OFFERS),
            stored_fact,
            OFFERS.keys,
            HIGH_WATER_MARK_COLUMNS,
            self.scratch(),
        )
        return self.having(valid_offers=candidates)

    def valid(self, entity: Entity) -> DataFrame:
        """Return all of the entity's valid rows, before deduplication to the latest row per key."""
        return self[f"valid_{entity.folder}"]

    def known_ids(self, parent: Entity) -> DataFrame:
        """Return the IDs in the parent's cleaned table, without ranking rows to find the latest per key."""
        for table in (parent.clean_table, parent.dimension_table):
            if self.holds(table):
                df = self[table]
                return (
                    df.filter("is_current") if "is_current" in df.columns else df
                ).select(parent.id)
        return self.valid(parent).select(parent.id).distinct()

    def flag_unknown_parents(self, offers: DataFrame) -> DataFrame:
        """Add UNKNOWN_PARENT_FLAGS, each true when the parent's ID is null or missing from its cleaned table."""
        return flag_orphans_wide(
            offers,
            {
                flag: self.known_ids(parent)
                for parent, flag in UNKNOWN_PARENT_FLAGS.items()
            },
            self.scratch(),
        )

    def with_known_parents(self, offers: DataFrame) -> DataFrame:
        """Filter to offers whose student, college and company all exist in the cleaned tables."""
        return (
            self.flag_unknown_parents(offers)
            .filter(~any_of(UNKNOWN_PARENT_FLAGS.values()))
            .drop(*UNKNOWN_PARENT_FLAGS.values())
        )

    def with_arrivals(self, offers: DataFrame) -> DataFrame:
        """Drop orphan offers and add ARRIVAL_COLUMNS, the load time of each parent's first valid row."""
        for parent, arrival_column in ARRIVAL_COLUMNS.items():
            first_loads = (
                self.valid(parent)
                .groupBy(parent.id)
                .agg(F.min("load_ts").alias(arrival_column))
            )
            offers = lookup_join(offers, first_loads, [parent.id], "inner")
        return offers

    def keyed(self, offers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Build fact rows from cleaned offers using these layers' dimensions, with the `keep` columns appended.

        The offers are scanned more than once, so they are materialized first unless they are the stored cleaned table.
        """
        is_stored = self.holds("clean_offers") and offers is self["clean_offers"]
        dimensions = self._versions({STUDENTS: [], COMPANIES: []})
        scratch = self.scratch()
        offers = offers if is_stored else scratch.keep(offers, compression=COMPRESSION)
        return fact_rows(
            offers,
            dimensions[STUDENTS],
            dimensions[COMPANIES],
            self["dim_college"],
            keep,
            scratch,
        )

    def _versions(
        self, columns_by_entity: Mapping[Entity, Collection[str]]
    ) -> dict[Entity, DataFrame]:
        """Return SCD Type 2 dimensions pruned to the requested columns plus those an as-of join needs.

        The join scans each dimension twice, so any that must be derived from raw rows are materialized first.
        """
        stored, derived = {}, {}
        for parent, requested_columns in columns_by_entity.items():
            selected_columns = dict.fromkeys(
                [
                    parent.id,
                    "eff_start_ts",
                    "eff_end_ts",
                    "is_current",
                    *requested_columns,
                ]
            )
            is_stored = self.holds(parent.dimension_table) or self.holds(
                f"{parent.name}_history"
            )
            (stored if is_stored else derived)[parent] = self[
                parent.dimension_table
            ].selectExpr(*selected_columns)
        return stored | self.scratch().keep_all(derived) if derived else stored

    def offers(self, *columns: str) -> DataFrame:
        """Return every offer line with the given columns, which may be offer columns or DIMENSION_ATTRIBUTES.

        Only the required dimensions are joined. A stored fact table is joined on its surrogate keys. Without one,
        attributes are looked up as of the offer date, which avoids generating surrogate keys just to join on them.
        """
        has_fact = self.holds("fact_placement")
        offer_lines = self["fact_placement" if has_fact else "clean_offers"]
        missing_columns = set(columns) - set(offer_lines.columns)
        requested_by_parent = {
            parent: requested
            for parent, attributes in DIMENSION_ATTRIBUTES.items()
            if (
                requested := {
                    alias: column
                    for alias, column in attributes.items()
                    if alias in missing_columns
                }
            )
        }
        as_of_parents = () if has_fact else requested_by_parent.keys() - {COLLEGES}
        scd2_dimensions = self._versions(
            {parent: requested_by_parent[parent].values() for parent in as_of_parents}
        )
        key_exprs = {
            parent: key_bytes(f"sk_{parent.name}") if has_fact else col(parent.id)
            for parent in requested_by_parent
        }
        offer_lines = offer_lines.withColumns(
            {f"_{parent.name}": expr for parent, expr in key_exprs.items()}
        )
        for parent, requested in requested_by_parent.items():
            if parent in as_of_parents:
                offer_lines = join_as_of(
                    offer_lines,
                    scd2_dimensions[parent],
                    parent.id,
                    "offer_date",
                    requested,
                    self.scratch(),
                )
            else:
                join_key = f"_{parent.name}"
                dimension = self[parent.dimension_table].withColumn(
                    join_key, key_exprs[parent]
                )
                offer_lines = lookup_join(
                    offer_lines,
                    dimension.selectExpr(join_key, *_alias_expressions(requested)),
                    [join_key],
                    "inner",
                )
        return offer_lines.selectExpr(*columns)

    def dated_offers(self, *columns: str) -> DataFrame:
        """Like `offers`, but only the explorer's lines (offer date in dim_date). Also supports CALENDAR_ATTRIBUTES."""
        if self.holds("offer_explorer"):
            return self["offer_explorer"].selectExpr(*columns)
        # A stored fact table can still reference a college that a reload dropped; the explorer excludes those offers.
        required_columns = (
            ["offer_date", "college_name"]
            if self.holds("fact_placement")
            else ["offer_date"]
        )
        non_calendar_columns = dict.fromkeys(
            [
                *required_columns,
                *(name for name in columns if name not in CALENDAR_ATTRIBUTES),
            ]
        )
        offer_lines = self.offers(*non_calendar_columns).filter(
            is_in_calendar("offer_date")
        )
        if CALENDAR_ATTRIBUTES.keys() & columns:
            # Safe to broadcast: dim_date has a fixed row count regardless of data volume.
            dim_date = self["dim_date"].selectExpr(
                "date_value AS offer_date", *_alias_expressions(CALENDAR_ATTRIBUTES)
            )
            offer_lines = offer_lines.join(broadcast(dim_date), "offer_date")
        return offer_lines.selectExpr(*columns)


def _alias_expressions(attributes: Mapping[str, str]) -> list[str]:
    return [f"{column} AS {alias}" for alias, column in attributes.items()]
