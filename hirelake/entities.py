"""Landing directories, business keys and raw schemas for the four source entities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(column_names: str, **column_types: DataType) -> StructType:
    """Build a schema from space-separated names, in order. Columns not in `column_types` default to string."""
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


LINEAGE_SCHEMA = _build_schema(
    "load_ts file_name row_number batch_id",
    load_ts=TimestampNTZType(),
    row_number=LongType(),
)

# Sort key for load order. Distinct rows never tie on all three columns.
LOAD_ORDER = ("load_ts", "file_name", "row_number")


@dataclass(frozen=True)
class Entity:
    """A record type that upstream sources deliver as CSV files."""

    name: str
    folder: str
    keys: tuple[str, ...]
    fields: StructType

    @property
    def id(self) -> str:
        return self.keys[0]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.folder}"

    @property
    def stage_table(self) -> str:
        return f"stage_{self.folder}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.folder}"

    @property
    def dimension_table(self) -> str:
        return f"dim_{self.name}"

    @property
    def label(self) -> str:
        """The entity name used in audit and reject records."""
        return self.raw_table.upper()

    @property
    def raw_schema(self) -> StructType:
        return StructType([*self.fields, *LINEAGE_SCHEMA])

    @property
    def recency(self) -> tuple[str, ...]:
        """Ordering columns for selecting the latest row per key: source update time, if present, then load order."""
        return (
            ("updated_at", *LOAD_ORDER)
            if "updated_at" in self.fields.names
            else LOAD_ORDER
        )


# Business columns in CSV field order.
STUDENTS = Entity(
    name="student",
    folder="students",
    keys=("student_id",),
    fields=_build_schema(
        "student_id first_name last_name gender dob college_id program branch grad_year cgpa "
        "city state country segment updated_at",
        grad_year=LongType(),
        cgpa=DoubleType(),
    ),
)
COLLEGES = Entity(
    name="college",
    folder="colleges",
    keys=("college_id",),
    fields=_build_schema(
        "college_id college_name city state country ownership tier category established_date status"
    ),
)
COMPANIES = Entity(
    name="company",
    folder="companies",
    keys=("company_id",),
    fields=_build_schema(
        "company_id company_name industry hq_country size_band hiring_city hiring_state status "
        "partner_since updated_at"
    ),
)
OFFERS = Entity(
    name="offer",
    folder="offers",
    keys=("offer_id", "offer_line_id"),
    fields=_build_schema(
        "offer_id offer_line_id offer_date expected_join_date student_id company_id college_id role_title "
        "offer_level ctc_lpa monthly_stipend job_city hiring_mode offer_status is_joined updated_at",
        offer_line_id=LongType(),
        ctc_lpa=DoubleType(),
        monthly_stipend=DoubleType(),
        is_joined=LongType(),
    ),
)

# Parent entities are those that offers reference by foreign key.
PARENT_ENTITIES = (STUDENTS, COLLEGES, COMPANIES)
ENTITIES = (*PARENT_ENTITIES, OFFERS)

# Accepted values of the offer's code columns.
OFFER_STATUSES = ("OFFERED", "ACCEPTED", "JOINED", "REJECTED", "WITHDRAWN")
OFFER_LEVELS = ("FTE", "INTERN")
HIRING_MODES = ("ON_CAMPUS", "OFF_CAMPUS", "REFERRAL")
FLAG_VALUES = (0, 1)

# Filter columns for the offer explorer, in display order.
FACETS = (
    "college_name",
    "college_tier",
    "company_name",
    "industry",
    "program",
    "branch",
    "offer_status",
    "job_city",
)
