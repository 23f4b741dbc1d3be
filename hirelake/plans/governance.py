"""Role-based access control: grants, column masks on raw PII, and row-level policies on colleges and companies."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from hirelake.entities import COLLEGES, COMPANIES
from hirelake.operators.combine import union_all
from hirelake.operators.policies import ColumnMask, RowPolicy
from hirelake.plans.catalog import LAYER_BY_RELATION, PUBLISHED_RELATIONS, RAW_TABLES
from hirelake.plans.layers import Layers
from hirelake.plans.marts import offer_explorer

MASKED_NAME = "***MASKED***"

# Trusted roles have unrestricted access. The per-table policies apply to the other roles.
TRUSTED_ROLES = frozenset({"ROLE_ETL", "ROLE_ADMIN", "SYSADMIN"})
POLICIES = {
    "raw_students": (
        ColumnMask(("first_name", "last_name"), MASKED_NAME, exempt=TRUSTED_ROLES),
        ColumnMask(("dob",), "****-**-**", exempt=TRUSTED_ROLES),
    ),
    "dim_college": (RowPolicy("status = 'ACTIVE'", exempt=TRUSTED_ROLES),),
    "dim_company": (
        RowPolicy("status = 'ACTIVE'", exempt=TRUSTED_ROLES | {"ACCOUNTADMIN"}),
    ),
}
# Read grants for the other roles. Reject, quarantine and report tables are excluded as they contain unmasked values.
_INGESTED_TABLES = (*RAW_TABLES, "load_audit")
_MODELLED_RELATIONS = (
    *PUBLISHED_RELATIONS["silver"],
    *PUBLISHED_RELATIONS["gold"],
    *PUBLISHED_RELATIONS["semantic"],
)
GRANTS = {
    "ROLE_INGEST": _INGESTED_TABLES,
    "ROLE_ANALYST": _MODELLED_RELATIONS,
    "ROLE_APP": PUBLISHED_RELATIONS["semantic"],
    "ACCOUNTADMIN": (*_INGESTED_TABLES, *_MODELLED_RELATIONS),
}


def get_granted_relations(stored_tables: Collection[str], role: str) -> set[str]:
    """Return the relations the role may read in a warehouse with `stored_tables`. Unknown roles have no access."""
    existing = {*stored_tables, *LAYER_BY_RELATION}
    return (
        existing
        if role in TRUSTED_ROLES
        else existing.intersection(GRANTS.get(role, ()))
    )


def read_as_role(layers: Layers, name: str, role: str) -> DataFrame:
    """Read a table with the role's column masks and row policies applied."""
    df = layers[name]
    for policy in POLICIES.get(name, ()):
        df = policy.apply(df, role)
    return df


class _VisibleTables(Mapping[str, DataFrame]):
    """Raw, silver and gold tables with a role's policies applied. Lazy, as deriving a table can trigger Spark jobs."""

    NAMES = (*RAW_TABLES, *PUBLISHED_RELATIONS["silver"], *PUBLISHED_RELATIONS["gold"])

    def __init__(self, layers: Layers, role: str):
        self._layers = layers
        self._role = role

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return read_as_role(self._layers, name, self._role)

    def __contains__(self, name: object) -> bool:
        return name in self.NAMES

    def __iter__(self) -> Iterator[str]:
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)


def apply_role_policies(layers: Layers, role: str) -> Layers:
    """Return the raw and published relations with the role's policies applied.

    Views inherit the policies of their source tables: staging shows masked values, and an offer is excluded from
    every mart that joins to its filtered-out college or company version. The cleaned tables, dim_student and the
    fact table are built from unrestricted data and have no policies; access to them is controlled by grants.
    """
    restricted_layers = Layers(layers.spark, _VisibleTables(layers, role))
    return restricted_layers.having(offer_explorer=offer_explorer(restricted_layers))


def visible_dimension_rows(layers: Layers, role: str) -> DataFrame:
    """Return the colleges and company versions visible to the role. Each version is filtered on its own status."""
    return union_all(
        read_as_role(layers, entity.dimension_table, role).selectExpr(
            f"'{entity.name}' AS dimension",
            f"sk_{entity.name} AS surrogate_key",
            f"{entity.id} AS natural_key",
            f"{entity.name}_name AS name",
            "status",
        )
        for entity in (COLLEGES, COMPANIES)
    )


def mart_volumes(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count and the number of offers those rows represent."""
    return union_all(
        df.agg(
            lit(name).alias("mart"),
            count("*").alias("mart_rows"),
            (
                zeroifnull(F.sum("total_offers"))
                if "total_offers" in df.columns
                else count("*")
            ).alias("offers"),
        )
        for name, df in marts.items()
    )
