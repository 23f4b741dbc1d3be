"""Column masking and row-level security. Policies are applied at read time and never modify stored data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class ColumnMask:
    """Replaces `columns` with a constant for every role that is not in `exempt`.

    Nulls are masked too, and masked columns are pruned from the scan.
    """

    columns: tuple[str, ...]
    shown: str
    exempt: frozenset[str]

    def apply(self, df: DataFrame, role: str) -> DataFrame:
        if role in self.exempt:
            return df
        return df.withColumns({column: lit(self.shown) for column in self.columns})


@dataclass(frozen=True)
class RowPolicy:
    """Filters rows by the SQL predicate `visible` for every role that is not in `exempt`."""

    visible: str
    exempt: frozenset[str]

    def apply(self, df: DataFrame, role: str) -> DataFrame:
        return df if role in self.exempt else df.filter(self.visible)
