"""Read-only SQL over a warehouse under a role's grants and policies, for dashboards and notebooks."""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame

from hirelake.plans.catalog import relation
from hirelake.plans.governance import (
    apply_role_policies,
    get_granted_relations,
    read_as_role,
)
from hirelake.plans.layers import Layers
from hirelake.sources.warehouse import Release, Warehouse

# `fetch` is meant for results small enough to display. Write larger results to a table or an export.
MAX_FETCHED_ROWS = 100_000
RESULT_CACHE_SIZE = 64

# Built-in functions that call arbitrary Java methods or expose file paths.
_BLOCKED_FUNCTIONS = ("reflect", "try_reflect", "java_method", "input_file_name")
# Logical plan leaf nodes that read no stored data.
_CONSTANT_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}


class AccessDenied(PermissionError):
    """Raised when the SQL is not a query or uses something the role is not allowed to access."""


class Reader:
    """Runs queries as a single role, always against the warehouse's latest release.

    Each reader has its own Spark session in which only the role's relations are defined. This only restricts SQL
    queries. Python code in the same process can do whatever the storage permissions allow.
    """

    def __init__(
        self, warehouse: Warehouse, role: str, max_rows: int = MAX_FETCHED_ROWS
    ):
        self._spark = warehouse.spark.newSession()
        self._spark.conf.set("spark.sql.runSQLOnFiles", "false")
        state = self._spark._jsparkSession.sessionState()
        for name in _BLOCKED_FUNCTIONS:
            state.functionRegistry().dropFunction(
                state.sqlParser().parseFunctionIdentifier(name)
            )
        self._warehouse = Warehouse(self._spark, warehouse.root)
        self._role = role
        self._max_rows = max_rows
        self._release: Release | None = None
        self._visible: Layers | None = None
        self._views: set[str] = set()
        self._cached = lru_cache(RESULT_CACHE_SIZE)(self._collect)

    def sql(self, query: str) -> DataFrame:
        """Return the full result of a query. Any other statement raises AccessDenied before it takes effect."""
        self._follow_latest()
        return self._analyse(query)

    def fetch(self, query: str) -> pd.DataFrame:
        """Return a small result with upper-case column names. It is cached per release, so it is never stale."""
        self._follow_latest()
        return self._cached(query).copy()

    def _follow_latest(self) -> None:
        release = self._warehouse.latest()
        if self._release is None or release.number != self._release.number:
            while self._views:
                self._spark.catalog.dropTempView(self._views.pop())
            self._cached.cache_clear()
            self._release, self._visible = release, None

    def _analyse(self, query: str) -> DataFrame:
        referenced = get_granted_relations(self._release, self._role).intersection(
            re.findall(r"\w+", query.lower())
        )
        for name in referenced - self._views:
            self._relation(name).createOrReplaceTempView(name)
            self._views.add(name)
        try:
            # Spark executes commands eagerly. Wrapping the SQL in parentheses ensures that only queries parse.
            df = self._spark.sql(f"(\n{query.strip().removesuffix(';')}\n)")
        except ParseException as error:
            raise AccessDenied(
                f"only a well-formed query is accepted: {error.getMessage()}"
            ) from None
        except AnalysisException as error:
            if error.getCondition() in (
                "TABLE_OR_VIEW_NOT_FOUND",
                "UNRESOLVED_ROUTINE",
            ):
                raise AccessDenied(
                    f"not available to {self._role}: {error.getMessage()}"
                ) from None
            raise
        self._check(df._jdf.queryExecution().analyzed())
        return df

    def _relation(self, name: str) -> DataFrame:
        layers = Layers.of(self._release)
        if name in self._release:
            return read_as_role(
                layers.having(**{name: self._release.with_partitions(name)}),
                name,
                self._role,
            )
        self._visible = self._visible or apply_role_policies(layers, self._role)
        return relation(self._visible, name)

    def _check(self, plan: JavaObject) -> None:
        """Reject a plan that runs a script or reads data other than through this reader's views."""
        node_name = plan.nodeName()
        if (
            node_name == "View"
            and plan.isTempView()
            and plan.desc().identifier().unquotedString() in self._views
        ):
            return
        if (
            node_name in ("View", "ScriptTransformation")
            or plan.children().isEmpty()
            and node_name not in _CONSTANT_LEAF_NODES
        ):
            raise AccessDenied(
                f"{self._role} may read only its granted relations, under their plain names"
            )
        for subplans in (plan.children(), plan.subqueries()):
            for index in range(subplans.size()):
                self._check(subplans.apply(index))

    def _collect(self, query: str) -> pd.DataFrame:
        arrow_table = self._analyse(query).limit(self._max_rows + 1).toArrow()
        if arrow_table.num_rows > self._max_rows:
            raise ValueError(
                f"the result has more than {self._max_rows} rows; aggregate or export it instead"
            )
        return arrow_table.to_pandas().rename(columns=str.upper)
