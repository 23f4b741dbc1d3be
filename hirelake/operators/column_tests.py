"""Declarative column-level data quality tests, evaluated in a single Spark query."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from hirelake.functions.columns import as_text, first_match, stack
from hirelake.functions.keys import key_bytes
from hirelake.operators.combine import create_local_dataframe, union_all


@dataclass(frozen=True)
class ColumnTest:
    """Base class for a data quality test on one column of a relation.

    `suspect` is the predicate that selects the rows to check. `failures` is a SQL expression for the failure count
    of each distinct value in those rows, and can reference the `occurrences` and `in_parent` columns.
    """

    model: str
    column: str

    kind: ClassVar[str]
    failures: ClassVar[str]

    def suspect(self) -> Column:
        return isnotnull(self.column)


@dataclass(frozen=True)
class NotNull(ColumnTest):
    """Counts one failure per row where the column is null."""

    kind = "not_null"
    failures = "occurrences"

    def suspect(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class Unique(ColumnTest):
    """Counts one failure per duplicated non-null value."""

    kind = "unique"
    failures = "if(occurrences > 1, 1, 0)"


@dataclass(frozen=True)
class AcceptedValues(ColumnTest):
    """Counts one failure per distinct non-null value that is not in `values`."""

    values: tuple[str | int, ...]

    kind = "accepted_values"
    failures = "1"

    def suspect(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(ColumnTest):
    """Counts one failure per row whose non-null foreign key is missing from the parent column."""

    parent: str
    parent_column: str

    kind = "relationships"
    failures = "if(in_parent, 0, occurrences)"


def run_column_tests(
    tests: Sequence[ColumnTest], resolve_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per test with its failure count and PASS/FAIL status. `resolve_model` looks up a model by name.

    Each relation is scanned once for all of its tests. Checked values and parent keys go through one aggregation
    instead of a join per test, so hot values are partially aggregated before the shuffle.
    """
    exprs_by_model = defaultdict(list)
    test_ids_by_rule = defaultdict(list)
    for test_id, test in enumerate(tests):
        predicate = test.suspect()
        exprs_by_model[test.model].append(
            (
                when(predicate, test_id),
                when(predicate, as_text(test.column)),
                lit(False),
            )
        )
        if isinstance(test, Relationship):
            exprs_by_model[test.parent].append(
                (lit(test_id), as_text(test.parent_column), lit(True))
            )
        test_ids_by_rule[test.failures].append(test_id)

    stacked_df = union_all(
        resolve_model(model).select(stack(exprs, "number", "value", "is_parent"))
        for model, exprs in exprs_by_model.items()
    )
    value_counts_df = (
        stacked_df.filter("number IS NOT NULL")
        .withColumn("value", key_bytes("value"))
        .groupBy("number", "value")
        .agg(
            count_if(~col("is_parent")).alias("occurrences"),
            bool_or("is_parent").alias("in_parent"),
        )
    )
    failures = first_match(
        (col("number").isin(test_ids), expr(rule))
        for rule, test_ids in test_ids_by_rule.items()
    )
    failure_counts_df = value_counts_df.groupBy("number").agg(
        F.sum(failures).alias("failures")
    )

    rows = [
        (test_id, test.model, test.column, test.kind)
        for test_id, test in enumerate(tests)
    ]
    tests_df = create_local_dataframe(
        stacked_df.sparkSession,
        rows,
        "number int, model string, column_name string, test string",
    )
    return tests_df.join(failure_counts_df, "number", "left").selectExpr(
        "model",
        "column_name",
        "test",
        "coalesce(failures, 0) AS failures",
        "if(failures > 0, 'FAIL', 'PASS') AS status",
    )
