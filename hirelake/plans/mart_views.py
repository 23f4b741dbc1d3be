"""Spark SQL definitions of the marts over the stored star schema, for catalog clients without this library."""

from __future__ import annotations

from collections.abc import Sequence

from hirelake.entities import COLLEGES, COMPANIES, PARENT_ENTITIES, STUDENTS, Entity
from hirelake.plans import marts
from hirelake.plans.layers import DIMENSION_ATTRIBUTES, CALENDAR_ATTRIBUTES


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"CAST(try_divide(CAST({numerator} AS decimal(22,2)), CAST({denominator} AS decimal(15,0))) AS decimal(18,2))"


_ACCEPTED = "count_if(is_accepted = 1)"
_JOINED = "count_if(is_joined = 1)"
_STUDENTS = "count(DISTINCT student_id)"
_METRIC_EXPRESSIONS = {
    "total_offers": "count(*)",
    "accepted_offers": _ACCEPTED,
    "joined_offers": _JOINED,
    "student_count": _STUDENTS,
    **{
        name: f"count(DISTINCT {column})"
        for name, column in marts.EXECUTIVE_DISTINCT_COUNTS.items()
    },
    "acceptance_rate_pct": _ratio_sql(f"100 * {_ACCEPTED}", "count(*)"),
    "placement_rate_pct": _ratio_sql(f"100 * {_JOINED}", _STUDENTS),
    "join_conversion_rate_pct": _ratio_sql(f"100 * {_JOINED}", _ACCEPTED),
    "avg_ctc": _ratio_sql("sum(ctc_lpa)", "count(ctc_lpa)"),
    # Spark's median keeps a count per distinct value. CTC has at most a million of them, so memory is bounded.
    "median_ctc": _ratio_sql("median(bigint(ctc_lpa * 100))", "100"),
    "min_ctc": "min(ctc_lpa)",
    "max_ctc": "max(ctc_lpa)",
    "avg_monthly_stipend": _ratio_sql("sum(monthly_stipend)", "count(monthly_stipend)"),
}


def build_mart_queries(gold_schema: str) -> dict[str, str]:
    """Build each mart's SQL query over the fact and dimension tables in `gold_schema`."""
    explorer_sql = _enriched_offers_sql(gold_schema, PARENT_ENTITIES, dated=True)
    return {
        "executive_summary": _summary_sql(
            marts.EXECUTIVE_COLUMNS, _enriched_offers_sql(gold_schema, [])
        ),
        "college_performance": _summary_sql(
            marts.COLLEGE_COLUMNS,
            _enriched_offers_sql(gold_schema, [STUDENTS, COLLEGES]),
        ),
        "company_insights": _summary_sql(
            marts.COMPANY_COLUMNS, _enriched_offers_sql(gold_schema, [COMPANIES])
        ),
        "offer_explorer": f"SELECT {', '.join(marts.EXPLORER_COLUMNS)} FROM ({explorer_sql})",
    }


def _summary_sql(columns: Sequence[str], offers_sql: str) -> str:
    select_exprs = (
        (
            f"{_METRIC_EXPRESSIONS[name]} AS {name}"
            if name in _METRIC_EXPRESSIONS
            else name
        )
        for name in columns
    )
    return f"SELECT {', '.join(select_exprs)} FROM ({offers_sql}) GROUP BY ALL"


def _enriched_offers_sql(
    gold_schema: str, parents: Sequence[Entity], dated: bool = False
) -> str:
    """Build a query joining the fact table to the dimensions of `parents`, and to dim_date if `dated`."""
    joins = [
        (parent.name, f"sk_{parent.name}", DIMENSION_ATTRIBUTES[parent])
        for parent in parents
    ]
    joins += [("date", "sk_offer_date", CALENDAR_ATTRIBUTES)] if dated else []
    select_exprs = ["fact.* EXCEPT (sk_college)"]
    from_clause = f"{gold_schema}.fact_placement AS fact"
    for name, foreign_key, attributes in joins:
        select_exprs += [
            f"dim_{name}.{column} AS {alias}" for alias, column in attributes.items()
        ]
        from_clause += f" JOIN {gold_schema}.dim_{name} ON fact.{foreign_key} = dim_{name}.sk_{name}"
    return f"SELECT {', '.join(select_exprs)} FROM {from_clause}"
