"""Partitioning schemes for upserted tables, so that an upsert rewrites only the affected partitions."""

from __future__ import annotations

from typing import NamedTuple

from hirelake.plans.dimensions import FIRST_DAY, LAST_DAY


class Partitioning(NamedTuple):
    """A string column that readers can use for partition pruning, and the SQL expression that computes it.

    If `scattered` is set, rows are rebalanced before writing so that tasks don't each write a file per partition.
    """

    column: str
    expression: str
    scattered: bool = False


# Each scheme separates hot rows from cold ones. Offers and profiles are only restated for a few months, and a closed
# version rarely changes again. Out-of-range dates, such as typos, share one partition instead of creating their own.
# Fact rows are already ordered by date and versions have only two states, so neither is marked as scattered.
_OFFER_MONTH_PARTITIONING = Partitioning(
    "offer_period",
    f"if(offer_date BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}', left(string(offer_date), 7), 'other')",
)
_LOAD_MONTH_PARTITIONING = Partitioning(
    "load_period", "left(string(load_ts), 7)", scattered=True
)
_VERSION_STATE_PARTITIONING = Partitioning(
    "version_state", "if(valid_to IS NULL, 'open', 'closed')"
)

PARTITIONING_BY_TABLE = {
    "fact_placement": _OFFER_MONTH_PARTITIONING,
    "student_history": _VERSION_STATE_PARTITIONING,
    "company_history": _VERSION_STATE_PARTITIONING,
    "live_fact_placement": _OFFER_MONTH_PARTITIONING,
    "live_clean_students": _LOAD_MONTH_PARTITIONING,
    "live_clean_companies": _LOAD_MONTH_PARTITIONING,
    "live_clean_offers": _LOAD_MONTH_PARTITIONING,
    # Pending offers are already written in load order.
    "live_waiting_offers": _LOAD_MONTH_PARTITIONING._replace(scattered=False),
    "live_counted_offers": _LOAD_MONTH_PARTITIONING,
    "live_company_loads": _LOAD_MONTH_PARTITIONING,
    "live_dim_company": Partitioning(
        "version_state", "if(is_current, 'open', 'closed')"
    ),
}
