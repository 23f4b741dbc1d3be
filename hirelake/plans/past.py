"""Point-in-time snapshots of the cleaned offers and dimensions as of earlier runs.

Re-cleaning the raw tables for each run costs O(runs * table size). Instead, they are cleaned once into a timeline
that, like a history table, records each row's validity interval. A run's snapshot is then a filter on that timeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull

from hirelake.entities import OFFERS, Entity
from hirelake.functions.bundles import with_packed_strings
from hirelake.functions.columns import first_match, timestamp_ntz_literal
from hirelake.operators.history import get_history_before
from hirelake.operators.joins import lookup_join
from hirelake.operators.ranking import newest_over_time
from hirelake.plans.cleaning import TIEBREAK_COLUMNS, filter_valid_offers
from hirelake.plans.dimensions import HISTORIES
from hirelake.plans.layers import ARRIVAL_COLUMNS, Layers


def build_offer_timeline(layers: Layers, cutoffs: Sequence[datetime]) -> DataFrame:
    """Build a timeline of cleaned offers from the raw rows loaded before each of the ascending `cutoffs`.

    Each row is effective from its `since` cutoff to its `until` cutoff, which is null if no later run supersedes it.
    """
    layers = layers.loaded(before=cutoffs[-1])
    # An offer row becomes available once it and all its parents have been loaded.
    available_at = greatest("load_ts", *ARRIVAL_COLUMNS.values())
    first_cutoff = first_match(
        (available_at < timestamp_ntz_literal(cutoff), timestamp_ntz_literal(cutoff))
        for cutoff in cutoffs
    )
    offers = filter_valid_offers(_with_late_arrivals(layers)).withColumn(
        "since", first_cutoff
    )
    select_latest = partial(
        newest_over_time,
        keys=OFFERS.keys,
        recency=OFFERS.recency,
        since="since",
        until="until",
    )
    timeline = with_packed_strings(
        offers.drop(*ARRIVAL_COLUMNS.values()),
        (*OFFERS.keys, *OFFERS.recency),
        select_latest,
    )
    return timeline.drop(*TIEBREAK_COLUMNS)


def _with_late_arrivals(layers: Layers) -> DataFrame:
    """Return staged offers with known parents, with ARRIVAL_COLUMNS set for parents loaded after one of their offers.

    Other parents never delay an offer. Excluding them usually makes the lookups small enough for Spark to broadcast.
    """
    offers = layers["stage_offers"]

    def find_late_or_unknown(parent: Entity, arrival_column: str) -> DataFrame:
        first_references = offers.groupBy(parent.id).agg(
            F.min("load_ts").alias("_needed")
        )
        first_loads = (
            layers.valid(parent)
            .groupBy(parent.id)
            .agg(F.min("load_ts").alias(arrival_column))
        )
        return first_references.join(first_loads, parent.id, "left").filter(
            f"{arrival_column} IS NULL OR {arrival_column} > _needed"
        )

    late_or_unknown = layers.scratch().keep_all(
        {
            parent: find_late_or_unknown(parent, column)
            for parent, column in ARRIVAL_COLUMNS.items()
        }
    )
    for parent, arrival_column in ARRIVAL_COLUMNS.items():
        offers = lookup_join(
            offers.filter(isnotnull(parent.id)), late_or_unknown[parent], [parent.id]
        )
        offers = offers.filter(f"_needed IS NULL OR {arrival_column} IS NOT NULL").drop(
            "_needed"
        )
    return offers


def get_layers_at_cutoff(
    layers: Layers, timeline: DataFrame, cutoff: datetime
) -> Layers:
    """Return the fact table's inputs as of a timeline cutoff. College keys never change, so they need no history."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    is_effective = (col("since") <= cutoff_ts) & (
        isnull("until") | (cutoff_ts < col("until"))
    )
    tables = {
        "clean_offers": timeline.filter(is_effective).drop("since", "until"),
        "dim_college": layers["dim_college"],
        **{name: get_history_before(layers[name], cutoff) for name in HISTORIES},
    }
    return Layers(layers.spark, tables, scratch=layers.scratch())
