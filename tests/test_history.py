"""Tests for SCD Type 2 history, built in one pass and incrementally from snapshots."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from hirelake.operators.history import (
    get_history_before,
    compute_history_changes,
    build_history,
    drop_stale_states,
)
from tests.support import make_df, collect_sorted_tuples

T1, T2, T3 = (datetime(2025, month, 1) for month in (1, 2, 3))
SCHEMA = "id string, valid_from timestamp_ntz, tracked string, other string"
SOURCE_ROWS = [
    ("new", T3, "a", "x"),
    ("nulls", T1, None, "x"),
    ("nulls", T2, None, "y"),
    ("nulls", T3, "", "z"),
    ("reverted", T1, "a", "x"),
    ("reverted", T2, "b", "y"),
    ("reverted", T3, "a", "z"),
    ("untracked", T1, "a", "x"),
    ("untracked", T2, "a", "y"),
    ("vanished", T1, "a", "x"),
]
EXPECTED_HISTORY = [
    ("new", T3, "a", "x", None),
    ("nulls", T1, None, "x", T3),
    ("nulls", T3, "", "z", None),
    ("reverted", T1, "a", "x", T2),
    ("reverted", T2, "b", "y", T3),
    ("reverted", T3, "a", "z", None),
    ("untracked", T1, "a", "x", None),
    ("vanished", T1, "a", "x", None),
]


@pytest.fixture
def history(spark):
    return make_df(spark, f"{SCHEMA}, valid_to timestamp_ntz", EXPECTED_HISTORY)


def test_only_tracked_column_changes_create_versions(spark):
    assert (
        collect_sorted_tuples(
            build_history(make_df(spark, SCHEMA, SOURCE_ROWS), "id", ["tracked"])
        )
        == EXPECTED_HISTORY
    )


def test_incremental_history_matches_full_build(spark):
    versions = {}
    for snapshot_ts in (T1, T2, T3):
        history_df = make_df(
            spark, f"{SCHEMA}, valid_to timestamp_ntz", versions.values()
        )
        snapshot_df = make_df(
            spark, SCHEMA, [row for row in SOURCE_ROWS if row[1] == snapshot_ts]
        )
        versions |= {
            version[:2]: version
            for version in collect_sorted_tuples(
                compute_history_changes(history_df, snapshot_df, "id", ["tracked"])
            )
        }
    assert sorted(versions.values()) == EXPECTED_HISTORY


def test_reapplying_latest_snapshot_is_idempotent(spark, history):
    snapshot_df = make_df(spark, SCHEMA, [row for row in SOURCE_ROWS if row[1] == T3])
    assert compute_history_changes(history, snapshot_df, "id", ["tracked"]).isEmpty()


def test_rejects_change_older_than_current_version(spark, history):
    with pytest.raises(
        PySparkException, match="not later than the open version of reverted"
    ):
        compute_history_changes(
            history,
            make_df(spark, SCHEMA, [("reverted", T2, "c", "x")]),
            "id",
            ["tracked"],
        ).collect()


def test_history_before_cutoff_matches_build_from_earlier_snapshots(spark, history):
    earlier_snapshots_df = make_df(
        spark, SCHEMA, [row for row in SOURCE_ROWS if row[1] < T3]
    )
    assert collect_sorted_tuples(
        get_history_before(history, T3)
    ) == collect_sorted_tuples(build_history(earlier_snapshots_df, "id", ["tracked"]))


def test_drops_state_when_earlier_snapshot_has_newer_update(spark):
    valid_rows = [
        ("null", T1, None),
        ("null", T3, None),
        ("stale", T1, T2),
        ("tie", T1, T1),
        ("tie", T2, T1),
    ]
    stale_rows = [("null", T2, T3), ("stale", T2, T1)]
    states_df = make_df(
        spark,
        "id string, valid_from timestamp_ntz, edited timestamp_ntz",
        valid_rows + stale_rows,
    )
    assert (
        collect_sorted_tuples(drop_stale_states(states_df, "id", "edited"))
        == valid_rows
    )
