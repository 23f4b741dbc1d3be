"""Tests for the generic operators, using small inputs and plain Python reference implementations."""

import itertools
import random
import statistics
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from hirelake.operators import facets, incremental, joins, ranking
from hirelake.operators.column_tests import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_column_tests,
)
from hirelake.operators.history import OPEN_END_TS
from hirelake.operators.numbering import add_row_numbers
from hirelake.operators.point_in_time import HOT_KEY_VERSION_THRESHOLD, join_as_of
from hirelake.operators.spells import compute_state_intervals
from hirelake.operators.summaries import summarize
from tests.support import make_df, options, collect_sorted_tuples

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_keep_newest_orders_by_recency_columns_with_nulls_first(spark):
    rows = [
        ("edit", 2, 1),
        ("edit", 1, 9),
        ("tie", 1, 1),
        ("tie", 1, 2),
        ("tie", 1, 2),
        ("null", None, 1),
        ("null", 9, 9),
    ]
    latest_df = ranking.keep_newest(
        make_df(spark, "id string, edit int, load int", rows), ["id"], ["edit", "load"]
    )
    assert collect_sorted_tuples(latest_df) == [
        ("edit", 2, 1),
        ("null", None, 1),
        ("tie", 1, 2),
    ]


def test_newest_over_time_skips_rows_that_were_stale_on_arrival(spark):
    rows = [(1, 5, 1), (1, 4, 1), (1, 3, 2), (1, 7, 3), (1, None, 4), (1, 9, 5)]
    df = make_df(spark, "id int, edit int, since int", rows)
    history_df = ranking.newest_over_time(df, ["id"], ["edit"], "since", "until")
    assert collect_sorted_tuples(history_df) == [
        (1, None, 4, None),
        (1, 5, 1, 3),
        (1, 7, 3, 4),
    ]


def test_top_n_ranks_rows_globally_and_per_key(spark):
    df = make_df(
        spark, "id string, score int", [("a", 1), ("a", 3), ("a", 4), ("b", 2)]
    )
    assert collect_sorted_tuples(ranking.top(df, [desc("score")], 2, "place")) == [
        (1, "a", 4),
        (2, "a", 3),
    ]
    per_key_df = ranking.top_n_per_key(df, ["id"], [desc("score")], 2, "place")
    assert collect_sorted_tuples(per_key_df) == [("a", 3, 2), ("a", 4, 1), ("b", 2, 1)]


def test_null_join_keys_are_treated_as_orphans(spark):
    child_df = make_df(spark, "id string", [("a",), ("A",), (None,)])
    parent_df = make_df(spark, "id string", [("a",), (None,)])
    assert collect_sorted_tuples(joins.drop_orphans(child_df, parent_df)) == [("a",)]
    assert collect_sorted_tuples(joins.flag_orphans(child_df, parent_df, "orphan")) == [
        (None, True),
        ("A", True),
        ("a", False),
    ]


def test_lookup_join_matches_int_and_bigint_keys(spark):
    df = make_df(spark, "id int", [(1,)])
    lookup_df = make_df(spark, "id bigint, name string", [(1, "one")])
    assert collect_sorted_tuples(joins.lookup_join(df, lookup_df, ["id"])) == [
        (1, "one")
    ]


def test_as_of_join_finds_effective_version_for_regular_and_hot_keys(spark):
    rng, versions = random.Random(1), []
    for key, count in {
        "single": 1,
        "quiet": 4,
        "edge": HOT_KEY_VERSION_THRESHOLD + 1,
        "busy": 150,
    }.items():
        start_times = [
            JANUARY + timedelta(hours=hour)
            for hour in sorted(rng.sample(range(24 * 200), count))
        ]
        for version_number, (start, end) in enumerate(
            itertools.pairwise([*start_times, OPEN_END_TS])
        ):
            versions.append(
                (key, version_number or None, start, end, end == OPEN_END_TS)
            )
    days = [
        None,
        date.max,
        *(JANUARY.date() + timedelta(days=offset) for offset in range(-3, 205)),
    ]
    rows = list(
        itertools.product(["single", "quiet", "edge", "busy", "unknown", None], days)
    )

    def get_expected_version(key, day):
        key_versions = [version for version in versions if version[0] == key]
        effective_versions = [
            version
            for version in key_versions
            if day and version[2].date() <= day < version[3].date()
        ]
        return (effective_versions or key_versions or [(None, None)])[-1][1]

    schema = "id string, number int, eff_start_ts timestamp_ntz, eff_end_ts timestamp_ntz, is_current boolean"
    fact_df = make_df(spark, "id string, day date", rows)
    joined_df = join_as_of(
        fact_df, make_df(spark, schema, versions), "id", "day", {"found": "number"}
    )
    assert sorted(collect_sorted_tuples(joined_df), key=str) == sorted(
        ((key, day, get_expected_version(key, day)) for key, day in rows), key=str
    )


def test_state_intervals_span_partition_boundaries(spark):
    rng = random.Random(2)
    timelines = {
        "steady": ["a"] * 200,
        "busy": rng.choices(["a", "a", "a", "b", None], k=300),
        "single": ["b"],
    }
    rows, expected = [], []
    for key, states in timelines.items():
        events = [
            (JANUARY + timedelta(minutes=offset), state)
            for offset, state in enumerate(states)
        ]
        rows += [(key, *event) for event in events]
        runs = [
            list(run)
            for _, run in itertools.groupby(events, key=lambda event: event[1])
        ]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            expected.append((key, *run[0], len(run), run is runs[0], *next_run[0]))
    rng.shuffle(rows)

    intervals_df = compute_state_intervals(
        make_df(spark, "id string, at timestamp_ntz, state string", rows),
        ["id"],
        ["state"],
        "at",
    )
    with options(spark, NO_COALESCE_CONF):
        columns = (
            "id",
            "started_at",
            "state",
            "row_count",
            "is_first",
            "ended_at",
            "next_state.state",
        )
        assert collect_sorted_tuples(intervals_df.select(*columns)) == sorted(expected)


def test_row_numbers_are_contiguous_when_group_spans_partitions(spark, scratch):
    group_sizes = {"large": 400, "one": 1, "small": 20}
    expected = [
        (group, position * 3, position)
        for group, size in group_sizes.items()
        for position in range(1, size + 1)
    ]
    df = make_df(
        spark, "kind string, value int", [row[:2] for row in reversed(expected)]
    )
    with options(spark, NO_COALESCE_CONF):
        assert (
            collect_sorted_tuples(add_row_numbers(df, "kind", ["value"], scratch))
            == expected
        )


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_summary_statistics_are_exact(spark, by):
    rng = random.Random(3)
    group_sizes = {"one": 1, "two": 2, "odd": 7, None: 40}
    rows = [
        (
            kind,
            Decimal(rng.randrange(100, 110)) / 100,
            rng.choice(["x", "y", "z", None]),
        )
        for kind, size in group_sizes.items()
        for _ in range(size)
    ]

    def compute_expected_stats(group):
        amounts = [amount for _, amount, _ in group]
        mean_and_median = (statistics.mean(amounts), statistics.median(amounts))
        rounded = (
            value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in mean_and_median
        )
        return (
            len(group),
            len({person for *_, person in group} - {None}),
            *rounded,
            min(amounts),
            max(amounts),
        )

    groups = (
        [[row for row in rows if row[0] == kind] for kind in group_sizes]
        if by
        else [rows]
    )
    amounts_df = make_df(spark, "kind string, amount decimal(6,2), who string", rows)
    summary_df = summarize(
        amounts_df, by, "amount", {"size": F.count("*")}, {"people": "who"}
    )
    columns = ("size", "people", "mean", "median", "least", "greatest")
    assert collect_sorted_tuples(summary_df.select(*columns)) == sorted(
        map(compute_expected_stats, groups)
    )


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        (None, ["edited", "loaded", "same", "undated"]),
        ([], ["edited", "loaded", "same", "undated"]),
        ([("x", FEBRUARY, JANUARY), ("y", JANUARY, FEBRUARY)], ["edited", "loaded"]),
        ([("x", None, FEBRUARY)], ["loaded"]),
    ],
)
def test_high_water_marks(spark, stored, expected):
    schema = "id string, edit timestamp_ntz, load timestamp_ntz"
    rows = [
        ("edited", MARCH, JANUARY),
        ("loaded", JANUARY, MARCH),
        ("same", FEBRUARY, FEBRUARY),
        ("undated", None, JANUARY),
    ]
    stored_df = None if stored is None else make_df(spark, schema, stored)
    filtered_df = incremental.filter_past_high_water_marks(
        make_df(spark, schema, rows), stored_df, ["edit", "load"]
    )
    assert [name for name, *_ in collect_sorted_tuples(filtered_df)] == expected


def test_filter_newer_than_stored_keeps_only_new_keys_and_newer_rows(spark):
    newer_cases = {"newer": (2, 1), "null": (None, 9)}
    cases = newer_cases | {
        "stale": (1, 2),
        "resent": (1, 1),
        "beaten by null": (9, None),
        "both null": (None, None),
    }
    incoming_df = make_df(
        spark,
        "id string, edit int",
        [("new", 1), *((name, new) for name, (new, _) in cases.items())],
    )
    stored_df = make_df(
        spark, "id string, edit int", [(name, old) for name, (_, old) in cases.items()]
    )
    newer_df = incremental.filter_newer_than_stored(
        incoming_df, stored_df, ["id"], ["edit"]
    )
    assert [name for (name,) in collect_sorted_tuples(newer_df.select("id"))] == [
        "new",
        *newer_cases,
    ]


def test_saved_selections_match_rows_passing_their_filters(spark):
    filter_cases = [None, [], [None], ["a"], ["a", "a", "b", None], [""], ["A"]]
    selections = [
        (selection_id, *filters)
        for selection_id, filters in enumerate(
            itertools.product(filter_cases, filter_cases)
        )
    ]
    rows = list(itertools.product(["a", "b", "", None], repeat=2))

    def matches_filter(selected_values, value):
        allowed_values = set(selected_values or ()) - {None}
        return not allowed_values or value in allowed_values

    expected = [
        (selection_id, *row)
        for selection_id, *filters in selections
        for row in rows
        if all(map(matches_filter, filters, row))
    ]
    selections_df = make_df(
        spark, "number int, x array<string>, y array<string>", selections
    )
    matches_df = facets.match_selections(
        make_df(spark, "x string, y string", rows), selections_df, ["x", "y"]
    )
    assert sorted(
        collect_sorted_tuples(matches_df.select("number", "x", "y")), key=str
    ) == sorted(expected, key=str)


def test_facets_without_selected_values_are_ignored(spark):
    df = make_df(
        spark,
        "x string, y string, z string",
        [("a", None, None), ("A", "b", "c"), (None, "b", "c")],
    )
    assert collect_sorted_tuples(
        facets.filter_by_facets(df, {"x": ["a", None], "y": [None], "z": None})
    ) == [("a", None, None)]


def test_failure_counts_for_each_column_test_type(spark):
    relations = {
        "child": make_df(
            spark,
            "id string",
            [(value,) for value in ("a", "a", "b", "b", "b", "c", None, None)],
        ),
        "parent": make_df(spark, "key string", [("a",), ("a",), (None,)]),
        "empty": make_df(spark, "id string", []),
    }
    tests = [
        NotNull("child", "id"),
        Unique("child", "id"),
        AcceptedValues("child", "id", ("a", "c")),
        Relationship("child", "id", "parent", "key"),
        NotNull("empty", "id"),
    ]
    assert collect_sorted_tuples(
        run_column_tests(tests, relations.get).drop("column_name")
    ) == [
        ("child", "accepted_values", 1, "FAIL"),
        ("child", "not_null", 2, "FAIL"),
        ("child", "relationships", 4, "FAIL"),
        ("child", "unique", 2, "FAIL"),
        ("empty", "not_null", 0, "PASS"),
    ]
