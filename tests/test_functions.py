"""Edge-case tests for column functions. The malformed strings are synthetic."""

import hashlib
import itertools
import math
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import hll_sketch_estimate, lit, transform, when

from hirelake.functions import keys, measures, parsing
from hirelake.functions.delimited import field_value, is_malformed, split_line
from tests.brute_force import parse_line
from tests.support import evaluate_column_function, make_df, collect_sorted_tuples


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def assert_function_outputs(spark, function, data_type, expected):
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, data_type, expected)
            )
        )
        == expected
    )


def test_code_trims_only_spaces(spark):
    expected = {
        " joined ": "JOINED",
        "fte\t": "FTE\t",
        "\u00a0é": "\u00a0É",
        "  ": "",
        None: None,
    }
    assert_function_outputs(spark, parsing.code, "string", expected)


def test_date_parsing_requires_valid_full_iso_date(spark):
    invalid_inputs = [
        "2025-02-29",
        "2025-7-01",
        "2025-07",
        "2025-07-01 00:00:00",
        "2025-07-01\n",
        "0000-01-01",
        "today",
    ]
    expected = {
        " 2024-02-29 ": date(2024, 2, 29),
        "1500-03-01": date(1500, 3, 1),
        **dict.fromkeys(invalid_inputs),
    }
    assert_function_outputs(spark, parsing.day, "string", expected)


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(spark):
    invalid_inputs = [
        "2025-01-01 24:00:00",
        "2025-01-01T10:00:00",
        "2025-01-01 10:00:00Z",
        "2025-01-01 10:00",
        "now",
    ]
    expected = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(invalid_inputs),
    }
    assert_function_outputs(spark, parsing.timestamp, "string", expected)


def test_narrowing_cast_rounds_shortest_decimal_repr_or_returns_null(spark):
    rounding_cases = {
        9.285: Decimal("9.29"),
        -1.005: Decimal("-1.01"),
        6.999: Decimal("7.00"),
        99.994: Decimal("99.99"),
    }
    null_cases = dict.fromkeys([99.995, 1e300, math.inf, math.nan, None])
    assert_function_outputs(
        spark,
        partial(parsing.narrowed, to="decimal(4,2)"),
        "double",
        rounding_cases | null_cases,
    )


def test_double_parsing_accepts_only_finite_decimal_notation(spark):
    null_cases = dict.fromkeys(
        ["NaN", "Infinity", "1.5f", "0x10", "1,5", " 1", "1e999", "."]
    )
    assert_function_outputs(
        spark,
        parsing.real_number,
        "string",
        {"+1.5e1": 15.0, ".5": 0.5, "7.": 7.0} | null_cases,
    )


def test_integer_parsing_rounds_half_away_from_zero_at_full_precision(spark):
    expected = {
        "2026.6": 2027,
        "-2.5": -3,
        "0.49999999999999999999": 0,
        "1e3": 1000,
        "1e-999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e999999999": None,
        "two": None,
    }
    assert_function_outputs(spark, parsing.whole_number, "string", expected)


def test_split_line_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a", ', repeat=length)
    ]
    lines += [
        'NULL, null ,"NULL",Null," NULL"',
        r'a\,"b\",c',
        f'"{"long, " * 50_000}",é',
    ]

    def parse_fields(line):
        fields = split_line(line)
        return when(
            ~is_malformed(line),
            transform(fields, lambda _, index: field_value(fields, index)),
        )

    assert evaluate_column_function(spark, parse_fields, "string", lines) == [
        parse_line(line) for line in lines
    ]


def test_null_propagates_to_surrogate_key_but_not_change_hash(spark):
    df = make_df(spark, "id string, line int", [("Jé", 12), ("Jé", None)])
    hashes_df = df.select(
        keys.surrogate_key("id", "line"), keys.change_hash("id", "line")
    )
    assert collect_sorted_tuples(hashes_df) == [
        (None, md5("Jé||")),
        (md5("Jé||12"), md5("Jé||12")),
    ]


def test_version_key_always_uses_six_fractional_digits(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 1, 1, 0, 0, 0, 500000),
        datetime(2025, 1, 1, 0, 0, 0, 1),
    ]
    expected = {
        valid_from: md5(f"S1||{valid_from:%Y-%m-%d %H:%M:%S.%f}")
        for valid_from in timestamps
    }
    assert_function_outputs(
        spark, partial(keys.version_key, lit("S1")), "timestamp_ntz", expected
    )


def test_date_key(spark):
    assert_function_outputs(
        spark,
        keys.date_key,
        "date",
        {date(2025, 1, 9): 20250109, date(9999, 12, 31): 99991231, None: None},
    )


@pytest.mark.parametrize(
    ("function", "part", "whole", "expected"),
    [
        (measures.ratio, 1, 8, Decimal("0.13")),
        (measures.ratio, -1, 8, Decimal("-0.13")),
        (measures.ratio, 4_999_999_999, 10**12, Decimal("0.00")),
        (measures.percent, 4, 2, Decimal("200.00")),
        (measures.percent, 1, 0, None),
        (measures.percent_half_even, 1, 16, Decimal("6.2")),
        (measures.percent_half_even, 3, 16, Decimal("18.8")),
    ],
)
def test_ratios_avoid_double_rounding(spark, function, part, whole, expected):
    df = make_df(spark, "part bigint, whole bigint", [(part, whole)])
    assert collect_sorted_tuples(df.select(function("part", "whole"))) == [(expected,)]


def test_band_uses_first_matching_lower_bound(spark):
    assign_band = partial(
        measures.band, lower_bounds=[(9, "top"), (7, "middle")], otherwise="rest"
    )
    assert_function_outputs(
        spark,
        assign_band,
        "double",
        {9.0: "top", 8.99: "middle", 7.0: "middle", 0.0: "rest"},
    )


def test_distinct_sketch_counts_empty_string_but_not_null(spark):
    df = make_df(spark, "id string", [("",), ("a",), ("a",), (None,)])
    assert collect_sorted_tuples(
        df.agg(hll_sketch_estimate(measures.distinct_sketch("id")))
    ) == [(2,)]
