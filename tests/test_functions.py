"""Test column expressions against Python's built-in arithmetic and formatting."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexloom.functions.dates import on_dates, through_utc_day, utc_date, utc_hour
from indexloom.functions.numbers import (
    clamp,
    exact_mean,
    is_finite,
    percent_change,
    round_price,
    truncate,
)
from indexloom.functions.text import (
    join_tickers,
    format_list_label,
    format_number_label,
    format_percent_label,
    split_tickers,
)
from tests.support import day, create_dataframe, utc_timestamp, session_settings

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)


def evaluate_expression(spark, expression, values, sql_type="DOUBLE") -> list:
    return (
        create_dataframe(spark, f"x {sql_type}", [(value,) for value in values])
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_round_price_uses_binary_float_value(spark):
    assert evaluate_expression(
        spark,
        round_price("x"),
        [0.125, 0.375, 1.005, 2.665, 2.675, -2.675, 0.005, None],
    ) == [
        0.12,
        0.38,
        1.0,
        2.67,
        2.67,
        -2.67,
        0.01,
        None,
    ]


def test_round_price_matches_python_at_and_near_half_cent_boundaries(spark):
    midpoints = [thousandths / 1000 for thousandths in range(-50_005, 500_000, 10)]
    values = midpoints + [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    assert evaluate_expression(spark, round_price("x"), values) == [
        round(value, 2) for value in values
    ]


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(FINITE_FLOATS | st.floats(1e12, 1e15), min_size=30, max_size=200))
def test_rounding_and_truncation_match_python_at_any_magnitude(spark, values):
    assert evaluate_expression(spark, round_price("x"), values) == [
        round(value, 2) for value in values
    ]
    assert evaluate_expression(spark, truncate("x"), values) == [
        float(int(value)) for value in values
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.integers(-(10**7), 10**7), min_size=1, max_size=8), st.integers(1, 4)
)
def test_mean_is_exact_under_any_partitioning(spark, cents, num_partitions):
    prices_df = create_dataframe(
        spark, "price DOUBLE", [(amount / 100,) for amount in cents] + [(None,)]
    ).repartition(num_partitions)
    expected = (Decimal(sum(cents)) / len(cents)).quantize(
        Decimal(1), ROUND_HALF_UP
    ) / 100
    assert prices_df.agg(exact_mean("price", places=2)).first()[0] == float(expected)


def test_is_finite_rejects_nan_and_infinity(spark):
    assert evaluate_expression(
        spark, is_finite("x"), [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    ) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_percent_change_is_null_for_zero_or_null_base(spark):
    assert evaluate_expression(
        spark, percent_change("62.0D", "x"), [75.0, 0.0, None]
    ) == [-17.33, None, None]


def test_clamp_preserves_null(spark):
    assert evaluate_expression(spark, clamp("x", 0.2), [-9.0, 0.1, 0.3, None]) == [
        -0.2,
        0.1,
        0.2,
        None,
    ]


def test_labels_match_python_float_formatting(spark):
    values = [
        5.0,
        1.5,
        0.29,
        100.0,
        1234567.891,
        2.675,
        0.125,
        0.001,
        -0.001,
        0.005,
        -0.005,
        0.015,
        0.05,
    ]
    assert evaluate_expression(spark, format_number_label("x"), values) == [
        str(round(value, 2)) for value in values
    ]
    assert evaluate_expression(spark, format_percent_label("x"), [-6.67, None]) == [
        "-6.67%",
        None,
    ]


def test_ticker_lists_round_trip(spark):
    assert evaluate_expression(
        spark, join_tickers("x"), [["b", "D.B", "A"], []], "ARRAY<STRING>"
    ) == ["A,D.B,b", ""]
    assert evaluate_expression(
        spark, split_tickers("x"), ["A,D.B,b", "", None], "STRING"
    ) == [["A", "D.B", "b"], [], []]
    assert evaluate_expression(
        spark, format_list_label("x"), [["A", "B"], []], "ARRAY<STRING>"
    ) == ["A, B", "None"]


def test_on_dates_is_false_for_empty_date_list(spark):
    assert evaluate_expression(spark, on_dates("x", []), [day(1)], "DATE") == [False]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_arrival_times_are_truncated_in_utc_regardless_of_session_time_zone(
    spark, zone
):
    arrival_times = [utc_timestamp(5, 23, 59), utc_timestamp(6, 0, 0)]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark, utc_date("x"), arrival_times, "TIMESTAMP"
        ) == [day(5), day(6)]
        assert evaluate_expression(
            spark, utc_hour("x"), arrival_times, "TIMESTAMP"
        ) == [utc_timestamp(5, 23), utc_timestamp(6)]
        assert evaluate_expression(
            spark, through_utc_day("x", day(5)), arrival_times, "TIMESTAMP"
        ) == [True, False]
