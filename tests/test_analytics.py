"""Test analytics and data quality checks with non-default parameters against Python reference implementations."""

from __future__ import annotations

import random
import statistics

import pytest

from indexloom.analytics.stocks import rolling_volatility
from indexloom.analytics.turnover import buffered_membership
from indexloom.analytics.variants import (
    divisor_index,
    equal_weight_return_index,
    monthly_rebalanced_index,
)
from indexloom.analytics.weights import capped_weights
from indexloom.operators.ranking import select_top_members
from indexloom.quality.audit import audit_tables
from indexloom.quality.jumps import price_jumps, repaired_panel
from indexloom.schemas import MARKET_DATA
from tests.odd_market import write_tables
from tests.support import day, create_dataframe, collect_sorted_rows


def column(df, column_name: str) -> list:
    return [row[1] for row in collect_sorted_rows(df, "trade_date", column_name)]


def test_capped_weights_match_iterative_redistribution(spark):
    rng = random.Random(2)
    market_caps = {f"T{i}": rng.lognormvariate(0, 2.5) for i in range(30)}
    weights = {
        ticker: market_cap / sum(market_caps.values())
        for ticker, market_cap in market_caps.items()
    }
    while max(weights.values()) > 0.1:
        uncapped = {
            ticker: weight for ticker, weight in weights.items() if weight < 0.1
        }
        scale = (1 - 0.1 * (len(weights) - len(uncapped))) / sum(uncapped.values())
        weights = {
            ticker: uncapped[ticker] * scale if ticker in uncapped else 0.1
            for ticker in weights
        }
    members_df = create_dataframe(
        spark,
        MARKET_DATA,
        [
            (ticker, day(1), 1.0, market_cap)
            for ticker, market_cap in {**market_caps, "NONE": None}.items()
        ],
    )
    assert dict(
        collect_sorted_rows(
            capped_weights(members_df, ceiling=0.1), "ticker", "capped_weight"
        )
    ) == pytest.approx(weights)


def test_buffered_membership_matches_sequential_selection(spark):
    rng = random.Random(4)
    rankings = [rng.sample("ABCDEFGHI", rng.randint(1, 9)) for _ in range(40)]
    expected, members = [], []
    for day_number, ranking in enumerate(rankings):
        retained = [ticker for ticker in ranking[:5] if ticker in members]
        members = (retained + [ticker for ticker in ranking if ticker not in retained])[
            :3
        ]
        expected += [
            (day(day_number), ticker, ranking.index(ticker) + 1, ticker in retained)
            for ticker in sorted(members)
        ]
    panel_rows = [
        (ticker, day(day_number), 1.0, 100.0 - rank)
        for day_number, ranking in enumerate(rankings)
        for rank, ticker in enumerate(ranking)
    ]
    assert (
        collect_sorted_rows(
            buffered_membership(
                create_dataframe(spark, MARKET_DATA, panel_rows), size=3, buffer=2
            )
        )
        == expected
    )


def test_return_indices_stay_continuous_when_higher_priced_stock_replaces_member(spark):
    low_price_rows = [
        ("CHEAP", day(30), 10.0, 9.0),
        ("CHEAP", day(31), 11.0, 1.0),
        ("CHEAP", day(33), 99.0, 1.0),
    ]
    high_price_rows = [
        ("DEAR", day(day_number), price, 5.0)
        for day_number, price in zip(range(30, 34), (500.0, 500.0, 600.0, 300.0))
    ]
    panel_df = create_dataframe(spark, MARKET_DATA, low_price_rows + high_price_rows)
    members_df = select_top_members(panel_df, size=1)
    for compute_daily_index in (equal_weight_return_index, divisor_index):
        assert column(
            compute_daily_index(panel_df, members_df), "index_level"
        ) == pytest.approx([100, 110, 132, 66])
    assert column(
        monthly_rebalanced_index(panel_df, members_df), "index_level"
    ) == pytest.approx([100, 110, 110, 55])


@pytest.mark.parametrize("growth", [1.0, 1.1, 3.7])
def test_constant_growth_has_zero_volatility(spark, growth):
    panel_df = create_dataframe(
        spark,
        MARKET_DATA,
        [("A", day(day_number), growth**day_number, 1.0) for day_number in range(40)],
    )
    assert max(column(rolling_volatility(panel_df), "volatility")) < 1e-15


def test_volatility_is_numerically_stable_for_nearly_equal_returns(spark):
    prices = [10000.0, 100000.0, 1000000.01]
    panel_df = create_dataframe(
        spark,
        MARKET_DATA,
        [("A", day(day_number), price, 1.0) for day_number, price in enumerate(prices)],
    )
    expected = statistics.pstdev([prices[1] / prices[0] - 1, prices[2] / prices[1] - 1])
    assert column(rolling_volatility(panel_df), "volatility") == pytest.approx(
        [0, expected], abs=1e-12
    )


def test_splits_and_misprints_are_distinguished_from_price_moves_and_repaired(spark):
    history = [
        (100, 1000),
        (1000, 10000),
        (None, None),
        (102, 1020),
        (51, 1020),
        (0, 0),
        (20, 400),
        (21, 420),
    ]
    panel_df = create_dataframe(
        spark,
        MARKET_DATA,
        [("A", day(day_number), *row) for day_number, row in enumerate(history)],
    )
    assert collect_sorted_rows(
        price_jumps(panel_df), "trade_date", "kind", "split_ratio"
    ) == [
        (day(1), "misprint", None),
        (day(3), "rebound", None),
        (day(4), "split", 2.0),
        (day(6), "move", None),
    ]
    assert column(repaired_panel(panel_df), "price") == pytest.approx(
        [50, None, None, 51, 51, 0, 20, 21]
    )


# Each case is (prices, market caps or None for 10x the price, expected jump kinds by day, expected repaired prices).
JUMP_CASES = {
    "last": ([100, 101, 1010], None, {2: "unconfirmed"}, [100, 101, None]),
    "first": (
        [1000, 100, 101],
        None,
        {0: "unconfirmed", 1: "rebound"},
        [None, 100, 101],
    ),
    "twice": (
        [100, 1000, 1010, 102],
        None,
        {1: "misprint", 2: "misprint", 3: "rebound"},
        [100, None, None, 102],
    ),
    "alternating": (
        [100, 1000, 100, 1000, 100],
        None,
        {1: "misprint", 2: "rebound", 3: "misprint", 4: "rebound"},
        [100, None, 100, None, 100],
    ),
    "sound cap": (
        [100, 1000, 100, 100],
        [1000] * 4,
        {1: "misprint", 2: "rebound"},
        [100, None, 100, 100],
    ),
    "small slip": ([100, 100, 80, 100, 100], [1000] * 5, {}, [100, 100, 80, 100, 100]),
    "no cap": (
        [100, 100, 50, 51],
        [1000, 1000, None, 1020],
        {2: "split"},
        [50, 50, 50, 51],
    ),
    "five for four": (
        [100, 100, 80, 81],
        [1000, 1000, 1000, 1012.5],
        {2: "split"},
        [80, 80, 80, 81],
    ),
    "four for three": ([100, 100, 75, 75], [1000] * 4, {2: "split"}, [75, 75, 75, 75]),
    "at a split": (
        [8, 8, 40, 4, 4],
        [80, 80, 800, 80, 80],
        {2: "misprint", 3: "split"},
        [4, 4, None, 4, 4],
    ),
    "dip": ([100, 75, 106, 107], None, {2: "move"}, [100, 75, 106, 107]),
    "dip at the end": ([100, 75, 106], None, {2: "unconfirmed"}, [100, 75, None]),
}


def test_price_jump_edge_cases_are_classified_and_repaired(spark):
    panel_rows = [
        (
            case_name,
            day(day_number),
            float(price),
            market_caps[day_number] if market_caps else 10.0 * price,
        )
        for case_name, (prices, market_caps, _, _) in JUMP_CASES.items()
        for day_number, price in enumerate(prices)
    ]
    jump_rows, repaired_rows = (
        collect_sorted_rows(transform(create_dataframe(spark, MARKET_DATA, panel_rows)))
        for transform in (price_jumps, repaired_panel)
    )
    for case_name, (_, _, expected_kinds, prices) in JUMP_CASES.items():
        assert {
            (row[1] - day(0)).days: row[2] for row in jump_rows if row[0] == case_name
        } == expected_kinds, case_name
        assert [
            row[2] for row in repaired_rows if row[0] == case_name
        ] == pytest.approx(prices), case_name


def test_injected_splits_and_misprints_are_detected_with_high_recall_and_precision(
    spark,
):
    rng = random.Random(7)
    panel_rows, injected = [], set()
    for ticker in map(str, range(400)):
        price, shares = 50.0, 1e6
        split_day, misprint_day = rng.sample(range(3, 57), 2)
        for day_number in range(60):
            split_ratio = (
                rng.choice([5 / 4, 4 / 3, 3 / 2, 2, 10, 1 / 2, 1 / 10])
                if day_number == split_day
                else 1
            )
            price = price * rng.lognormvariate(0, 0.02) / split_ratio
            shares = shares * split_ratio
            reported_price = (
                price * rng.choice([10, 0.1]) if day_number == misprint_day else price
            )
            panel_rows.append(
                (
                    ticker,
                    day(day_number),
                    reported_price,
                    rng.choice([price, reported_price]) * shares,
                )
            )
        injected |= {
            (ticker, day(split_day), "split"),
            (ticker, day(misprint_day), "misprint"),
        }
    jumps_df = price_jumps(create_dataframe(spark, MARKET_DATA, panel_rows)).filter(
        "kind IN ('split', 'misprint')"
    )
    detected = set(collect_sorted_rows(jumps_df, "ticker", "trade_date", "kind"))
    assert len(detected & injected) >= 0.98 * len(injected) and len(
        detected - injected
    ) <= 0.01 * len(detected)


def test_audit_reports_null_and_duplicate_keys_in_adopted_table(warehouse, tmp_path):
    landing_dir = write_tables(
        tmp_path / "landed", stocks=[("A", "x", "x"), ("A", "y", "y"), (None, "z", "z")]
    )
    warehouse.stocks.create(adopt=f"{landing_dir}/stocks.parquet")
    findings = collect_sorted_rows(audit_tables(warehouse).filter("row_count > 0"))
    assert findings == [("stocks", "null_key", 1), ("stocks", "repeated_key", 1)]
