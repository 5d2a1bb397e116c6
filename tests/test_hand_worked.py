"""Test analytics and quality checks against hand-computed results on small datasets. All companies are fictional."""

from __future__ import annotations

import json
import math

import pytest

from indexloom import schemas
from indexloom.analytics import (
    issuers,
    liquidity,
    market,
    performance,
    sectors,
    stocks,
    turnover,
    variants,
    weights,
)
from indexloom.operators.companies import with_sector
from indexloom.operators.ranking import select_top_members
from indexloom.plans import loading, quality
from indexloom.quality import panel as panel_checks
from indexloom.storage.scratch import materialize
from tests.odd_market import write_tables
from tests.support import day, create_dataframe, utc_timestamp, collect_sorted_rows

D1, D2, D3, D4 = DATES = day(4), day(5), day(8), day(9)

# (price, market cap) on a Thursday, Friday, Monday and Tuesday. The index size is 2, and its daily members are AB, AC,
# BC and AC: B wins the tie-break against C, A has no row on Monday, and B has a null market cap on Tuesday.
TICKER_HISTORIES = {
    "A": [(10, 300), (11, 330), None, (12, 360)],
    "B": [(20, 100), (10, 50), (15, 75), (15, None)],
    "C": [(40, 100), (60, 150), (30, 80), (None, 90)],
}


def assert_rows_approx_equal(result, expected: list[tuple]) -> None:
    assert collect_sorted_rows(result) == [pytest.approx(row) for row in expected]


def create_market_panel(spark, histories: dict[str, list], dates=DATES):
    rows = [
        (ticker, trade_date, *row)
        for ticker, history in histories.items()
        for trade_date, row in zip(dates, history)
        if row
    ]
    return create_dataframe(spark, schemas.MARKET_DATA, rows)


def build_snapshot_rows(*rows: tuple) -> list[tuple]:
    """Build company snapshot rows from (ticker, run day number, payload) tuples given in fetch order."""
    return [
        (
            fetch_id,
            ticker,
            day(run_day),
            utc_timestamp(run_day),
            payload if isinstance(payload, str) else json.dumps(payload),
        )
        for fetch_id, (ticker, run_day, payload) in enumerate(rows)
    ]


def build_quote_rows(*rows: tuple) -> list[dict]:
    """Build quote rows from (ticker, trade day number, close, received day number, optional volume) tuples."""
    columns = (
        "quote_id",
        "ticker",
        "trade_date",
        "close_price",
        "received_at",
        "volume",
    )
    return [
        dict(
            zip(
                columns,
                (
                    quote_id,
                    ticker,
                    day(trade_day),
                    close,
                    utc_timestamp(received_day),
                    *volume,
                ),
            )
        )
        for quote_id, (ticker, trade_day, close, received_day, *volume) in enumerate(
            rows
        )
    ]


@pytest.fixture(scope="module")
def panel(spark):
    return create_market_panel(spark, TICKER_HISTORIES)


@pytest.fixture(scope="module")
def members(panel):
    return materialize(select_top_members(panel, 2))


@pytest.fixture(scope="module")
def by_sector(spark, panel):
    snapshots = build_snapshot_rows(
        ("A", 1, {"sector": "Old"}),
        ("A", 1, {"sector": "Oil"}),
        ("A", 1, {"sector": ""}),
        ("B", 1, "{"),
    )
    snapshots += [(9, "C", day(1), utc_timestamp(1), json.dumps({"sector": "Oil"}))]
    return with_sector(
        panel, create_dataframe(spark, schemas.COMPANY_SNAPSHOTS, snapshots)
    )


def test_cap_weighted_index_uses_previous_date_weights(panel, members):
    assert_rows_approx_equal(
        variants.cap_weighted_index(panel, members),
        [
            (D1, None, 100, None, 100),
            (D2, -0.05, 95, 0.06, 106),
            (D3, -0.5, 47.5, -0.25, 79.5),
            (D4, 0, 47.5, 0, 79.5),
        ],
    )


def test_size_sweep_returns_one_series_per_index_size(panel):
    assert_rows_approx_equal(
        variants.index_size_sweep(panel, sizes=(1, 3)),
        [
            (1, D1, 1, None, 10, None, None, 0),
            (1, D2, 1, 0, 11, 10, 1, 10),
            (1, D3, 1, 1, 30, 172.73, 19, 200),
            (1, D4, 1, 1, 12, -60, -18, 20),
            (3, D1, 3, None, 23.33, None, None, 0),
            (3, D2, 3, 0, 27, 15.73, 3.67, 15.73),
            (3, D3, 2, 0, 22.5, -16.67, -4.5, -3.56),
            (3, D4, 3, 1, 13.5, -40, -9, -42.13),
        ],
    )


def test_forward_fills_missing_and_incomplete_rows(panel):
    expected = [
        (D1, 0, 0, 2, 15),
        (D2, 0, 0, 2, 35.5),
        (D3, 1, 1, 2, 20.5),
        (D4, 2, 1, 2, 21),
    ]
    assert_rows_approx_equal(variants.gap_filled_index(panel, size=2), expected)


def test_forward_fill_is_limited_to_carry_days(spark):
    delisted_panel = create_market_panel(spark, {"A": [(10, 9)], "B": [(1, 1)] * 4})
    expected = [
        (D1, 0, 0, 1, 10),
        (D2, 1, 1, 1, 10),
        (D3, 1, 1, 1, 10),
        (D4, 0, 0, 1, 1),
    ]
    assert_rows_approx_equal(
        variants.gap_filled_index(delisted_panel, size=1, carry_days=2), expected
    )


def test_computes_one_index_per_sector(by_sector):
    assert_rows_approx_equal(
        sectors.sector_indices(by_sector, size=1),
        [
            ("Oil", D1, 1, 10, None, None, 0),
            ("Oil", D2, 1, 11, 10, 1, 10),
            ("Oil", D3, 1, 30, 172.73, 19, 200),
            ("Oil", D4, 1, 12, -60, -18, 20),
            ("Unknown", D1, 1, 20, None, None, 0),
            ("Unknown", D2, 1, 10, -50, -10, -50),
            ("Unknown", D3, 1, 15, 50, 5, -25),
            ("Unknown", D4, 1, 15, 0, 0, -25),
        ],
    )


def test_sector_weights_include_sectors_without_members_or_caps(by_sector, members):
    assert_rows_approx_equal(
        sectors.sector_weights(by_sector, members, size=2),
        [
            (D1, "Oil", 1, 0.5, 0.8, -0.3),
            (D1, "Unknown", 1, 0.5, 0.2, 0.3),
            (D2, "Oil", 2, 1, 48 / 53, 5 / 53),
            (D2, "Unknown", 0, 0, 5 / 53, -5 / 53),
            (D3, "Oil", 1, 0.5, 16 / 31, -1 / 62),
            (D3, "Unknown", 1, 0.5, 15 / 31, 1 / 62),
            (D4, "Oil", 2, 1, 1, 0),
            (D4, "Unknown", 0, 0, 0, 0),
        ],
    )


def test_membership_events_distinguish_rank_changes_from_missing_data(panel, members):
    assert_rows_approx_equal(
        turnover.membership_events(panel, members),
        [
            (D2, "B", "removed", 2, 3, "rank"),
            (D2, "C", "added", 3, 2, "rank"),
            (D3, "A", "removed", 1, None, "missing_data"),
            (D3, "B", "added", 3, 2, "rank"),
            (D4, "A", "added", None, 1, "missing_data"),
            (D4, "B", "removed", 2, 3, "missing_data"),
        ],
    )


def test_turnover_does_not_count_initial_members_as_additions(members):
    expected = [
        ("A", 3, False, 1, 1, D3),
        ("B", 2, False, 1, 2, D2),
        ("C", 3, False, 1, 0, None),
    ]
    assert_rows_approx_equal(turnover.member_turnover(members), expected)


def test_membership_spell_ends_on_missing_row_but_spans_weekend(members):
    assert_rows_approx_equal(
        turnover.membership_spells(members),
        [
            ("A", D1, D2, 2, False, 0.1),
            ("A", D4, D4, 1, True, 0),
            ("B", D1, D1, 1, False, 0),
            ("B", D3, D3, 1, False, 0),
            ("C", D2, D4, 3, True, None),
        ],
    )


def test_event_returns_are_relative_to_daily_mean(panel, members):
    # Excess returns in units of 1/30: A 2, B -16 and C 14 on Friday, B 15 and C -15 on Monday, and B 0 on Tuesday.
    assert_rows_approx_equal(
        turnover.membership_event_returns(panel, members, reach=1),
        [
            ("added", -1, 1, -16 / 30),
            ("added", 0, 2, 29 / 60),
            ("added", 1, 2, -15 / 60),
            ("removed", -1, 2, 17 / 60),
            ("removed", 0, 2, -16 / 60),
            ("removed", 1, 1, 15 / 30),
        ],
    )


def test_rebalance_trades_treat_missing_return_as_zero(panel, members):
    assert_rows_approx_equal(
        weights.rebalance_trades(panel, members, size=2),
        [
            (D2, "A", 0.6875, 0.5, -0.1875),
            (D2, "B", 0.3125, 0, -0.3125),
            (D2, "C", 0, 0.5, 0.5),
            (D3, "A", 2 / 3, 0, -2 / 3),
            (D3, "B", 0, 0.5, 0.5),
            (D3, "C", 1 / 3, 0.5, 1 / 6),
            (D4, "A", 0, 0.5, 0.5),
            (D4, "B", 0.5, 0, -0.5),
            (D4, "C", 0.5, 0.5, 0),
        ],
    )


def test_attribution_excludes_unpriced_tickers_from_retained_members(members):
    expected = [(D2, 1, 20.5, 1, 19.5), (D3, 1, -13, -30, 17), (D4, 0, -10.5, 0, -10.5)]
    assert_rows_approx_equal(performance.level_change_attribution(members), expected)


def test_member_contributions_sum_to_total_return_and_risk(panel, members):
    # The index returns are -0.2, -0.5 and 0, so its levels are 100, 80, 40 and 40.
    expected = [("A", 1, 5, 1 / 76), ("B", 2, -25, -5 / 76), ("C", 1, -40, 80 / 76)]
    assert_rows_approx_equal(stocks.member_contributions(panel, members), expected)


def test_rolling_summary_rebases_each_window_and_breaks_ties_by_earliest_date(spark):
    levels = [
        (day(1), 100.0),
        (day(2), 110.0),
        (day(3), 121.0),
        (day(4), 60.5),
        (day(6), None),
    ]
    assert_rows_approx_equal(
        performance.rolling_window_summary(
            create_dataframe(spark, "trade_date DATE, index_value DOUBLE", levels),
            window_days=2,
        ),
        [
            (day(1), 1, 0, None, None, None, None),
            (day(2), 2, 10, 10, 0, day(2), day(2)),
            (day(3), 3, 21, 10, 0, day(2), day(2)),
            (day(4), 3, -45, -20, 30, day(3), day(4)),
            (day(6), 2, None, None, None, None, None),
        ],
    )


def test_drawdown_ends_when_level_equals_peak(spark):
    levels = [
        (day(number), level)
        for number, level in enumerate([100.0, 80.0, None, 80.0, 100.0, 0.0, 90.0], 1)
    ]
    assert_rows_approx_equal(
        performance.drawdown_episodes(
            create_dataframe(spark, "trade_date DATE, index_value DOUBLE", levels)
        ),
        [
            (day(1), 100, day(2), 80, 0.2, 2, day(5)),
            (day(5), 100, day(7), 90, 0.1, 1, None),
        ],
    )


def test_price_gap_is_excluded_from_daily_returns_but_included_in_total_return(panel):
    assert_rows_approx_equal(
        stocks.ticker_performance(panel),
        [
            ("A", 3, 0.2, 0.1, 0, D2, D2, 0),
            ("B", 4, -0.25, 0, math.sqrt(1 / 6), D3, D2, 0.5),
            ("C", 3, -0.25, 0, 0.5, D2, D3, 0.5),
        ],
    )


def test_beta_requires_nonzero_index_return_variance(panel, members):
    assert_rows_approx_equal(
        stocks.ticker_beta(panel, members, min_days=1),
        [
            ("A", 1, None, None, None),
            ("B", 3, -45 / 38, -21 / 76, -math.sqrt(27 / 76)),
            ("C", 2, 10 / 3, 7 / 6, 1),
        ],
    )


def test_breadth_requires_consecutive_prices_but_new_highs_do_not(panel):
    expected = [
        (D1, 0, 0, 0, 0, 0, 0),
        (D2, 2, 1, 0, 2, 1, 1),
        (D3, 1, 1, 0, 0, 1, 1),
        (D4, 0, 0, 1, 1, 0, 1),
    ]
    assert_rows_approx_equal(market.market_breadth(panel), expected)


def test_unranked_stocks_migrate_from_and_to_decile_zero(spark):
    caps = {
        "A": [(1, 1), (1, 5), (1, 1)],
        "B": [(1, 9), (1, 5), (1, None)],
        "C": [None, (1, 0), (1, 7)],
    }
    result = market.size_decile_migration(
        create_market_panel(spark, caps, [day(1), day(30), day(50)])
    )
    assert_rows_approx_equal(
        result, [(day(50), 0, 1, 1), (day(50), 1, 6, 1), (day(50), 6, 0, 1)]
    )


def test_issuer_members_keep_only_largest_listing_per_issuer(spark, panel):
    listings = create_dataframe(
        spark, "symbol STRING, registry_id BIGINT", [("A", 1), ("C", 1), ("B", None)]
    )
    result = issuers.issuer_members(panel, issuers.issuer_groups(listings), size=2)
    assert (
        "".join(
            ticker for _, ticker in collect_sorted_rows(result, "trade_date", "ticker")
        )
        == "AB" + "AB" + "BC" + "AB"
    )


def test_panel_gaps_exclude_leading_and_trailing_missing_prices(spark):
    prices = {
        "A": [(0, 1), None, (None, 1), (5, 1)],
        "B": [None, (1, 1), (1, 1), (None, 1)],
    }
    assert_rows_approx_equal(
        panel_checks.find_panel_gaps(create_market_panel(spark, prices)),
        [("A", D2, D3, 2, 0, 5)],
    )


def test_stale_price_run_counts_member_days_and_ends_at_gap(spark, panel, members):
    panel_with_gap = panel.union(
        create_market_panel(spark, {"D": [(3, 1), None, (3, 1), (None, 1)]})
    )
    assert_rows_approx_equal(
        panel_checks.find_stale_prices(panel_with_gap, members, min_days=2),
        [("B", D3, D4, 2, 15, 1)],
    )


def test_outlier_scores_use_exact_medians_and_require_nonzero_dispersion(spark):
    prices = {
        "A": (100, 100, 100),
        "B": (100, 101, 101),
        "C": (100, 103, 103),
        "D": (100, 150, 300),
    }
    result = panel_checks.find_return_outliers(
        create_market_panel(
            spark, {t: [(p, 1) for p in history] for t, history in prices.items()}
        )
    )
    assert_rows_approx_equal(result, [("D", D2, 0.5, 0.02, 32)])


def test_restatement_impact_uses_latest_update_and_ignores_unchanged_rows(spark, panel):
    updates = [
        (2, "C", D1, 40, 500),
        (1, "C", D1, 40, 100),
        (3, "B", D4, 15, None),
        (4, "Z", day(10), 7, 1),
    ]
    result = panel_checks.compute_restatement_impact(
        panel, create_dataframe(spark, schemas.MARKET_UPDATES, updates * 2), size=2
    )
    assert_rows_approx_equal(
        result,
        [
            (D1, 0, 1, 15, 25, 1, 1),
            (D4, 0, 0, 12, 12, 0, 0),
            (day(10), 1, 0, None, 7, 1, 0),
        ],
    )


def test_liquidity_ignores_bars_whose_latest_quote_has_null_volume(spark, members):
    quotes = build_quote_rows(
        ("A", 4, 10.0, 4, 10),
        ("A", 5, 10.0, 5, 30),
        ("A", 8, 9.0, 8, 99),
        ("A", 8, 9.0, 9, None),
        ("Z", 4, 1.0, 4, 0),
    )
    result = liquidity.liquidity_screen(
        create_dataframe(spark, schemas.DAILY_QUOTES, quotes * 2), members, 1000, size=2
    )
    assert_rows_approx_equal(
        result, [("A", day(1), 2, 200, 2.5, 3), ("Z", day(1), 1, 0, None, 0)]
    )


def test_universe_changes_include_runs_with_only_blank_symbols(spark, tmp_path):
    constituents = [
        ("A", day(1)),
        ("B", day(1)),
        ("A", day(2)),
        ("A", day(2)),
        ("b", day(2)),
        ("", day(3)),
        (None, day(3)),
    ]
    assert_rows_approx_equal(
        loading.universe_changes(
            spark, write_tables(tmp_path, constituents=constituents)
        ),
        [
            (day(2), "B", "removed", day(1)),
            (day(2), "b", "added", day(1)),
            (day(3), "A", "removed", day(2)),
            (day(3), "b", "removed", day(2)),
        ],
    )


def test_company_history_ignores_failed_lookups_and_starts_new_version_on_revert(
    spark, tmp_path
):
    oil = {"shortName": "Aco", "sector": "Oil"}
    gas = {"shortName": "Aco", "sector": "Gas"}
    snapshots = build_snapshot_rows(
        ("A", 1, gas),
        ("A", 1, oil),
        ("A", 2, "{"),
        ("A", 3, oil),
        ("A", 4, gas),
        ("A", 5, oil),
    )
    assert_rows_approx_equal(
        loading.company_history(
            spark, write_tables(tmp_path, company_snapshots=snapshots)
        ),
        [
            ("A", day(1), day(4), "Aco", "Oil"),
            ("A", day(4), day(5), "Aco", "Gas"),
            ("A", day(5), None, "Aco", "Oil"),
        ],
    )


def test_implied_shares_use_last_close_before_snapshot(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        daily_quotes=build_quote_rows(
            ("A", 1, 10.0, 1), ("A", 2, 0.0, 2), ("A", 4, 30.0, 4)
        ),
        company_snapshots=build_snapshot_rows(
            *[
                ("A", run_day, {"marketCap": cap})
                for run_day, cap in [(1, 7), (2, 50), (3, 60), (4, 0)]
            ]
        ),
    )
    expected = [
        ("A", day(1), None, None, None),
        ("A", day(2), day(2), 5, 0),
        ("A", day(4), day(3), 0, 0),
    ]
    assert_rows_approx_equal(
        loading.point_in_time_market_cap(spark, data_dir), expected
    )


def test_ingest_coverage_reports_first_exclusion_reason(spark, tmp_path):
    cap_payload = {"marketCap": 5}
    data_dir = write_tables(
        tmp_path,
        constituents=[
            (symbol, day(40))
            for symbol in ["A,", "B", "C", "D", "E", "F", "F", "", None]
        ],
        company_snapshots=build_snapshot_rows(
            ("B", 1, cap_payload),
            ("C", 40, "{"),
            ("D", 40, {}),
            ("E", 40, cap_payload),
            ("F", 40, cap_payload),
        ),
        daily_quotes=build_quote_rows(
            ("B", 39, 1.0, 39),
            ("E", 39, 1.0, 41),
            ("E", 40, 1.0, 40),
            ("F", 9, 1.0, 9),
            ("F", 10, 1.0, 40),
        ),
    )
    reasons = ["rejected", "no_snapshot", "failed_lookup", "no_cap", "no_quotes", "ok"]
    expected = zip(
        [day(40)] * 6, ["A,", "B", "C", "D", "E", "F"], reasons, [0, 1, 0, 0, 0, 1]
    )
    assert_rows_approx_equal(quality.ingest_coverage(spark, data_dir), list(expected))


def test_revisions_are_ordered_by_received_at_then_quote_id(spark, tmp_path):
    quotes = build_quote_rows(
        ("A", 1, 5.0, 3),
        ("A", 1, 5.0, 1),
        ("A", 1, 8.0, 1),
        ("A", 1, 8.0, 2),
        ("A", 1, math.nan, 9),
        ("B", 1, 1.0, 1),
    )
    data_dir = write_tables(tmp_path, daily_quotes=quotes * 2)
    assert_rows_approx_equal(
        quality.quote_revisions(spark, data_dir), [("A", day(1), 4, 2, 5, 5, 3)]
    )


def test_reconciliation_compares_only_shared_dates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        market_data=[
            ("A", day(1), 2.67),
            ("B", day(1), None),
            ("C", day(1), 3.0),
            ("C", day(2), 3.0),
        ],
        daily_quotes=build_quote_rows(
            ("A", 1, 2.675, 1), ("B", 1, 4.0, 1), ("c", 1, 3.0, 1), ("c", 3, 3.0, 3)
        ),
    )
    assert_rows_approx_equal(
        quality.panel_reconciliation(spark, data_dir),
        [
            ("B", day(1), "price_differs", None, 4),
            ("C", day(1), "only_stored", 3, None),
            ("c", day(1), "only_quoted", None, 3),
        ],
    )


def test_unpivot_deduplicates_by_latest_download_then_last_column(spark, tmp_path):
    columns = [
        ("A", "Close"),
        ("A", "Close"),
        ("A", "Adj Close"),
        (None, "Close"),
        ("B", "Close"),
        ("C", "Close"),
    ]
    headers = [{"ticker": ticker, "field": field} for ticker, field in columns]
    downloads = [
        (1, day(1), headers, [9.0] * 6),
        (2, day(1), headers, [1.0, -2.0, 3.0, 4.0, math.nan]),
    ]
    result = loading.quotes_unpivot(
        spark,
        write_tables(tmp_path, wide_quotes=[*downloads, (3, day(1), headers, None)]),
    )
    assert_rows_approx_equal(
        result, [("A", day(1), -2, 2), ("B", day(1), 9, 1), ("C", day(1), 9, 1)]
    )
