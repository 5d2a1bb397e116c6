"""Test sketch estimates against exact results, on inputs large enough to force approximation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from indexloom.analytics import sketches
from indexloom.jobs.coverage import store_coverage, read_coverage
from indexloom.plans.inputs import read_panel
from indexloom.schemas import DAILY_QUOTES
from indexloom.sources.landed import read_landed
from tests.support import collect_sorted_rows


@pytest.fixture(params=["large", "odd"])
def quotes(request, spark, odd_dir):
    if request.param == "odd":
        return read_landed(spark, odd_dir, DAILY_QUOTES)
    return spark.range(0, 300_000, numPartitions=6).selectExpr(
        "id AS quote_id",
        """CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 150 IN (1, 2, 4) THEN '' WHEN id % 150 = 5 THEN 'RARE'
                WHEN id % 150 = 7 THEN NULL ELSE string(pmod(hash(id), 90000)) END AS ticker""",
        "DATE '2024-01-26' + int(id % 7) AS trade_date",
        "IF(id % 11 = 0, double('nan'), 1D) AS close_price",
        "timestamp_seconds(1704067200 + id) AS received_at",
    )


@pytest.mark.parametrize("source", ["large", "odd"])
def test_cap_breakpoints_are_within_rank_error_bound(spark, odd_dir, source):
    large_panel = spark.range(0, 400_000, numPartitions=6).selectExpr(
        "DATE '2024-01-01' + int(id % 2) AS trade_date",
        "IF(id % 3 = 0, 500D, floor(exp(randn(1) * 3 + 6))) AS market_cap",
    )
    panel = large_panel if source == "large" else read_panel(spark, odd_dir)
    positive_cap_rows = panel.toArrow().to_pandas().query("market_cap > 0")
    caps = {
        trade_date: np.sort(values)
        for trade_date, values in positive_cap_rows.groupby("trade_date").market_cap
    }
    result = collect_sorted_rows(sketches.cap_breakpoints(panel))
    assert [row[:2] for row in result] == [
        (trade_date, pct) for trade_date in caps for pct in (10, 25, 50, 75, 90, 99)
    ]
    for trade_date, pct, count, value in result:
        ranks = np.flatnonzero(caps[trade_date] == value) + 1
        assert count == len(caps[trade_date])
        assert np.abs(ranks - count * pct / 100).min() <= 0.001 * count + 1


def test_stored_daily_sketches_roll_up_to_weeks_and_months(warehouse, quotes):
    for weekday_filter in ("weekday(trade_date) < 2", "weekday(trade_date) > 0"):
        store_coverage(warehouse, quotes.where(weekday_filter))
    estimates = {
        row[:2]: row[2:] for row in collect_sorted_rows(read_coverage(warehouse))
    }

    valid_quotes = quotes.toArrow().to_pandas().dropna(subset=["ticker", "trade_date"])
    valid_quotes = valid_quotes[np.isfinite(valid_quotes.close_price)]
    for grain in ("day", "week", "month"):
        for period, tickers in valid_quotes.groupby(
            pd.to_datetime(valid_quotes.trade_date).dt.to_period(grain[0].upper())
        ).ticker:
            row_count, estimate = estimates.pop((grain, period.start_time.date()))
            assert row_count == len(tickers)
            assert estimate == pytest.approx(tickers.nunique(), rel=0.03)
    assert not estimates


def test_heavy_hitters_include_all_frequent_tickers_and_exclude_rare_ones(quotes):
    rows = quotes.toArrow().to_pandas().dropna(subset="ticker")
    counts = rows.groupby([rows.received_at.dt.date, "ticker"]).size()
    totals = counts.groupby(level=0).transform("sum")
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.heavy_hitter_tickers(quotes))
    }
    assert (
        set(counts.index[counts >= 0.02 * totals])
        <= heavy_hitters.keys()
        <= set(counts.index[counts >= 0.01 * totals])
    )
    for key, (day_rows, estimate) in heavy_hitters.items():
        assert (
            day_rows == totals[key] and abs(estimate - counts[key]) <= 0.0025 * day_rows
        )
