"""Market-wide estimates from mergeable sketches. Only partial aggregates are shuffled, never raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from indexloom.functions.columns import alias_columns
from indexloom.functions.dates import utc_date
from indexloom.operators.quotes import filter_usable_quotes

BREAKPOINT_PERCENTS = (10, 25, 50, 75, 90, 99)
BREAKPOINT_RANK_ERROR = 0.0005

# 2**14 registers: about 8 kB per sketch and a standard error of 0.8%.
COVERAGE_PRECISION = 14

HEAVY_HITTER_SHARE = 0.02
HEAVY_HITTER_COUNT_ERROR = 0.0025


def cap_breakpoints(
    panel: DataFrame,
    percents: Sequence[int] = BREAKPOINT_PERCENTS,
    rank_error: float = BREAKPOINT_RANK_ERROR,
) -> DataFrame:
    """Estimate daily percentiles of positive market caps, with a relative rank error of at most ``rank_error``."""
    quantiles_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    return (
        panel.filter("market_cap > 0")
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                ticker_count="count(*)",
                caps=f"percentile_approx(market_cap, array({quantiles_sql}), {math.ceil(1 / rank_error)})",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({', '.join(map(str, percents))}), caps)) AS (pct, breakpoint)",
        )
        .select("trade_date", "pct", "ticker_count", "breakpoint")
    )


def coverage_sketches(quotes: DataFrame) -> DataFrame:
    """Count usable quotes per date and build a HyperLogLog sketch of their tickers."""
    # Hash the tickers first because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(ticker), {COVERAGE_PRECISION})"
    return (
        filter_usable_quotes(quotes)
        .groupBy("trade_date")
        .agg(*alias_columns(row_count="count(*)", tickers=sketch))
    )


def ticker_coverage(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into quote counts and approximate distinct ticker counts per day, week and month."""
    periods = "'day', trade_date, 'week', trunc(trade_date, 'week'), 'month', trunc(trade_date, 'month')"
    return (
        sketches.selectExpr(
            "row_count", "tickers", f"stack(3, {periods}) AS (grain, period_start)"
        )
        .groupBy("grain", "period_start")
        .agg(
            *alias_columns(
                row_count="sum(row_count)",
                ticker_estimate="hll_sketch_estimate(hll_union_agg(tickers))",
            )
        )
    )


def heavy_hitter_tickers(
    quotes: DataFrame,
    share: float = HEAVY_HITTER_SHARE,
    error: float = HEAVY_HITTER_COUNT_ERROR,
) -> DataFrame:
    """Find tickers that account for at least ``share`` of the rows received on a UTC day.

    A frequent-items sketch estimates each count to within ``error`` times the daily row count. No ticker
    at or above ``share`` is missed, and none below ``share - 2 * error`` is reported.
    """
    threshold = share - error
    # With m counters, the sketch's error is bounded by 3.5 / m of the input row count.
    sketch = f"approx_top_k(ticker, {math.ceil(1 / (threshold - error))}, {math.ceil(3.5 / error)})"
    return (
        quotes.filter("ticker IS NOT NULL")
        .groupBy(*alias_columns(received_date=utc_date("received_at")))
        .agg(*alias_columns(day_rows="count(*)", frequent=sketch))
        .selectExpr(
            "received_date", "day_rows", "inline(frequent) AS (ticker, estimated_rows)"
        )
        .filter(f"estimated_rows >= {threshold}D * day_rows")
        .select("received_date", "ticker", "day_rows", "estimated_rows")
    )
