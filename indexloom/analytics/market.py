"""Market-wide breadth and size migration analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.defaults import WINDOW_DAYS
from indexloom.functions.columns import alias_columns
from indexloom.functions.dates import on_dates
from indexloom.operators.calendar import (
    build_calendar_from_dates,
    collect_distinct_dates,
    join_by_date,
    build_trading_calendar,
)
from indexloom.operators.membership import get_member_transitions
from indexloom.operators.ranking import rank_all
from indexloom.operators.returns import BY_TICKER


def market_breadth(panel: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Compute daily advancers, decliners, new highs and new lows, and the cumulative advance-decline line."""
    calendar = build_trading_calendar(panel)
    lookback_window = (
        f"OVER ({BY_TICKER} RANGE BETWEEN {window_days} PRECEDING AND 1 PRECEDING)"
    )
    counts = (
        panel.filter("price > 0")
        .selectExpr(
            "trade_date",
            "price",
            f"lag(trade_date) OVER ({BY_TICKER}) AS last_priced",
            f"lag(price) OVER ({BY_TICKER}) AS last_price",
            f"max(price) {lookback_window} AS high",
            f"min(price) {lookback_window} AS low",
        )
        .transform(join_by_date, calendar)
        .selectExpr("*", "IF(last_priced = prev_date, last_price, NULL) AS before")
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                advancers="count_if(price > before)",
                decliners="count_if(price < before)",
                unchanged="count_if(price = before)",
                new_highs="count_if(price > high)",
                new_lows="count_if(price < low)",
            )
        )
    )
    return (
        calendar.select("trade_date")
        .transform(join_by_date, counts, "left")
        .fillna(0)
        .selectExpr(
            "*",
            "sum(advancers - decliners) OVER (ORDER BY trade_date) AS advance_decline_line",
        )
    )


def size_decile_migration(panel: DataFrame) -> DataFrame:
    """Count stock transitions between exact market-cap deciles across consecutive month ends.

    Decile 1 contains the largest stocks. Decile 0 means the stock has no positive market cap on that date.
    """
    month_ends = list(
        {(day.year, day.month): day for day in collect_distinct_dates(panel)}.values()
    )
    ranked = rank_all(
        panel.filter(on_dates("trade_date", month_ends)).filter("market_cap > 0")
    )
    deciles = ranked.selectExpr(
        "trade_date", "ticker", "int(1 + 10 * (cap_rank - 1) DIV ranked_rows) AS decile"
    )
    return (
        get_member_transitions(
            deciles,
            carry=["decile"],
            calendar=build_calendar_from_dates(panel.sparkSession, month_ends),
        )
        .groupBy(
            *alias_columns(
                month_end="trade_date",
                from_decile="coalesce(previous_decile, 0)",
                to_decile="coalesce(decile, 0)",
            )
        )
        .agg(*alias_columns(ticker_count="count(*)"))
    )
