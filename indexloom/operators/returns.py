"""Daily price returns of individual stocks, as unrounded fractions.

A return compares a price with the ticker's price on the panel's previous date. It is defined only
if both prices are positive, so a gap produces no return rather than a multi-day return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.operators.calendar import build_trading_calendar, with_calendar
from indexloom.operators.keyed import prefilter_by_tickers
from indexloom.operators.membership import get_previous_members

BY_TICKER = "PARTITION BY ticker ORDER BY trade_date"


def compute_price_returns(
    panel: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Filter to positive prices and add the calendar columns and ``price_return`` (null if undefined).

    ``previous_cap`` is the market cap at the start of the return period. Pass the full panel's
    ``calendar`` when ``panel`` contains only a subset of tickers.
    """
    lagged = panel.filter("price > 0").selectExpr(
        "*",
        f"lag(trade_date) OVER ({BY_TICKER}) AS last_priced",
        f"lag(price) OVER ({BY_TICKER}) AS previous_price",
        f"lag(market_cap) OVER ({BY_TICKER}) AS previous_cap",
    )
    lagged_with_calendar = with_calendar(
        lagged, build_trading_calendar(panel) if calendar is None else calendar
    )
    return lagged_with_calendar.selectExpr(
        "*",
        "IF(last_priced = prev_date, price / previous_price - 1, NULL) AS price_return",
    )


def compute_daily_returns(
    panel: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Return the rows from ``compute_price_returns`` that have a non-null return."""
    return compute_price_returns(panel, calendar).filter("last_priced = prev_date")


def compute_holding_returns(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each date's returns for the previous date's members, whether or not they remain in the index.

    The previous price comes from ``members``, so the panel is only probed by the join and never sorted.
    """
    holdings = get_previous_members(members, carry=["price"]).filter(
        "previous_price > 0"
    )
    member_prices = prefilter_by_tickers(panel.filter("price > 0"), members)
    return member_prices.join(holdings, ["trade_date", "ticker"]).selectExpr(
        "trade_date",
        "ticker",
        "previous_price",
        "price / previous_price - 1 AS price_return",
    )


def with_member_flag(
    df: DataFrame, members: DataFrame, date_column: str = "trade_date"
) -> DataFrame:
    """Add ``is_member``: whether the row's ticker is in the index on the date in ``date_column``."""
    flags = members.selectExpr(
        f"trade_date AS {date_column}", "ticker", "true AS is_member"
    )
    return df.join(flags, [date_column, "ticker"], "left").fillna({"is_member": False})
