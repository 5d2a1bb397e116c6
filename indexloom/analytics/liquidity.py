"""Per-stock liquidity metrics for a fund that tracks the index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.operators.keyed import get_latest_per_key
from indexloom.operators.quotes import BAR_KEY, DELIVERY_ORDER, is_usable

FUND_SIZE = 1_000_000_000


def liquidity_screen(
    quotes: DataFrame,
    members: DataFrame,
    fund_size: float = FUND_SIZE,
    size: int = INDEX_SIZE,
) -> DataFrame:
    """Compute median traded value and ``position_ratio`` (fund position size / median) per stock and month.

    Quotes are deduplicated to the latest usable record per bar, then filtered to a positive close and a non-null,
    non-negative volume. Each group has at most 31 values, so the exact median is cheap.
    """
    group_keys = ["ticker", *alias_columns(month_start="trunc(trade_date, 'month')")]
    monthly_stats = (
        get_latest_per_key(quotes.filter(is_usable()), BAR_KEY, DELIVERY_ORDER)
        .filter("close_price > 0 AND volume >= 0")
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                quoted_days="count(*)", median_value="median(close_price * volume)"
            )
        )
    )
    return monthly_stats.join(
        members.groupBy(*group_keys).count(), ["ticker", "month_start"], "left"
    ).selectExpr(
        *monthly_stats.columns,
        f"try_divide({fund_size / size}D, median_value) AS position_ratio",
        "coalesce(count, 0) AS member_days",
    )
