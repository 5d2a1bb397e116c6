"""Index performance analytics. ``levels`` has one ``index_value`` per date, so windows over it are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.defaults import WINDOW_DAYS
from indexloom.functions.columns import alias_columns
from indexloom.functions.numbers import percent_change
from indexloom.operators.index import with_returns
from indexloom.operators.membership import get_member_transitions
from indexloom.operators.metrics import best_and_worst_day


def level_change_attribution(members: DataFrame) -> DataFrame:
    """Decompose each daily change in the unrounded index level into price and membership effects."""
    return (
        get_member_transitions(members, carry=["price"])
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                stayers="count(price - previous_price)",
                total_change="avg(price) - avg(previous_price)",
                price_effect="coalesce(avg(price - previous_price), 0)",
            )
        )
        .selectExpr("*", "total_change - price_effect AS membership_effect")
    )


def rolling_window_summary(
    levels: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute trailing-window performance metrics for each date, as a run on that date would report them."""
    windowed_returns = (
        with_returns(levels)
        .selectExpr("*", "lag(trade_date) OVER (ORDER BY trade_date) AS prev_date")
        .selectExpr(
            "*", f"explode(sequence(trade_date, trade_date + {window_days})) AS as_of"
        )
        .withColumn(
            "daily_return",
            F.expr(f"IF(prev_date >= as_of - {window_days}, daily_return, NULL)"),
        )
    )
    return (
        windowed_returns.groupBy("as_of")
        .agg(
            *alias_columns(
                last_date="max(trade_date)",
                trading_days="count(*)",
                total_return=percent_change(
                    "max_by(index_value, trade_date)", "min_by(index_value, trade_date)"
                ),
                average_return="avg(daily_return)",
                volatility="stddev_pop(daily_return)",
            ),
            *best_and_worst_day("daily_return"),
        )
        .filter("last_date = as_of")
        .drop("last_date")
    )


def drawdown_episodes(levels: DataFrame) -> DataFrame:
    """Return each drawdown with its peak, trough and recovery date.

    Dates without a positive level are skipped.
    """
    date_order_window = "OVER (ORDER BY trade_date)"
    return (
        levels.filter("index_value > 0")
        .selectExpr(
            "*",
            f"max(index_value) {date_order_window} AS peak_level",
            f"lead(trade_date) {date_order_window} AS next_date",
        )
        .selectExpr(
            "*",
            f"max(IF(index_value = peak_level, trade_date, NULL)) {date_order_window} AS peak_date",
        )
        .filter("index_value < peak_level")
        .groupBy("peak_date", "peak_level")
        .agg(
            *alias_columns(
                trough_date="min_by(trade_date, struct(index_value, trade_date))",
                trough_level="min(index_value)",
                depth="1 - min(index_value) / peak_level",
                days_under="count(*)",
                recovery_date="max_by(next_date, trade_date)",
            )
        )
    )
