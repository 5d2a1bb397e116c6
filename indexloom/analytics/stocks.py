"""Per-stock return and risk metrics. Each function shuffles the panel at most once, by ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.analytics.variants import compounded_mean_returns, equal_weight_returns
from indexloom.defaults import WINDOW_DAYS
from indexloom.functions.columns import alias_columns
from indexloom.operators.calendar import join_by_date, build_trading_calendar
from indexloom.operators.returns import (
    BY_TICKER,
    compute_daily_returns,
    compute_holding_returns,
    compute_price_returns,
)
from indexloom.storage.scratch import materialize

MIN_PAIRED_DAYS = 20


def ticker_performance(panel: DataFrame) -> DataFrame:
    """Compute each stock's total and mean return, volatility, best and worst day, and maximum drawdown."""
    full_history_window = (
        f"OVER ({BY_TICKER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        compute_price_returns(panel)
        .selectExpr(
            "*",
            f"max(price) OVER ({BY_TICKER} ROWS UNBOUNDED PRECEDING) AS peak",
            f"max(price_return) {full_history_window} AS best_return",
            f"min(price_return) {full_history_window} AS worst_return",
        )
        .groupBy("ticker")
        .agg(
            *alias_columns(
                priced_days="count(*)",
                total_return="max_by(price, trade_date) / min_by(price, trade_date) - 1",
                average_return="avg(price_return)",
                volatility="stddev_pop(price_return)",
                best_day="min(trade_date) FILTER (WHERE price_return = best_return)",
                worst_day="min(trade_date) FILTER (WHERE price_return = worst_return)",
                max_drawdown="max(1 - price / peak)",
            )
        )
    )


def rolling_volatility(panel: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Compute the count, mean and population standard deviation of each stock's trailing returns."""
    trailing_window = f"OVER ({BY_TICKER} RANGE {window_days} PRECEDING)"
    return compute_daily_returns(panel).selectExpr(
        "ticker",
        "trade_date",
        f"count(*) {trailing_window} AS return_count",
        f"avg(price_return) {trailing_window} AS mean_return",
        f"stddev_pop(price_return) {trailing_window} AS volatility",
    )


def ticker_beta(
    panel: DataFrame, members: DataFrame, min_days: int = MIN_PAIRED_DAYS
) -> DataFrame:
    """Regress each stock's returns on the equal-weighted index returns using ordinary least squares.

    ``beta`` and ``alpha`` are null if the index returns are constant, and ``correlation`` is null
    if either series is constant.
    """
    covariance = "covar_pop(price_return, index_return)"
    beta = f"try_divide({covariance}, var_pop(index_return))"
    return (
        compute_daily_returns(panel, build_trading_calendar(members))
        .transform(join_by_date, equal_weight_returns(panel, members))
        .groupBy("ticker")
        .agg(
            *alias_columns(
                paired_days="count(*)",
                beta=beta,
                alpha=f"avg(price_return) - {beta} * avg(index_return)",
                correlation=f"try_divide({covariance}, sqrt(var_pop(index_return) * var_pop(price_return)))",
            )
        )
        .filter(f"paired_days >= {min_days}")
    )


def member_contributions(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each holding's contribution to the return and risk of the equal-weighted index.

    ``return_points`` sums to the change in index level. ``risk_share`` is the covariance of the holding's weighted
    return with the index, divided by the index variance. It sums to 1, or is null if the index return is constant.
    """
    holding_returns = materialize(compute_holding_returns(panel, members))
    daily_stats = (
        compounded_mean_returns(holding_returns, build_trading_calendar(members))
        .selectExpr(
            "*", "lag(index_level) OVER (ORDER BY trade_date) AS previous_level"
        )
        .selectExpr("*", "index_return - avg(index_return) OVER () AS deviation")
        .selectExpr(
            "*",
            "IF(min(deviation) OVER () < max(deviation) OVER (), sum(pow(deviation, 2)) OVER (), NULL) AS squares",
        )
    )
    # Deviations sum to 0 over all dates, so dates on which a stock is not held can be omitted.
    return (
        join_by_date(holding_returns, daily_stats)
        .groupBy("ticker")
        .agg(
            *alias_columns(
                held_days="count(*)",
                return_points="sum(price_return / held_count * previous_level)",
                risk_share="sum(try_divide(price_return / held_count * deviation, squares))",
            )
        )
    )
