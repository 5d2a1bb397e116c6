"""Forecast each stock's volatility for the next month.

A single bad tick or stock split inflates a month's volatility but has no predictive value. The model
therefore uses jump-filtered volatility (the ``calm`` column). It regresses the log of each month's
value on the logs of the previous month's value and the long-run value over all earlier months.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns
from indexloom.operators.returns import compute_daily_returns
from indexloom.storage.scratch import materialize

MIN_RETURNS = 10
JUMP_THRESHOLD = 0.25

# Added before taking logs to keep the result finite for months with zero volatility.
_VOLATILITY_FLOOR = 0.001
_REGULARISATION = 0.001

# Cap on log-scale predictions to prevent overflow in exp().
_MAX_LOG_VALUE = 700


def compute_monthly_volatility(
    panel: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute raw ``volatility`` and jump-filtered ``calm`` for each ticker and ``month`` with enough returns."""
    filtered_vol_expr = f"coalesce(stddev_pop(price_return) FILTER (WHERE abs(price_return) <= {JUMP_THRESHOLD}D), {JUMP_THRESHOLD}D)"
    return (
        compute_daily_returns(panel)
        .groupBy("ticker", *alias_columns(month="trunc(trade_date, 'month')"))
        .agg(
            *alias_columns(
                returns="count(*)",
                volatility="stddev_pop(price_return)",
                calm=filtered_vol_expr,
            )
        )
        .filter(f"returns >= {min_returns}")
    )


def volatility_forecast(
    panel: DataFrame, month: date, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Forecast volatility in ``month`` for every ticker that has a volatility in the previous month.

    The model is trained only on earlier months. ``actual_volatility`` is the realised value, if known.
    With no training examples, the forecast falls back to the ticker's long-run jump-filtered volatility.
    """
    target_month = f"DATE '{month.replace(day=1)}'"
    ticker_window = "OVER (PARTITION BY ticker ORDER BY month)"
    has_next_month = f"lead(month) {ticker_window} = add_months(month, 1)"
    history = materialize(
        compute_monthly_volatility(
            panel.filter(f"trade_date < add_months({target_month}, 1)"), min_returns
        )
        .selectExpr(
            "*",
            f"sqrt(sum(returns * calm * calm) {ticker_window} / sum(returns) {ticker_window}) AS long_run",
            f"IF({has_next_month}, lead(calm) {ticker_window}, NULL) AS next_calm",
            f"IF({has_next_month}, lead(volatility) {ticker_window}, NULL) AS next_volatility",
        )
        .filter(f"month < {target_month}")
    ).withColumn(
        "features",
        array_to_vector(
            F.expr(
                f"array(ln(calm + {_VOLATILITY_FLOOR}D), ln(long_run + {_VOLATILITY_FLOOR}D))"
            )
        ),
    )

    previous_month = f"add_months({target_month}, -1)"
    training = history.filter(f"month < {previous_month} AND next_calm IS NOT NULL")
    latest = history.filter(f"month = {previous_month}")
    forecast_expr = "long_run"
    if not training.isEmpty():
        examples = training.selectExpr(
            "features", f"ln(next_calm + {_VOLATILITY_FLOOR}D) AS label"
        )
        model = LinearRegression(solver="normal", regParam=_REGULARISATION).fit(
            examples
        )
        latest = model.transform(latest)
        forecast_expr = f"greatest(exp(least(prediction, {_MAX_LOG_VALUE}D)) - {_VOLATILITY_FLOOR}D, 0D)"
    return latest.selectExpr(
        "ticker",
        "volatility AS previous_volatility",
        "next_volatility AS actual_volatility",
        f"{forecast_expr} AS predicted_volatility",
    )
