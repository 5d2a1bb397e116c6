"""Weights and trades for a fund that tracks the index. Each window partition contains one date's members."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.defaults import INDEX_SIZE
from indexloom.operators.membership import get_member_transitions
from indexloom.operators.returns import compute_holding_returns

WEIGHT_CAP = 0.05


def rebalance_trades(
    panel: DataFrame, members: DataFrame, size: int = INDEX_SIZE
) -> DataFrame:
    """Compute the daily trades that rebalance drifted weights to equal weights. Missing returns count as 0."""
    weight = f"{1 / size}D"
    fund_growth = f"1 + {weight} * sum(price_return) OVER (PARTITION BY trade_date)"
    return (
        get_member_transitions(members)
        .join(compute_holding_returns(panel, members), ["trade_date", "ticker"], "left")
        .fillna({"price_return": 0.0})
        .selectExpr(
            "trade_date",
            "ticker",
            f"IF(was_member, try_divide({weight} * (1 + price_return), {fund_growth}), 0) AS drifted_weight",
            f"IF(is_member, {weight}, 0) AS target_weight",
        )
        .selectExpr("*", "target_weight - drifted_weight AS trade_weight")
    )


def capped_weights(members: DataFrame, ceiling: float = WEIGHT_CAP) -> DataFrame:
    """Compute market-cap weights capped at ``ceiling``, redistributing the excess proportionally.

    Only members with a positive market cap are included. No iteration is needed: for each member,
    assuming that exactly the larger members are capped gives a candidate scale factor for the rest.
    An incorrect cutoff underestimates the factor, so the maximum is the correct one. Dates with too
    few members to satisfy the limit fall back to equal weights.
    """
    per_date_window = "OVER (PARTITION BY trade_date)"
    ascending_cap_window = "OVER (PARTITION BY trade_date ORDER BY market_cap, ticker ROWS UNBOUNDED PRECEDING)"
    scale_factor = f"max((1 - {ceiling}D * (held - rest)) / rest_cap) {per_date_window}"
    return (
        members.filter("market_cap > 0")
        .selectExpr(
            "*",
            f"count(*) {per_date_window} AS held",
            f"market_cap / sum(market_cap) {per_date_window} AS raw_weight",
            f"count(*) {ascending_cap_window} AS rest",
            f"sum(market_cap) {ascending_cap_window} AS rest_cap",
        )
        .selectExpr(
            "trade_date",
            "ticker",
            "raw_weight",
            f"IF(held * {ceiling}D <= 1, 1 / held, least({ceiling}D, market_cap * {scale_factor})) AS capped_weight",
        )
    )
