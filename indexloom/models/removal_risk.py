"""Predict the probability that a member is removed from the index within a few trading dates.

A member is removed when its market cap falls below that of the largest non-member. The features
are its margin over that stock, scaled by its own typical daily move, its rank, and its tenure.
Tenure matters because an erroneous market cap can put a stock in the index for a single day.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.defaults import INDEX_SIZE
from indexloom.operators.calendar import build_trading_calendar, with_calendar
from indexloom.operators.ranking import select_top_members
from indexloom.storage.scratch import materialize

HORIZON_DAYS = 5
FEATURES = ("safety", "places_left", "newness")

# A member's typical move is its rolling mean absolute move, shrunk towards a prior when observations are few.
_LOOKBACK_ROWS = 20
_PRIOR_MOVE = 0.015
_PRIOR_ROWS = 5
_MAX_MOVE = 0.1

_REGULARISATION = 0.001
_TOLERANCE = 1e-4


def build_removal_features(
    panel: DataFrame, size: int = INDEX_SIZE, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build point-in-time ``FEATURES`` (no look-ahead) and the label for each member and date.

    ``leaves`` is true if the member is out of the index on any of the next ``horizon`` dates. It becomes
    known on ``outcome_date``; both columns are null near the end of the panel.
    """
    calendar = build_trading_calendar(panel).selectExpr(
        "trade_date",
        "day_no",
        f"lead(trade_date, {horizon}) OVER (ORDER BY trade_date) AS outcome_date",
    )
    ticker_window = "PARTITION BY ticker ORDER BY day_no"
    lookback_window = f"OVER ({ticker_window} ROWS {_LOOKBACK_ROWS} PRECEDING)"
    total_move_expr = (
        f"coalesce(sum(move) {lookback_window}, 0) + {_PRIOR_MOVE}D * {_PRIOR_ROWS}"
    )
    typical_move_expr = (
        f"({total_move_expr}) / (count(move) {lookback_window} + {_PRIOR_ROWS})"
    )
    remains_member = (
        f"lead(day_no, {horizon}) OVER ({ticker_window}) <=> day_no + {horizon}"
    )
    return (
        with_calendar(select_top_members(panel, size + 1), calendar)
        .selectExpr("*", "ln(greatest(market_cap, 1D)) AS log_cap")
        .selectExpr(
            "*", "log_cap - min(log_cap) OVER (PARTITION BY trade_date) AS cushion"
        )
        .filter(f"cap_rank <= {size}")
        .selectExpr(
            "*", f"abs(log_cap - lag(log_cap) OVER ({ticker_window})) AS raw_move"
        )
        .selectExpr("*", f"IF(raw_move > {_MAX_MOVE}D, {_MAX_MOVE}D, raw_move) AS move")
        .selectExpr(
            "trade_date",
            "ticker",
            "outcome_date",
            f"IF(outcome_date IS NULL, NULL, NOT ({remains_member})) AS leaves",
            f"log1p(cushion / ({typical_move_expr})) AS safety",
            f"ln({size + 1} - cap_rank) AS places_left",
            f"1 / count(*) OVER ({ticker_window} RANGE {_LOOKBACK_ROWS} PRECEDING) AS newness",
        )
    )


def predict_removal_risk(
    panel: DataFrame, cutoff: date, size: int = INDEX_SIZE, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each member's predicted removal ``risk`` and actual outcome from ``cutoff`` onwards.

    A logistic regression is trained only on outcomes known before ``cutoff``. If the training set does
    not contain both classes, every member gets its Laplace-smoothed removal rate.
    """
    features = materialize(build_removal_features(panel, size, horizon))
    features = features.withColumn("features", array_to_vector(F.array(*FEATURES)))
    training = features.filter(f"outcome_date < DATE '{cutoff}'").selectExpr(
        "features", "double(leaves) AS label"
    )
    scored = features.filter(f"trade_date >= DATE '{cutoff}'")

    num_examples, num_positives = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).collect()[0]
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=_REGULARISATION, tol=_TOLERANCE).fit(
            training
        )
        scored = model.transform(scored).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = scored.withColumn(
            "risk", F.lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select("trade_date", "ticker", "leaves", "risk")
