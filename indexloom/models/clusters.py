"""Cluster stocks into peer groups by return, risk and size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns
from indexloom.functions.numbers import clamp
from indexloom.operators.returns import compute_daily_returns
from indexloom.storage.scratch import materialize

NUM_CLUSTERS = 8
MIN_RETURNS = 20
RETURN_LIMIT = 0.2
CLUSTER_FEATURES = ("mean_return", "volatility", "log_cap")

# K-means converges once no centroid moves by more than this many standard deviations.
_KMEANS_TOLERANCE = 0.005
_MAX_ITERATIONS = 200


def compute_ticker_features(
    panel: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute the mean and volatility of each ticker's clamped returns, and the log of its mean positive market cap."""
    return_stats = (
        compute_daily_returns(panel)
        .withColumn("move", clamp("price_return", RETURN_LIMIT))
        .groupBy("ticker")
        .agg(
            *alias_columns(
                returns="count(*)",
                mean_return="avg(move)",
                volatility="stddev_pop(move)",
            )
        )
        .filter(f"returns >= {min_returns}")
    )
    log_caps = (
        panel.filter("market_cap > 0")
        .groupBy("ticker")
        .agg(*alias_columns(log_cap="ln(avg(market_cap))"))
    )
    return return_stats.join(log_caps, "ticker").select("ticker", *CLUSTER_FEATURES)


def ticker_clusters(
    panel: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    min_returns: int = MIN_RETURNS,
    seed: int = 0,
) -> DataFrame:
    """Return each ticker's features and a ``cluster_id`` assigned by k-means on the standardized features."""
    features = materialize(compute_ticker_features(panel, min_returns))
    num_tickers, *moments = features.selectExpr(
        "count(*)",
        *(f"array(avg({name}), stddev_pop({name}))" for name in CLUSTER_FEATURES),
    ).collect()[0]
    if num_tickers < 2:
        return features.withColumn("cluster_id", F.lit(0))

    z_scores = [
        f"({name} - {mean}D) / {stddev}D" if stddev else "0D"
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, moments)
    ]
    vectors = features.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    )
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        tol=_KMEANS_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster_id",
    )
    return k_means.fit(vectors).transform(vectors).drop("features")
