"""Queries for stock similarity search and model training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexloom.models import (
    clusters,
    factors,
    peers,
    removal_risk,
    sectors,
    twins,
    volatility,
)
from indexloom.plans.inputs import read_panel
from indexloom.schemas import COMPANY_SNAPSHOTS
from indexloom.sources.landed import read_landed

RISK_CUTOFF = date(2024, 5, 1)
FORECAST_MONTH = date(2024, 6, 1)


def member_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five stocks with the most similar returns to each current index member."""
    return peers.member_peers(read_panel(spark, data_dir))


def twin_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with near-identical returns, such as share classes of the same company."""
    return twins.twin_listings(read_panel(spark, data_dir))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loadings on the top three common factors in daily returns."""
    return factors.return_factors(read_panel(spark, data_dir))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into eight peer groups by return, risk and size."""
    return clusters.ticker_clusters(read_panel(spark, data_dir))


def removal_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict each member's probability of removal from the index within five trading days."""
    return removal_risk.predict_removal_risk(read_panel(spark, data_dir), cutoff)


def volatility_forecast(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast each stock's volatility for ``month`` using a model trained on prior months."""
    return volatility.volatility_forecast(read_panel(spark, data_dir), month)


def sector_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its business description."""
    return sectors.impute_sectors(read_landed(spark, data_dir, COMPANY_SNAPSHOTS))
