"""Streaming queries that process all available landed data and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexloom.jobs.daily import member_counts
from indexloom.plans.inputs import create_scratch_warehouse
from indexloom.schemas import (
    COMPANY_SNAPSHOTS,
    DAILY_QUOTES,
    MARKET_DATA,
    MARKET_UPDATES,
)
from indexloom.sources.landed import stream_landed
from indexloom.streaming.closes import (
    CLOSES,
    PRICE_ALERTS,
    start_price_alerts,
    start_quote_ingest,
)
from indexloom.streaming.composition import start_composition_changes
from indexloom.streaming.feed_health import FEED_HEALTH, start_feed_health
from indexloom.streaming.index import refresh_index, start_index_refresh
from indexloom.streaming.market_caps import get_current_market_caps, start_market_caps


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quote stream and return the latest close for each bar."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_quote_ingest(
        warehouse, stream_landed(spark, data_dir, DAILY_QUOTES)
    ).awaitTermination()
    return warehouse.table(CLOSES).read().drop("received_at")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price moves over 10%, excluding those retracted by a correction."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_price_alerts(
        warehouse, stream_landed(spark, data_dir, DAILY_QUOTES)
    ).awaitTermination()
    return warehouse.table(PRICE_ALERTS).read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, duplicate, unusable and late records in the quote feed."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_feed_health(
        warehouse, stream_landed(spark, data_dir, DAILY_QUOTES)
    ).awaitTermination()
    return warehouse.table(FEED_HEALTH).read()


def stream_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's current market cap and the live top 100 from the quote and snapshot streams."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    quotes = stream_landed(spark, data_dir, DAILY_QUOTES)
    snapshots = stream_landed(spark, data_dir, COMPANY_SNAPSHOTS)
    start_market_caps(warehouse, quotes, snapshots).awaitTermination()
    return get_current_market_caps(warehouse)


def stream_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pending updates into the panel and return the refreshed index."""
    warehouse = create_scratch_warehouse(spark, data_dir, MARKET_DATA)
    start_index_refresh(
        warehouse, stream_landed(spark, data_dir, MARKET_UPDATES)
    ).awaitTermination()
    # This is a no-op if the stream processed at least one micro-batch.
    refresh_index(warehouse)
    return warehouse.index_values.read()


def stream_composition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream panel rows and return each date's member count, additions and removals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_composition_changes(
        warehouse, stream_landed(spark, data_dir, MARKET_DATA)
    ).awaitTermination()
    return member_counts(warehouse).join(
        warehouse.composition_changes.read(), "trade_date"
    )
