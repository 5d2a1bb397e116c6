"""Data quality queries for the quote feed, the symbol lists and the stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexloom.jobs.screening import QUARANTINED_QUOTES, screen_quotes
from indexloom.plans.inputs import (
    read_panel_and_members,
    read_panel,
    create_scratch_warehouse,
)
from indexloom.quality import coverage, jumps, panel, quotes
from indexloom.schemas import (
    COMPANY_SNAPSHOTS,
    CONSTITUENTS,
    DAILY_QUOTES,
    MARKET_UPDATES,
)
from indexloom.sources.landed import read_landed


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed symbol can be priced in each ingest run, or why it is dropped."""
    inputs = (
        read_landed(spark, data_dir, spec)
        for spec in (CONSTITUENTS, COMPANY_SNAPSHOTS, DAILY_QUOTES)
    )
    return coverage.compute_ingest_coverage(*inputs)


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate quotes and return the quarantined records with their rule violations."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    screen_quotes(warehouse, read_landed(spark, data_dir, DAILY_QUOTES))
    return (
        warehouse.table(QUARANTINED_QUOTES)
        .read()
        .select("quote_id", "ticker", "trade_date", "reasons")
    )


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes revised between deliveries, with the revision count and largest change."""
    return quotes.quote_revisions(read_landed(spark, data_dir, DAILY_QUOTES))


def panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between stored prices and the latest delivered closes."""
    return panel.reconcile_panel(
        read_panel(spark, data_dir), read_landed(spark, data_dir, DAILY_QUOTES)
    )


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading dates on which a stock has no price."""
    return panel.find_panel_gaps(read_panel(spark, data_dir))


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices unchanged for five or more trading days, and report whether the index used them."""
    return panel.find_stale_prices(*read_panel_and_members(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-sectional outliers in daily returns, such as bad ticks and unadjusted splits."""
    return panel.find_return_outliers(read_panel(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each large price jump as a split, a bad tick, a real move or unconfirmed."""
    return jumps.price_jumps(read_panel(spark, data_dir))


def repaired_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with bad ticks set to null and prices adjusted for splits."""
    return jumps.repaired_panel(read_panel(spark, data_dir))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how pending updates would change each date's rows, index level and members."""
    return panel.compute_restatement_impact(
        read_panel(spark, data_dir), read_landed(spark, data_dir, MARKET_UPDATES)
    )
