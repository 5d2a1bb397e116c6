"""Queries that load landed inputs and derive companies, closing prices and market caps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexloom.jobs.company_history import COMPANY_HISTORY, store_company_history
from indexloom.jobs.ingest import closes_of_run, listed_companies
from indexloom.jobs.screening import load_quote_archive
from indexloom.operators import companies, market_caps, quotes, ranking, universe
from indexloom.plans.inputs import LAST_INGEST_RUN, create_scratch_warehouse
from indexloom.schemas import (
    COMPANY_SNAPSHOTS,
    CONSTITUENTS,
    DAILY_QUOTES,
    QUOTE_LINES,
    STOCKS,
    WIDE_QUOTES,
)
from indexloom.sources.landed import read_landed
from indexloom.sources.snapshots import parse_snapshots
from indexloom.sources.wide_quotes import unpivot_downloads

ARCHIVE_START = date(2023, 11, 29)
ARCHIVE_END = date(2023, 12, 29)


def _read_latest_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.get_latest_closes(read_landed(spark, data_dir, DAILY_QUOTES))


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, sector and market cap from each successful company lookup."""
    return companies.with_usable_flag(
        parse_snapshots(read_landed(spark, data_dir, COMPANY_SNAPSHOTS)).distinct()
    )


def valid_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company snapshots with a non-null, non-zero market cap."""
    return companies.get_valid_snapshots(
        parse_snapshots(read_landed(spark, data_dir, COMPANY_SNAPSHOTS))
    ).distinct()


def universe_restrict(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INGEST_RUN
) -> DataFrame:
    """Return a run's pricing universe: companies on its symbol list that have a market cap."""
    return listed_companies(spark, data_dir, as_of)


def snapshot_top_n(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INGEST_RUN
) -> DataFrame:
    """Return the names and sectors of a run's top 100 companies by market cap."""
    return ranking.get_largest_companies(
        listed_companies(spark, data_dir, as_of)
    ).select(*STOCKS.columns)


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols added to or removed from the symbol list between consecutive runs."""
    return universe.universe_changes(read_landed(spark, data_dir, CONSTITUENTS))


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the effective-dated history of each company's name and sector."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    store_company_history(warehouse, read_landed(spark, data_dir, COMPANY_SNAPSHOTS))
    return warehouse.table(COMPANY_HISTORY).read()


def quotes_load(
    spark: SparkSession,
    data_dir: str,
    start: date = ARCHIVE_START,
    end: date = ARCHIVE_END,
) -> DataFrame:
    """Load the quote archive and return the load status of each line."""
    lines = read_landed(spark, data_dir, QUOTE_LINES)
    constituents = read_landed(spark, data_dir, CONSTITUENTS)
    return load_quote_archive(
        create_scratch_warehouse(spark, data_dir), lines, constituents, start, end
    )


def quotes_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot multi-ticker downloads into one close per ticker and date."""
    return unpivot_downloads(read_landed(spark, data_dir, WIDE_QUOTES))


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's latest usable close, rounded price and version count."""
    return quotes.clean_quotes(read_landed(spark, data_dir, DAILY_QUOTES))


def last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close for each ticker."""
    return market_caps.last_closes(read_landed(spark, data_dir, DAILY_QUOTES))


def implied_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return share counts implied by the latest market cap and close, alongside the reported counts."""
    latest_caps = companies.get_latest_market_caps(
        read_landed(spark, data_dir, COMPANY_SNAPSHOTS), also=["reported_shares"]
    )
    return market_caps.implied_shares(
        read_landed(spark, data_dir, DAILY_QUOTES), latest_caps
    )


def quotes_with_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed company's closes with its implied share count."""
    return market_caps.closes_with_shares(
        _read_latest_closes(spark, data_dir), listed_companies(spark, data_dir, None)
    )


def daily_market_cap(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INGEST_RUN
) -> DataFrame:
    """Compute daily prices and market caps for a run's window without storing them."""
    closes = closes_of_run(spark, data_dir, as_of)
    return market_caps.daily_market_caps(
        closes, listed_companies(spark, data_dir, as_of)
    )


def point_in_time_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market caps from the snapshot effective on each date, so history is never restated."""
    run_caps = companies.get_latest_market_caps(
        read_landed(spark, data_dir, COMPANY_SNAPSHOTS), per=["ticker", "run_date"]
    )
    return market_caps.point_in_time_market_caps(
        _read_latest_closes(spark, data_dir), run_caps
    )
