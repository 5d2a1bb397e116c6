"""Queries that analyse the index, its variants, its members and the whole market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexloom.analytics import (
    issuers,
    liquidity,
    market,
    performance,
    sectors,
    sketches,
    stocks,
    turnover,
    variants,
    weights,
)
from indexloom.jobs.coverage import store_coverage, read_coverage
from indexloom.operators.companies import with_sector
from indexloom.operators.ranking import select_top_members
from indexloom.plans.index import index_level
from indexloom.plans.inputs import (
    read_panel_and_members,
    read_members,
    read_panel,
    create_scratch_warehouse,
)
from indexloom.schemas import COMPANY_SNAPSHOTS, CONSTITUENTS, DAILY_QUOTES
from indexloom.sources.landed import read_landed


def equal_weight_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an index of equally weighted member returns, rebalanced daily."""
    return variants.equal_weight_return_index(*read_panel_and_members(spark, data_dir))


def divisor_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price-weighted index with a divisor that offsets membership changes."""
    return variants.divisor_index(*read_panel_and_members(spark, data_dir))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cap-weighted benchmarks for the members and for the whole market."""
    return variants.cap_weighted_index(*read_panel_and_members(spark, data_dir))


def monthly_rebalanced_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index with monthly reconstitution and equal-weight rebalancing."""
    return variants.monthly_rebalanced_index(*read_panel_and_members(spark, data_dir))


def index_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns and turnover for indices of 10 to 3,000 members."""
    return variants.index_size_sweep(read_panel(spark, data_dir))


def gap_filled_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index level after filling gaps of up to five trading days."""
    return variants.gap_filled_index(read_panel(spark, data_dir))


def sector_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index separately for each sector."""
    snapshots = read_landed(spark, data_dir, COMPANY_SNAPSHOTS)
    return sectors.sector_indices(with_sector(read_panel(spark, data_dir), snapshots))


def sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the index's daily sector weights with each sector's share of the market."""
    panel, members = read_panel_and_members(spark, data_dir)
    return sectors.sector_weights(
        with_sector(panel, read_landed(spark, data_dir, COMPANY_SNAPSHOTS)), members
    )


def membership_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each addition and removal with its cause: a rank change or missing data."""
    return turnover.membership_events(*read_panel_and_members(spark, data_dir))


def member_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise presence, additions and removals for every current or former member."""
    return turnover.member_turnover(read_members(spark, data_dir))


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous membership periods and the price change over each."""
    return turnover.membership_spells(read_members(spark, data_dir))


def membership_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-relative returns in the days around index additions and removals."""
    return turnover.membership_event_returns(*read_panel_and_members(spark, data_dir))


def buffered_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select members using a rank buffer that favours existing members."""
    return turnover.buffered_membership(read_panel(spark, data_dir))


def rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily trades needed to rebalance a fund to equal weights."""
    return weights.rebalance_trades(*read_panel_and_members(spark, data_dir))


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-cap weights, capped at 5% per member."""
    return weights.capped_weights(select_top_members(read_panel(spark, data_dir)))


def level_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each daily change in the index level to price and membership changes."""
    return performance.level_change_attribution(read_members(spark, data_dir))


def rolling_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day performance metrics for every possible run date."""
    return performance.rolling_window_summary(index_level(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index drawdown with its depth and recovery."""
    return performance.drawdown_episodes(index_level(spark, data_dir))


def ticker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's returns, volatility, best and worst day, and maximum drawdown."""
    return stocks.ticker_performance(read_panel(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's trailing 30-day mean return and volatility."""
    return stocks.rolling_volatility(read_panel(spark, data_dir))


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta to the equally weighted index."""
    return stocks.ticker_beta(*read_panel_and_members(spark, data_dir))


def member_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's contribution to the equally weighted index's return and risk."""
    return stocks.member_contributions(*read_panel_and_members(spark, data_dir))


def liquidity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's typical traded value, by month, with the position an index fund would hold."""
    return liquidity.liquidity_screen(
        read_landed(spark, data_dir, DAILY_QUOTES), read_members(spark, data_dir)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners, and 30-day highs and lows for each date."""
    return market.market_breadth(read_panel(spark, data_dir))


def size_decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-cap decile transitions between consecutive month ends."""
    return market.size_decile_migration(read_panel(spark, data_dir))


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols by issuer across share classes, renames and takeovers."""
    return issuers.issuer_groups(read_landed(spark, data_dir, CONSTITUENTS))


def issuer_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each date's 100 largest stocks, with at most one per issuer."""
    return issuers.issuer_members(
        read_panel(spark, data_dir), issuer_groups(spark, data_dir)
    )


def approx_cap_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market-cap percentiles for each date."""
    return sketches.cap_breakpoints(read_panel(spark, data_dir))


def approx_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers quoted per day, week and month from stored daily sketches."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    store_coverage(warehouse, read_landed(spark, data_dir, DAILY_QUOTES))
    return read_coverage(warehouse)


def heavy_quote_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter tickers in the quote feed."""
    return sketches.heavy_hitter_tickers(read_landed(spark, data_dir, DAILY_QUOTES))
