"""Queries for the index level, returns and members, computed directly from the panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexloom.operators import calendar, index, membership
from indexloom.operators.ranking import select_top_members
from indexloom.plans.inputs import LAST_INDEX_RUN, read_members, read_panel


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index level and its daily and cumulative returns over the full history."""
    return index.index_series(read_panel(spark, data_dir))


def index_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index level as the mean member price on each date."""
    return index.compute_index_levels(select_top_members(read_panel(spark, data_dir)))


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in index level from the previous date, in percent."""
    return index_series(spark, data_dir).select(
        "trade_date", "index_value", "daily_return"
    )


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in index level from the previous date, in points."""
    return index_series(spark, data_dir).select(
        "trade_date", "index_value", "daily_change"
    )


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in index level since the first date, in percent."""
    return index_series(spark, data_dir).select(
        "trade_date", "index_value", "cumulative_return"
    )


def date_window(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Return the panel rows in an index run's 30-day lookback window, up to and including ``as_of``."""
    return calendar.filter_date_window(read_panel(spark, data_dir), as_of)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's trading dates, numbered chronologically."""
    return calendar.build_trading_calendar(read_panel(spark, data_dir)).select(
        "trade_date", "day_no"
    )


def previous_trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous trading date for each panel date after the first."""
    return (
        calendar.build_trading_calendar(read_panel(spark, data_dir))
        .filter("day_no > 1")
        .select("trade_date", "prev_date")
    )


def daily_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's 100 largest stocks with their rank and weight."""
    members = select_top_members(read_panel(spark, data_dir))
    return membership.with_weight(
        members.select("trade_date", "ticker", "cap_rank", "price", "market_cap")
    )


def daily_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's members and their equal weights."""
    return membership.daily_composition(select_top_members(read_panel(spark, data_dir)))


def previous_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous trading date's members for each date."""
    return membership.get_previous_members(read_members(spark, data_dir))


def members_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks added to the index on each date."""
    return membership.get_added_members(read_members(spark, data_dir))


def members_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks removed from the index on each date."""
    return membership.get_removed_members(read_members(spark, data_dir))


def composition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's additions and removals as two comma-separated lists."""
    return membership.composition_changes(read_members(spark, data_dir))
