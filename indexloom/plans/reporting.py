"""Queries for the report sheets, the summary and the numeric value of each summary metric."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexloom.functions.columns import alias_columns
from indexloom.functions.numbers import round_price
from indexloom.jobs.report import report_sheets, run_report
from indexloom.operators import metrics
from indexloom.operators.calendar import filter_date_window
from indexloom.operators.index import index_series
from indexloom.plans.index import composition_changes, daily_composition
from indexloom.plans.inputs import (
    LAST_INDEX_RUN,
    create_indexed_warehouse,
    read_members,
    read_panel,
)
from indexloom.storage.report import SHEETS, read_report


def _compute_index_values(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return index_series(filter_date_window(read_panel(spark, data_dir), as_of))


def _compute_performance(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return metrics.compute_performance_metrics(
        _compute_index_values(spark, data_dir, as_of)
    )


def summary_metrics(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Compute the twelve labelled summary metrics from the index and composition job outputs."""
    return report_sheets(create_indexed_warehouse(spark, data_dir, as_of))[
        "summary_metrics"
    ]


def report_export(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Export the four report sheets and read them back with each row's position."""
    warehouse = create_indexed_warehouse(spark, data_dir, as_of)
    location = f"{warehouse.location}/report"
    run_report(warehouse, location)
    return read_report(spark, location)


def report_index_performance(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Return the report sheet of index levels and returns, ordered by date."""
    return SHEETS["index_performance"].arrange(
        _compute_index_values(spark, data_dir, as_of)
    )


def report_daily_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sheet of index members, ordered by date and ticker."""
    return SHEETS["daily_composition"].arrange(daily_composition(spark, data_dir))


def report_composition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sheet of additions and removals, ordered by date."""
    return SHEETS["composition_changes"].arrange(composition_changes(spark, data_dir))


def total_trading_days(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Count the trading days in a run's index series."""
    return _compute_performance(spark, data_dir, as_of).select("trading_days")


def total_return(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Compute the index return over a run's window, in percent."""
    return _compute_performance(spark, data_dir, as_of).select("total_return")


def average_daily_return(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Compute the mean of a run's daily returns, in percent."""
    return _compute_performance(spark, data_dir, as_of).select("average_return")


def volatility(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Compute the population standard deviation of a run's daily returns, in percent."""
    return _compute_performance(spark, data_dir, as_of).select("volatility")


def best_day(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Find a run's highest daily return and its date. The result is empty if there are no returns."""
    performance = _compute_performance(spark, data_dir, as_of)
    return performance.selectExpr(
        "best_day AS trade_date", "best_return AS daily_return"
    ).dropna()


def worst_day(
    spark: SparkSession, data_dir: str, as_of: date = LAST_INDEX_RUN
) -> DataFrame:
    """Find a run's lowest daily return and its date. The result is empty if there are no returns."""
    performance = _compute_performance(spark, data_dir, as_of)
    return performance.selectExpr(
        "worst_day AS trade_date", "worst_return AS daily_return"
    ).dropna()


def total_change_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates with at least one index addition or removal."""
    return metrics.compute_turnover_metrics(
        composition_changes(spark, data_dir)
    ).select("change_days")


def average_ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean additions plus removals per date to two decimals, including dates with no changes."""
    turnover = metrics.compute_turnover_metrics(composition_changes(spark, data_dir))
    return turnover.select(
        *alias_columns(average_changes=round_price("coalesce(average_changes, 0)"))
    )


def composition_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates with at least one index member."""
    return metrics.count_composition_days(daily_composition(spark, data_dir))


def stable_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five tickers that are index members on every date."""
    return metrics.get_stable_members(read_members(spark, data_dir))


def removal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count index removals per stock."""
    return metrics.count_removals(composition_changes(spark, data_dir))


def most_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stocks removed from the index most often."""
    return metrics.get_most_removed(composition_changes(spark, data_dir))
