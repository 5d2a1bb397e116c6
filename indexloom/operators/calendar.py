"""The trading calendar, derived from the distinct dates in a table.

It has at most one row per day, so it is safe to sort in a single partition, broadcast and collect.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.defaults import WINDOW_DAYS
from indexloom.functions.dates import between_dates, date_literals


def build_trading_calendar(rows: DataFrame) -> DataFrame:
    """Return each distinct ``trade_date`` with its 1-based ``day_no``, ``prev_date`` and ``next_date``."""
    return (
        rows.select("trade_date")
        .distinct()
        .selectExpr(
            "trade_date",
            "row_number() OVER (ORDER BY trade_date) AS day_no",
            "lag(trade_date) OVER (ORDER BY trade_date) AS prev_date",
            "lead(trade_date) OVER (ORDER BY trade_date) AS next_date",
        )
    )


def build_calendar_from_dates(spark: SparkSession, dates: Iterable[date]) -> DataFrame:
    """Build a trading calendar from the given dates."""
    dates_expr = f"CAST(array({date_literals(dates)}) AS ARRAY<DATE>)"
    return build_trading_calendar(
        spark.sql(f"SELECT explode({dates_expr}) AS trade_date")
    )


def join_by_date(rows: DataFrame, daily: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``daily`` on ``trade_date``. It is broadcast, so it must have few rows per date.

    The join key is the integer epoch day, which lets Spark use an array lookup instead of a hash
    table and is several times faster.
    """
    daily = F.broadcast(daily.withColumnRenamed("trade_date", "_day"))
    return rows.join(
        daily, F.expr("unix_date(trade_date) = unix_date(_day)"), how
    ).drop("_day")


def with_calendar(rows: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add ``day_no``, ``prev_date`` and ``next_date``. The calendar defaults to the dates in ``rows``."""
    return join_by_date(
        rows, build_trading_calendar(rows) if calendar is None else calendar
    )


def collect_distinct_dates(rows: DataFrame, column: str = "trade_date") -> list[date]:
    """Collect a column's distinct non-null dates in ascending order, for use as partition filters."""
    return sorted(day for (day,) in rows.selectExpr(column).distinct().collect() if day)


def get_window_start(as_of: date, days: int = WINDOW_DAYS) -> date:
    """Return the first day of a run's lookback window."""
    return as_of - timedelta(days=days)


def inclusive_date_range(start: date, end: date) -> list[date]:
    """Return every calendar day from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def filter_date_window(
    rows: DataFrame, as_of: date, days: int = WINDOW_DAYS, start: date | None = None
) -> DataFrame:
    """Filter to rows from ``start`` (by default ``days`` before ``as_of``) to ``as_of``, inclusive."""
    return rows.filter(
        between_dates("trade_date", start or get_window_start(as_of, days), as_of)
    )
