"""Date expressions. Arrival times are truncated to UTC days and hours regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_micros(timestamp: str, interval_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {interval_micros}))"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros(timestamp, _MICROS_PER_DAY)} DIV {_MICROS_PER_DAY}))"
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_floor_micros(timestamp, _MICROS_PER_HOUR)})")


def through_utc_day(timestamp: str, end_date: date) -> Column:
    """Match timestamps through the end of ``end_date`` in UTC. A plain comparison allows predicate pushdown."""
    return F.expr(f"{timestamp} < TIMESTAMP '{end_date + timedelta(days=1)} 00:00:00Z'")


def between_dates(column: str, start_date: date, end_date: date) -> Column:
    """Match dates from ``start_date`` to ``end_date``, inclusive."""
    return F.expr(f"{column} >= DATE '{start_date}' AND {column} <= DATE '{end_date}'")


def date_literals(dates: Iterable[date | str]) -> str:
    """Format dates as a comma-separated list of SQL literals."""
    return ", ".join(f"DATE '{day}'" for day in dates)


def on_dates(column: str, dates: Iterable[date | str]) -> Column:
    """Match the given dates. They are inlined as literals to allow static partition pruning."""
    literals = date_literals(dates)
    return F.expr(f"{column} IN ({literals})" if literals else "false")
