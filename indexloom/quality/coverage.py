"""Ingest coverage checks that report why listed symbols are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.defaults import WINDOW_DAYS
from indexloom.functions.columns import alias_columns
from indexloom.functions.dates import utc_date
from indexloom.operators.calendar import join_by_date
from indexloom.operators.companies import with_usable_flag
from indexloom.operators.quotes import filter_usable_quotes
from indexloom.operators.universe import symbol_lists
from indexloom.sources.snapshots import parse_snapshots


def _count_quoted_days(
    quotes: DataFrame, constituents: DataFrame, window_days: int
) -> DataFrame:
    """For each run and ticker, count the dates in the run's window with a close received by the run date.

    Dates are encoded in a bitmap, so each task pre-aggregates a ticker's deliveries to one row per run.
    """
    # There is at most one run per day, so this has no more than window_days rows per calendar day.
    run_windows = (
        constituents.select("run_date")
        .distinct()
        .selectExpr(
            "run_date",
            f"explode(sequence(run_date - {window_days}, run_date - 1)) AS trade_date",
        )
    )
    return (
        join_by_date(
            filter_usable_quotes(quotes).withColumn(
                "received_date", utc_date("received_at")
            ),
            run_windows,
        )
        .filter("received_date <= run_date")
        .selectExpr("run_date", "ticker", "datediff(run_date, trade_date) AS age")
        .groupBy("run_date", "ticker", *alias_columns(word="age DIV 64"))
        .agg(*alias_columns(days="bit_count(bit_or(shiftleft(1L, age % 64)))"))
        .groupBy("run_date", "ticker")
        .agg(*alias_columns(quoted_days="sum(days)"))
    )


def compute_ingest_coverage(
    constituents: DataFrame,
    snapshots: DataFrame,
    quotes: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return each run's listed symbols with their ``quoted_days`` and the first ingest step they fail.

    ``status`` is 'rejected', 'no_snapshot', 'failed_lookup', 'no_cap', 'no_quotes' or 'ok'.
    """
    join_keys = ["run_date", "ticker"]
    attempted_lookups = (
        snapshots.select(*join_keys).distinct().selectExpr("*", "true AS asked")
    )
    parsed_snapshots = with_usable_flag(parse_snapshots(snapshots, ["market_cap"]))
    successful_lookups = parsed_snapshots.groupBy(*join_keys).agg(
        *alias_columns(has_cap="bool_or(usable)")
    )
    status_expr = """CASE WHEN NOT accepted THEN 'rejected'
                     WHEN asked IS NULL THEN 'no_snapshot'
                     WHEN has_cap IS NULL THEN 'failed_lookup'
                     WHEN NOT has_cap THEN 'no_cap'
                     WHEN quoted_days IS NULL THEN 'no_quotes'
                     ELSE 'ok' END"""
    return (
        symbol_lists(constituents)
        .withColumnRenamed("symbol", "ticker")
        .join(attempted_lookups, join_keys, "left")
        .join(successful_lookups, join_keys, "left")
        .join(_count_quoted_days(quotes, constituents, window_days), join_keys, "left")
        .selectExpr(
            "run_date",
            "ticker AS symbol",
            f"{status_expr} AS status",
            "coalesce(quoted_days, 0) AS quoted_days",
        )
    )
