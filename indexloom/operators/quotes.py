"""Deduplicate repeated and corrected quotes to one close per ticker and date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.defaults import WINDOW_DAYS
from indexloom.functions.columns import alias_columns
from indexloom.functions.dates import between_dates, through_utc_day
from indexloom.functions.numbers import is_finite, round_price
from indexloom.operators.keyed import get_latest_per_key
from indexloom.operators.skew import SKEW_ROW_THRESHOLD, split_skewed_keys

BAR_KEY = ("ticker", "trade_date")
DELIVERY_ORDER = ("received_at", "quote_id")


def is_usable() -> Column:
    """Return a predicate that is true for quotes with a ticker, a date and a finite close, and false otherwise."""
    has_required_fields = F.expr(
        "ticker IS NOT NULL AND trade_date IS NOT NULL AND close_price IS NOT NULL"
    )
    return has_required_fields & is_finite("close_price")


def filter_usable_quotes(quotes: DataFrame) -> DataFrame:
    """Select the key, ordering columns and close of usable quotes. Zero and negative closes are retained."""
    return quotes.filter(is_usable()).selectExpr(
        *BAR_KEY, *DELIVERY_ORDER, "close_price"
    )


def filter_quotes_as_of(
    quotes: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Filter to quotes for the ``days`` before ``as_of`` that were received by the end of that UTC day."""
    in_window = between_dates(
        "trade_date", as_of - timedelta(days=days), as_of - timedelta(days=1)
    )
    return quotes.filter(in_window).filter(through_utc_day("received_at", as_of))


def get_latest_closes(quotes: DataFrame) -> DataFrame:
    """Return the latest usable quote for each bar. A later missing close never overwrites a valid one."""
    return get_latest_per_key(filter_usable_quotes(quotes), BAR_KEY, DELIVERY_ORDER)


def with_price(closes: DataFrame) -> DataFrame:
    """Add ``price``, the close rounded to two decimal places."""
    return closes.withColumn("price", round_price("close_price"))


def _resolve_unskewed_versions(quotes: DataFrame) -> DataFrame:
    over_clause = (
        f"OVER (PARTITION BY {', '.join(BAR_KEY)} ORDER BY {', '.join(DELIVERY_ORDER)})"
    )
    return (
        quotes.selectExpr(
            "*",
            f"dense_rank() {over_clause} AS version",
            f"lead(quote_id) {over_clause} AS next_id",
        )
        .filter("next_id IS NULL")
        .selectExpr(*BAR_KEY, "quote_id", "close_price", "bigint(version) AS versions")
    )


def _resolve_skewed_versions(quotes: DataFrame) -> DataFrame:
    return (
        quotes.dropDuplicates([*BAR_KEY, "quote_id"])
        .groupBy(*BAR_KEY)
        .agg(
            *alias_columns(
                latest=f"max(struct({', '.join(DELIVERY_ORDER)}, close_price))",
                versions="count(*)",
            )
        )
        .selectExpr(*BAR_KEY, "latest.quote_id", "latest.close_price", "versions")
    )


def clean_quotes(
    quotes: DataFrame, crowded_rows: int = SKEW_ROW_THRESHOLD
) -> DataFrame:
    """Return each bar's latest close and price, with its count of distinct usable ``versions``.

    Unskewed keys need one shuffle. Skewed keys, such as a bar that is polled all day, need two,
    so that no single task processes all of a key's rows.
    """
    unskewed_quotes, skewed_quotes = split_skewed_keys(
        filter_usable_quotes(quotes), BAR_KEY, crowded_rows
    )
    bars = _resolve_unskewed_versions(unskewed_quotes)
    if skewed_quotes is not None:
        bars = bars.unionByName(_resolve_skewed_versions(skewed_quotes))
    return with_price(bars).selectExpr(
        *BAR_KEY, "quote_id", "close_price", "price", "versions"
    )
