"""Maintain compact daily sketches of the quote feed for estimating ticker coverage over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.analytics.sketches import coverage_sketches, ticker_coverage
from indexloom.schemas import TableSpec
from indexloom.storage.warehouse import Warehouse

COVERAGE_SKETCHES = TableSpec(
    "coverage_sketches",
    {"trade_date": "DATE", "row_count": "BIGINT", "tickers": "BINARY"},
    key=("trade_date",),
)


def store_coverage(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Upsert a sketch for each date in ``quotes``, leaving other dates unchanged.

    ``quotes`` must contain all quotes for the dates it covers.
    """
    warehouse.table(COVERAGE_SKETCHES).upsert(coverage_sketches(quotes))


def read_coverage(warehouse: Warehouse) -> DataFrame:
    """Return quote counts and estimated distinct tickers per day, week and month, without scanning quotes."""
    return ticker_coverage(warehouse.table(COVERAGE_SKETCHES).read())
