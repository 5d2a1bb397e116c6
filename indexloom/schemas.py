"""Schemas for the landed inputs and the five tables maintained by the daily run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and their SQL types, merge key and partitioning.

    ``partition_by`` names a date column. It is set for tables that grow with the market, so that
    a merge rewrites only the affected date partitions.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


CONSTITUENTS = TableSpec(
    "constituents",
    {
        "symbol": "STRING",
        "run_date": "DATE",
        "security_name": "STRING",
        "headquarters": "STRING",
        "date_added": "STRING",
        "registry_id": "BIGINT",
        "founded": "STRING",
    },
)

COMPANY_SNAPSHOTS = TableSpec(
    "company_snapshots",
    {
        "fetch_id": "BIGINT",
        "ticker": "STRING",
        "run_date": "DATE",
        "fetched_at": "TIMESTAMP",
        "payload": "STRING",
    },
)

DAILY_QUOTES = TableSpec(
    "daily_quotes",
    {
        "quote_id": "BIGINT",
        "ticker": "STRING",
        "trade_date": "DATE",
        "open_price": "DOUBLE",
        "high_price": "DOUBLE",
        "low_price": "DOUBLE",
        "close_price": "DOUBLE",
        "adj_close": "DOUBLE",
        "volume": "BIGINT",
        "received_at": "TIMESTAMP",
    },
)

QUOTE_LINES = TableSpec(
    "quote_lines",
    {
        "line_id": "BIGINT",
        "file_name": "STRING",
        "line_no": "INT",
        "raw_line": "STRING",
    },
)

WIDE_QUOTES = TableSpec(
    "wide_quotes",
    {
        "download_id": "BIGINT",
        "trade_date": "DATE",
        "headers": "ARRAY<STRUCT<ticker STRING, field STRING>>",
        "cells": "ARRAY<DOUBLE>",
    },
)

MARKET_UPDATES = TableSpec(
    "market_updates",
    {
        "update_id": "BIGINT",
        "ticker": "STRING",
        "trade_date": "DATE",
        "price": "DOUBLE",
        "market_cap": "DOUBLE",
        "received_at": "TIMESTAMP",
    },
)

STOCKS = TableSpec(
    "stocks",
    {"ticker": "STRING", "company_name": "STRING", "sector": "STRING"},
    key=("ticker",),
)

MARKET_DATA = TableSpec(
    "market_data",
    {
        "ticker": "STRING",
        "trade_date": "DATE",
        "price": "DOUBLE",
        "market_cap": "DOUBLE",
    },
    key=("ticker", "trade_date"),
    partition_by="trade_date",
)

INDEX_VALUES = TableSpec(
    "index_values",
    {
        "trade_date": "DATE",
        "index_value": "DOUBLE",
        "daily_return": "DOUBLE",
        "daily_change": "DOUBLE",
        "cumulative_return": "DOUBLE",
    },
    key=("trade_date",),
)

DAILY_COMPOSITION = TableSpec(
    "daily_composition",
    {"trade_date": "DATE", "ticker": "STRING", "weight": "DOUBLE"},
    key=("trade_date", "ticker"),
)

COMPOSITION_CHANGES = TableSpec(
    "composition_changes",
    {"trade_date": "DATE", "added": "STRING", "removed": "STRING"},
    key=("trade_date",),
)

STORED_TABLES = (
    STOCKS,
    MARKET_DATA,
    INDEX_VALUES,
    DAILY_COMPOSITION,
    COMPOSITION_CHANGES,
)
