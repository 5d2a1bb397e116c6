"""Build the panel and the index from all landed data, without a date window."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from indexloom.defaults import INDEX_SIZE
from indexloom.jobs.closes import FEED_ONLY, QUOTE_SOURCES, landed_closes
from indexloom.jobs.ingest import listed_companies, listed_symbols
from indexloom.operators.calendar import collect_distinct_dates
from indexloom.operators.index import index_series
from indexloom.operators.keyed import upsert
from indexloom.operators.market_caps import daily_market_caps
from indexloom.schemas import MARKET_DATA
from indexloom.storage.scratch import materialize
from indexloom.storage.warehouse import Warehouse


def _build_full_history(
    warehouse: Warehouse,
    data_dir: str,
    sources: Sequence[str],
    symbol_lists: str | None,
) -> DataFrame:
    """Build panel rows from all runs and closing prices, each tagged with the ``source`` of its price."""
    constituents = listed_symbols(warehouse.spark, data_dir, symbol_lists)
    companies = listed_companies(warehouse.spark, data_dir, None, constituents)
    return daily_market_caps(
        landed_closes(warehouse, data_dir, constituents, sources),
        companies,
        carry=["source"],
    )


def run_backfill(
    warehouse: Warehouse,
    data_dir: str,
    size: int = INDEX_SIZE,
    sources: Sequence[str] = FEED_ONLY,
    symbol_lists: str | None = None,
) -> None:
    """Overwrite ``market_data`` and ``index_values`` using all runs and quotes, without a date window."""
    warehouse.create_tables()
    warehouse.market_data.overwrite(
        _build_full_history(warehouse, data_dir, sources, symbol_lists)
    )
    commit_metadata = warehouse.index_values.backlog(
        warehouse.market_data, size=size
    ).note
    warehouse.index_values.overwrite(
        index_series(warehouse.market_data.read(), size), commit_metadata
    )


def merge_history(
    warehouse: Warehouse,
    data_dir: str,
    size: int = INDEX_SIZE,
    sources: Sequence[str] = QUOTE_SOURCES,
    symbol_lists: str | None = None,
) -> DataFrame:
    """Upsert all closing prices from the selected sources into ``market_data`` and recompute the full index.

    Unlike a backfill, this preserves stored rows that are absent from every source. Returns the upserted rows
    with their ``source``. A ticker's share count is derived from its latest closing price across all sources.
    """
    warehouse.create_tables()
    history_df = materialize(
        _build_full_history(warehouse, data_dir, sources, symbol_lists)
    )
    warehouse.market_data.merge(
        history_df,
        partial(upsert, key=MARKET_DATA.key),
        dates=collect_distinct_dates(history_df),
    )
    commit_metadata = warehouse.index_values.backlog(
        warehouse.market_data, size=size
    ).note
    warehouse.index_values.upsert(
        index_series(warehouse.market_data.read(), size), commit_metadata
    )
    return history_df
