"""Incrementally update the market data table and index series as rows are inserted and corrected."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.dates import on_dates
from indexloom.operators.calendar import collect_distinct_dates
from indexloom.operators.index import compute_index_levels, with_returns
from indexloom.operators.keyed import get_latest_per_key, lookup_by_keys
from indexloom.operators.ranking import select_top_members
from indexloom.schemas import MARKET_DATA, TableSpec
from indexloom.session import run_concurrently
from indexloom.storage.scratch import staged
from indexloom.storage.warehouse import Warehouse
from indexloom.streaming.batches import Trigger, start_merge_stream

# market_data has no version column, so this table tracks the last update applied to each changed row.
APPLIED_UPDATES = TableSpec(
    "applied_updates",
    {"ticker": "STRING", "trade_date": "DATE", "update_id": "BIGINT"},
    key=MARKET_DATA.key,
    partition_by="trade_date",
)


def merge_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert a batch into ``market_data``, skipping updates older than those already applied.

    An update with the same ID as the applied one is reapplied, so a retry completes a batch that
    failed after writing only one of the two tables.
    """
    applied_table = warehouse.table(APPLIED_UPDATES)
    with staged(
        get_latest_per_key(updates, MARKET_DATA.key, ["update_id"])
    ) as latest_df:
        applied_df = lookup_by_keys(
            applied_table.read(collect_distinct_dates(latest_df)),
            latest_df,
            MARKET_DATA.key,
        )
        versions_df = latest_df.join(
            applied_df.withColumnRenamed("update_id", "applied_id"),
            list(MARKET_DATA.key),
            "left",
        )
        upserts_df = versions_df.filter("applied_id IS NULL OR update_id >= applied_id")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.market_data.amend(upserts_df),
            lambda: applied_table.amend(upserts_df),
        )


def _compute_current_levels(
    warehouse: Warehouse, changed_dates: Sequence[date] | None, size: int
) -> DataFrame:
    levels_df = compute_index_levels(
        select_top_members(warehouse.market_data.read(changed_dates), size)
    )
    if changed_dates is None:
        return levels_df
    unchanged_df = warehouse.index_values.read().filter(
        ~on_dates("trade_date", changed_dates)
    )
    return unchanged_df.select(*levels_df.columns).unionByName(levels_df)


def refresh_index(warehouse: Warehouse, size: int = INDEX_SIZE) -> None:
    """Incrementally refresh ``index_values`` from ``market_data``.

    Only dates written since the last refresh are re-ranked. Returns are then recomputed from all
    levels (one row per date), because a changed level also affects the returns of later dates.
    """
    changed_dates, refresh_metadata = warehouse.index_values.backlog(
        warehouse.market_data, size=size
    )
    if changed_dates != []:
        warehouse.index_values.overwrite(
            with_returns(_compute_current_levels(warehouse, changed_dates, size)),
            refresh_metadata,
        )


def start_index_refresh(
    warehouse: Warehouse,
    updates: DataFrame,
    size: int = INDEX_SIZE,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a stream that upserts market data updates and refreshes the index after each micro-batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_updates(warehouse, batch_df)
        refresh_index(warehouse, size)

    return start_merge_stream(
        warehouse,
        "index_refresh",
        updates.select("update_id", *MARKET_DATA.columns),
        process_batch,
        trigger,
    )
