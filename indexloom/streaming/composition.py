"""Streaming job that maintains index members and their daily changes from out-of-order panel rows.

Each panel row arrives once and is never restated here. A row outside the top N for its date can
therefore never re-enter it, so the streamed top N candidates are the only state required.
"""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.dates import on_dates
from indexloom.operators.calendar import collect_distinct_dates
from indexloom.operators.keyed import upsert, upsert_in_one_pass
from indexloom.operators.membership import composition_changes, daily_composition
from indexloom.operators.ranking import select_top_members, get_top_n_per_group
from indexloom.schemas import TableSpec
from indexloom.storage.scratch import staged
from indexloom.storage.warehouse import Warehouse
from indexloom.streaming.batches import Trigger, start_merge_stream

TOP_CANDIDATES = TableSpec(
    "leaders",
    {"trade_date": "DATE", "ticker": "STRING", "market_cap": "DOUBLE"},
    key=("trade_date", "ticker"),
)


def _store_members(warehouse: Warehouse, dates: list[date], size: int) -> None:
    """Re-rank ``dates`` from streamed candidates and the stored panel. Existing members in neither get a null cap."""
    predicate = on_dates("trade_date", dates)
    existing_df = warehouse.daily_composition.read().filter(predicate)
    candidates_df = existing_df.selectExpr(
        *TOP_CANDIDATES.key, "double(NULL) AS market_cap"
    )
    for df in (
        select_top_members(warehouse.market_data.read(dates), size),
        warehouse.table(TOP_CANDIDATES).read().filter(predicate),
    ):
        candidates_df = upsert_in_one_pass(candidates_df, df, TOP_CANDIDATES.key)
    warehouse.daily_composition.replace_dates(
        daily_composition(get_top_n_per_group(candidates_df, size), size), dates
    )


def _store_changes(warehouse: Warehouse, dates: list[date]) -> None:
    """Recompute and store the composition changes between each given date and its adjacent stored dates."""
    composition_df = warehouse.daily_composition.read()
    date_pairs = [
        pair
        for pair in pairwise(collect_distinct_dates(composition_df))
        if not set(pair).isdisjoint(dates)
    ]
    affected_df = composition_df.filter(
        on_dates("trade_date", {day for pair in date_pairs for day in pair})
    )
    warehouse.composition_changes.replace_dates(
        composition_changes(affected_df), [end for _, end in date_pairs]
    )


def merge_panel_rows(
    warehouse: Warehouse, batch_df: DataFrame, size: int = INDEX_SIZE
) -> None:
    """Merge a batch of panel rows and re-rank its dates. Members that drop out of the top N are deleted.

    Only those dates, and the composition changes of the date following each, are overwritten.
    """
    candidates = warehouse.table(TOP_CANDIDATES)
    with staged(
        select_top_members(batch_df, size).select(*TOP_CANDIDATES.columns)
    ) as updates_df:
        dates = collect_distinct_dates(updates_df)
        candidates.replace_dates(
            get_top_n_per_group(
                upsert(candidates.read(), updates_df, TOP_CANDIDATES.key), size
            ),
            dates,
        )
    _store_members(warehouse, dates, size)
    _store_changes(warehouse, dates)


def start_composition_changes(
    warehouse: Warehouse,
    panel_rows: DataFrame,
    size: int = INDEX_SIZE,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that updates ``daily_composition`` and ``composition_changes`` from a stream of panel rows."""
    return start_merge_stream(
        warehouse,
        "composition_changes",
        panel_rows.select(*TOP_CANDIDATES.columns),
        lambda df, _: merge_panel_rows(warehouse, df, size),
        trigger,
    )
