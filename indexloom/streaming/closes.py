"""Streaming jobs that maintain the latest close of every bar and alert on large close-to-close moves."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from indexloom.functions.columns import alias_columns
from indexloom.operators.calendar import collect_distinct_dates
from indexloom.operators.keyed import lookup_by_keys, hint_shuffle_if_large
from indexloom.operators.quotes import (
    BAR_KEY,
    DELIVERY_ORDER,
    get_latest_closes,
    filter_usable_quotes,
    with_price,
)
from indexloom.operators.returns import BY_TICKER
from indexloom.schemas import TableSpec
from indexloom.storage.scratch import staged
from indexloom.storage.table import KeyedTable
from indexloom.storage.warehouse import Warehouse
from indexloom.streaming.batches import Trigger, start_merge_stream

ALERT_MOVE = 0.1

CLOSES = TableSpec(
    "closes",
    {
        "ticker": "STRING",
        "trade_date": "DATE",
        "quote_id": "BIGINT",
        "close_price": "DOUBLE",
        "price": "DOUBLE",
        "received_at": "TIMESTAMP",
    },
    key=BAR_KEY,
    partition_by="trade_date",
)

# Tables are single-writer, so the alert stream maintains its own copy of the closes.
ALERT_CLOSES = replace(CLOSES, name="alert_closes")

# Per-ticker index of dates with a positive close, used to locate adjacent closes regardless of age.
PRICED_DATES = TableSpec(
    "priced_dates", {"ticker": "STRING", "dates": "ARRAY<DATE>"}, key=("ticker",)
)

PRICE_ALERTS = TableSpec(
    "price_alerts",
    {
        "ticker": "STRING",
        "trade_date": "DATE",
        "close_price": "DOUBLE",
        "previous_date": "DATE",
        "previous_close": "DOUBLE",
        "price_move": "DOUBLE",
    },
    key=BAR_KEY,
    partition_by="trade_date",
)


def _upsert_if_newer(
    table: KeyedTable, updates_df: DataFrame, dates: list[date]
) -> None:
    sort_key = f"struct({', '.join(DELIVERY_ORDER)})"
    existing_df = lookup_by_keys(table.read(dates), updates_df, BAR_KEY).selectExpr(
        *BAR_KEY, f"{sort_key} AS stored"
    )
    table.amend(
        updates_df.join(existing_df, list(BAR_KEY), "left").filter(
            f"stored IS NULL OR {sort_key} > stored"
        )
    )


def merge_closes(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Upsert the latest closes from a batch of quotes. An older delivery never overwrites a newer one."""
    table = warehouse.table(CLOSES)
    closes_df = with_price(get_latest_closes(quotes))
    if table.is_blank():
        table.amend(closes_df)
        return
    with staged(closes_df) as updates_df:
        _upsert_if_newer(table, updates_df, collect_distinct_dates(updates_df))


def start_quote_ingest(
    warehouse: Warehouse, quotes: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that updates ``closes`` from a stream of quotes."""
    return start_merge_stream(
        warehouse,
        "quote_ingest",
        filter_usable_quotes(quotes),
        lambda df, _: merge_closes(warehouse, df),
        trigger,
    )


def price_alerts(closes_df: DataFrame, threshold: float = ALERT_MOVE) -> DataFrame:
    """Return positive closes whose absolute return since the ticker's previous positive close exceeds ``threshold``."""
    return (
        closes_df.filter("close_price > 0")
        .selectExpr(
            *BAR_KEY,
            "close_price",
            f"lag(trade_date) OVER ({BY_TICKER}) AS previous_date",
            f"lag(close_price) OVER ({BY_TICKER}) AS previous_close",
        )
        .selectExpr("*", "close_price / previous_close - 1 AS price_move")
        .filter(f"abs(price_move) > {threshold}D")
    )


def _build_ticker_timelines(
    affected_df: DataFrame, priced_dates_df: DataFrame
) -> DataFrame:
    """Return each affected ticker's updated priced ``dates`` and the dates whose alerts need recomputing (``due``).

    ``due`` holds each affected date and the next priced date, both paired with their previous priced date.
    """
    existing_df = priced_dates_df.selectExpr(
        "ticker", "explode(dates) AS trade_date", "false AS touched", "true AS priced"
    )
    window_clause = f"IGNORE NULLS OVER ({BY_TICKER})"
    return (
        existing_df.union(affected_df.selectExpr(*BAR_KEY, "true", "close_price > 0"))
        .repartition("ticker")
        .groupBy(*BAR_KEY)
        .agg(*alias_columns(touched="bool_or(touched)", priced="bool_and(priced)"))
        .selectExpr(
            "*",
            f"touched OR lag(touched) {window_clause} AS is_due",
            f"lag(IF(priced, trade_date, NULL)) {window_clause} AS previous_date",
        )
        .groupBy("ticker")
        .agg(
            *alias_columns(
                dates="sort_array(collect_list(trade_date) FILTER (WHERE priced))",
                due="collect_list(struct(trade_date, previous_date)) FILTER (WHERE is_due)",
            )
        )
    )


def _refresh_alerts(
    warehouse: Warehouse, timelines_df: DataFrame, threshold: float
) -> None:
    """Recompute the alerts for the ``due`` dates in the timelines, using only the closes needed for comparison."""
    alerts = warehouse.table(PRICE_ALERTS)
    due_df = timelines_df.selectExpr("ticker", "inline(due)")
    stats_df = due_df.selectExpr(
        "count(*)", "collect_set(trade_date)", "collect_set(previous_date)"
    )
    due_count, dates, previous_dates = stats_df.first()
    keys_df = timelines_df.selectExpr(
        "ticker",
        "explode(array_union(due.trade_date, due.previous_date)) AS trade_date",
    )
    due_df = hint_shuffle_if_large(due_df, due_count)
    keys_df = hint_shuffle_if_large(keys_df, 2 * due_count)
    closes_df = lookup_by_keys(
        warehouse.table(ALERT_CLOSES).read(dates + previous_dates), keys_df, BAR_KEY
    )
    unchanged_df = alerts.read(dates).join(due_df, list(BAR_KEY), "left_anti")
    alerts.replace_dates(
        unchanged_df.unionByName(
            lookup_by_keys(price_alerts(closes_df, threshold), due_df, BAR_KEY)
        ),
        dates,
    )


def merge_alerts(
    warehouse: Warehouse, quotes: DataFrame, threshold: float = ALERT_MOVE
) -> None:
    """Merge a batch of quotes, create the alerts it triggers and retract those it invalidates.

    Every step is derived from the batch's keys and the stored closes, so a replay completes an interrupted batch.
    """
    closes = warehouse.table(ALERT_CLOSES)
    priced_dates = warehouse.table(PRICED_DATES)
    with staged(with_price(get_latest_closes(quotes))) as batch_df:
        dates = collect_distinct_dates(batch_df)
        updates_df = hint_shuffle_if_large(batch_df, batch_df.count())
        _upsert_if_newer(closes, updates_df, dates)
        affected_df = lookup_by_keys(closes.read(dates), updates_df, BAR_KEY)
        with staged(
            _build_ticker_timelines(
                affected_df, lookup_by_keys(priced_dates.read(), updates_df, ["ticker"])
            )
        ) as timelines_df:
            priced_dates.amend(timelines_df)
            _refresh_alerts(warehouse, timelines_df, threshold)


def start_price_alerts(
    warehouse: Warehouse,
    quotes: DataFrame,
    threshold: float = ALERT_MOVE,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that updates the active ``price_alerts`` from a stream of quotes."""
    return start_merge_stream(
        warehouse,
        "price_alerts",
        filter_usable_quotes(quotes),
        lambda df, _: merge_alerts(warehouse, df, threshold),
        trigger,
    )
