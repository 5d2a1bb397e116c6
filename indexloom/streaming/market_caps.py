"""Maintain current market caps and live index membership from the quote and snapshot streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.operators.keyed import lookup_by_keys
from indexloom.operators.quotes import filter_usable_quotes
from indexloom.operators.ranking import get_largest_companies
from indexloom.schemas import TableSpec
from indexloom.sources.snapshots import parse_snapshots
from indexloom.storage.scratch import staged
from indexloom.storage.warehouse import Warehouse
from indexloom.streaming.batches import Trigger, start_merge_stream

# Both structs start with their ordering fields, so max() returns the latest value.
LIVE_CAPS = TableSpec(
    "live_caps",
    {
        "ticker": "STRING",
        "quote": "STRUCT<trade_date DATE, received_at TIMESTAMP, quote_id BIGINT, close_price DOUBLE>",
        "lookup": "STRUCT<fetch_id BIGINT, shares BIGINT>",
        "market_cap": "DOUBLE",
    },
    key=("ticker",),
)

LIVE_MEMBERS = TableSpec(
    "live_members", {"ticker": "STRING", "market_cap": "DOUBLE"}, key=("ticker",)
)


def union_company_updates(quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union both feeds into rows with a ticker and either a ``quote`` or a share count ``lookup``."""
    quote_expr = "struct(trade_date, received_at, quote_id, close_price)"
    prices_df = filter_usable_quotes(quotes).selectExpr(
        "ticker", f"{quote_expr} AS quote"
    )
    share_counts_df = (
        parse_snapshots(snapshots, ["reported_shares"])
        .filter("reported_shares > 0")
        .selectExpr("ticker", "struct(fetch_id, reported_shares AS shares) AS lookup")
    )
    return prices_df.unionByName(share_counts_df, allowMissingColumns=True)


def _get_latest_per_ticker(updates: DataFrame) -> DataFrame:
    return updates.groupBy("ticker").agg(
        *alias_columns(quote="max(quote)", lookup="max(lookup)")
    )


def merge_company_updates(
    warehouse: Warehouse, updates: DataFrame, size: int = INDEX_SIZE
) -> None:
    """Upsert each ticker's latest quote and share count, in any arrival order, and re-rank by market cap."""
    caps_table = warehouse.table(LIVE_CAPS)
    with staged(_get_latest_per_ticker(updates)) as incoming_df:
        merged_df = _get_latest_per_ticker(
            lookup_by_keys(caps_table.read(), incoming_df, ["ticker"])
            .drop("market_cap")
            .unionByName(incoming_df)
        )
        caps_table.amend(
            merged_df.selectExpr("*", "quote.close_price * lookup.shares AS market_cap")
        )
    warehouse.table(LIVE_MEMBERS).overwrite(
        get_largest_companies(caps_table.read().filter("market_cap IS NOT NULL"), size)
    )


def start_market_caps(
    warehouse: Warehouse,
    quotes: DataFrame,
    snapshots: DataFrame,
    size: int = INDEX_SIZE,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a stream that updates ``live_caps`` and ``live_members`` when either feed has new data."""
    return start_merge_stream(
        warehouse,
        "market_caps",
        union_company_updates(quotes, snapshots),
        lambda batch_df, _: merge_company_updates(warehouse, batch_df, size),
        trigger,
    )


def get_current_market_caps(warehouse: Warehouse) -> DataFrame:
    """Return the companies that have both a quote and a share count, with an ``is_member`` flag."""
    members_df = (
        warehouse.table(LIVE_MEMBERS).read().selectExpr("ticker", "true AS is_member")
    )
    return (
        warehouse.table(LIVE_CAPS)
        .read()
        .filter("market_cap IS NOT NULL")
        .selectExpr(
            "ticker",
            "quote.trade_date",
            "quote.close_price",
            "lookup.shares",
            "market_cap",
        )
        .join(members_df, "ticker", "left")
        .fillna({"is_member": False})
    )
