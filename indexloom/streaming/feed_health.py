"""Hourly quote feed metrics: volume, duplicates, unusable rows and late arrivals.

An exact distinct count requires tracking every quote ID. IDs are stored as bitmaps of 64 consecutive
IDs per row. A bitwise OR deduplicates them and runs as a partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from indexloom.functions.columns import alias_columns
from indexloom.functions.dates import utc_date, utc_hour
from indexloom.operators.quotes import is_usable
from indexloom.schemas import TableSpec
from indexloom.storage.warehouse import Warehouse
from indexloom.streaming.batches import Trigger, start_merge_stream

# Duplicates of a quote have the same received_at, so they map to the same row regardless of batch.
QUOTE_OBSERVATIONS = TableSpec(
    "quote_sightings",
    {
        "received_date": "DATE",
        "hour_start": "TIMESTAMP",
        "id_block": "BIGINT",
        "row_count": "BIGINT",
        "seen": "BIGINT",
        "unusable": "BIGINT",
        "late": "BIGINT",
        "max_lag_days": "INT",
    },
    key=("received_date", "hour_start", "id_block"),
    partition_by="received_date",
)

FEED_HEALTH = TableSpec(
    "feed_health",
    {
        "hour_start": "TIMESTAMP",
        "row_count": "BIGINT",
        "quote_count": "BIGINT",
        "unusable_count": "BIGINT",
        "late_count": "BIGINT",
        "max_lag_days": "INT",
    },
    key=("hour_start",),
)


def to_observations(quotes: DataFrame) -> DataFrame:
    """Convert each quote row to a bitmap observation. Lag is in calendar days from trade date to received date."""
    bitmask = "shiftleft(1L, int(quote_id & 63))"
    received_date = utc_date("received_at")
    enriched_df = quotes.withColumns(
        {
            "received_date": received_date,
            "hour_start": utc_hour("received_at"),
            "usable": is_usable(),
            "lag_days": F.datediff(received_date, "trade_date"),
        }
    )
    return enriched_df.selectExpr(
        "received_date",
        "hour_start",
        "shiftright(quote_id, 6) AS id_block",
        "1L AS row_count",
        f"{bitmask} AS seen",
        f"IF(usable, 0L, {bitmask}) AS unusable",
        f"IF(lag_days > 0, {bitmask}, 0L) AS late",
        "lag_days AS max_lag_days",
    )


def _aggregate_observations(observations_df: DataFrame) -> DataFrame:
    return observations_df.groupBy(*QUOTE_OBSERVATIONS.key).agg(
        *alias_columns(
            row_count="sum(row_count)",
            seen="bit_or(seen)",
            unusable="bit_or(unusable)",
            late="bit_or(late)",
            max_lag_days="max(max_lag_days)",
        )
    )


def compute_hourly_health(observations_df: DataFrame) -> DataFrame:
    """Compute hourly row counts (including duplicates) and distinct quote counts from aggregated observations."""
    return observations_df.groupBy("hour_start").agg(
        *alias_columns(
            row_count="sum(row_count)",
            quote_count="sum(bit_count(seen))",
            unusable_count="sum(bit_count(unusable))",
            late_count="sum(bit_count(late))",
            max_lag_days="max(max_lag_days)",
        )
    )


def merge_observations(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> None:
    """Merge a batch into the stored observations and recompute metrics for dates changed since the last refresh.

    Row counts are additive, so the batch ID is recorded in the commit metadata to avoid double counting on replay.
    """
    observations = warehouse.table(QUOTE_OBSERVATIONS)
    health = warehouse.table(FEED_HEALTH)
    batch_metadata = {"batch_id": batch_id}
    if observations.current().note != batch_metadata:
        observations.merge(
            _aggregate_observations(batch_df),
            lambda existing_df, new_df: _aggregate_observations(
                existing_df.unionByName(new_df)
            ),
            batch_metadata,
        )
    pending_dates, health_metadata = health.backlog(observations)
    health.upsert(
        compute_hourly_health(observations.read(pending_dates)), health_metadata
    )


def start_feed_health(
    warehouse: Warehouse, quotes: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that updates ``feed_health`` from a stream of quotes. Late rows are never dropped."""
    return start_merge_stream(
        warehouse,
        "feed_health",
        to_observations(quotes),
        lambda df, batch_id: merge_observations(warehouse, df, batch_id),
        trigger,
    )
