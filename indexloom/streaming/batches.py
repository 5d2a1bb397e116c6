"""Helper for starting ``foreachBatch`` streams that checkpoint alongside their target tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from indexloom.storage.warehouse import Warehouse

Trigger = Mapping[str, Any] | None


def start_merge_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``merge_fn(batch_df, batch_id)`` for each micro-batch, resuming from the checkpoint for ``name``."""
    return (
        stream_df.writeStream.foreachBatch(merge_fn)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
