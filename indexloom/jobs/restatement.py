"""Upsert new and corrected rows into the stored panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from indexloom.storage.warehouse import Warehouse


def restate_panel(warehouse: Warehouse, updates: DataFrame) -> list[date]:
    """Upsert the row with the highest ``update_id`` per ticker and date, and return the dates in the batch.

    An incoming null overwrites the stored value. Only the batch's dates are rewritten, and the next
    composition job picks them up automatically.
    """
    previous_state = warehouse.market_data.current()
    warehouse.market_data.upsert_batch(updates, order_by=["update_id"])
    return warehouse.market_data.current().dates_written_since(previous_state)
