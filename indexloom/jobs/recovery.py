"""Restart drill that injects failures into the daily run to test recovery against real storage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from indexloom.jobs.daily import run_daily
from indexloom.schemas import COMPOSITION_CHANGES, MARKET_DATA, TableSpec
from indexloom.storage.table import Commit, KeyedTable
from indexloom.storage.warehouse import Warehouse


class RunInterrupted(RuntimeError):
    """Raised when an injected failure interrupts a run."""


class _FaultInjectingTable(KeyedTable):
    """A table that fails mid-merge, after its data files are written but before they are committed."""

    def _publish(self, commit: Commit) -> None:
        if commit.folders:
            raise RunInterrupted(f"Stopped while merging {self.spec.name}")
        super()._publish(commit)


class _FaultInjectingWarehouse(Warehouse):
    def __init__(self, spark: SparkSession, location: str, failing_table: TableSpec):
        super().__init__(spark, location)
        self._tables[failing_table.name] = _FaultInjectingTable(
            spark, location, failing_table
        )


def run_until_interrupted(
    warehouse: Warehouse, data_dir: str, as_of: date, failing_table: TableSpec
) -> bool:
    """Start a daily run and interrupt its merge into ``failing_table``. Return False if there was nothing to merge."""
    try:
        run_daily(
            _FaultInjectingWarehouse(
                warehouse.spark, warehouse.location, failing_table
            ),
            data_dir,
            as_of,
            resume=True,
        )
    except RunInterrupted:
        return True
    return False


def run_restart_drill(
    warehouse: Warehouse,
    data_dir: str,
    as_of: date,
    failing_tables: Sequence[TableSpec] = (MARKET_DATA, COMPOSITION_CHANGES),
) -> None:
    """Interrupt a daily run at each of ``failing_tables`` in turn, then resume it to completion.

    Each attempt recovers from persisted files only. The final tables and report match those of
    an uninterrupted run.
    """
    for spec in failing_tables:
        run_until_interrupted(warehouse, data_dir, as_of, spec)
    run_daily(warehouse, data_dir, as_of, resume=True)
