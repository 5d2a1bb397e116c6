"""Maintain an SCD Type 2 history of the company names and sectors that ``stocks`` overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.operators.companies import company_history
from indexloom.schemas import TableSpec
from indexloom.storage.warehouse import Warehouse

COMPANY_HISTORY = TableSpec(
    "company_history",
    {
        "ticker": "STRING",
        "valid_from": "DATE",
        "valid_to": "DATE",
        "company_name": "STRING",
        "sector": "STRING",
    },
    key=("ticker", "valid_from"),
)


def store_company_history(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Rebuild the ``company_history`` table from the company snapshots of all runs."""
    warehouse.table(COMPANY_HISTORY).overwrite(company_history(snapshots))
