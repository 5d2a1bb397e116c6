"""Access to the tables that jobs store in a warehouse location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from indexloom import schemas
from indexloom.storage.table import KeyedTable


class Warehouse:
    """The tables stored under one root folder. Jobs exchange data only through the warehouse."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._tables: dict[str, KeyedTable] = {}

    def table(self, spec: schemas.TableSpec) -> KeyedTable:
        """Return the table for ``spec``. A table that has never been written reads as empty."""
        if spec.name not in self._tables:
            self._tables[spec.name] = KeyedTable(self.spark, self.location, spec)
        return self._tables[spec.name]

    @property
    def stocks(self) -> KeyedTable:
        return self.table(schemas.STOCKS)

    @property
    def market_data(self) -> KeyedTable:
        return self.table(schemas.MARKET_DATA)

    @property
    def index_values(self) -> KeyedTable:
        return self.table(schemas.INDEX_VALUES)

    @property
    def daily_composition(self) -> KeyedTable:
        return self.table(schemas.DAILY_COMPOSITION)

    @property
    def composition_changes(self) -> KeyedTable:
        return self.table(schemas.COMPOSITION_CHANGES)

    def create_tables(self) -> None:
        """Create any of the five index tables that do not exist. Idempotent."""
        for spec in schemas.STORED_TABLES:
            self.table(spec).create()

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        also: Sequence[schemas.TableSpec] = (),
    ) -> DataFrame:
        """Run a SQL statement against the five index tables and any additional tables listed in ``also``.

        ``:name`` markers are bound to ``parameters``. The current version of each table is registered
        as a session-scoped temporary view with the same name.
        """
        for spec in (*schemas.STORED_TABLES, *also):
            self.table(spec).read().createOrReplaceTempView(spec.name)
        return self.spark.sql(statement, args=dict(parameters or {}))
