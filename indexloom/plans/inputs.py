"""Shared helpers for the predefined queries: default run dates, common inputs and scratch warehouses."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from indexloom.jobs.composition import run_composition
from indexloom.jobs.index import run_index
from indexloom.operators.ranking import select_top_members
from indexloom.schemas import MARKET_DATA, TableSpec
from indexloom.session import run_concurrently, is_local_mode
from indexloom.sources.database import Database
from indexloom.sources.landed import detect_landed_format, get_landed_path, read_landed
from indexloom.storage.scratch import materialize, create_scratch_folder
from indexloom.storage.warehouse import Warehouse

# Default weekly run dates: ingest runs read the landed quotes, and index runs read the previously stored panel.
INGEST_RUNS = (date(2024, 7, 3), date(2024, 7, 10), date(2024, 7, 17))
INDEX_RUNS = (date(2024, 6, 14), date(2024, 6, 21), date(2024, 6, 28))
LAST_INGEST_RUN = INGEST_RUNS[-1]
LAST_INDEX_RUN = INDEX_RUNS[-1]


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, MARKET_DATA)


def read_panel_and_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the panel and its ranked members, materializing the members for reuse."""
    panel = read_panel(spark, data_dir)
    return panel, materialize(select_top_members(panel))


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_panel_and_members(spark, data_dir)[1]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: TableSpec
) -> Warehouse:
    """Create a scratch warehouse with ``seed_tables`` populated from ``data_dir``."""
    warehouse = Warehouse(spark, create_scratch_folder(spark).path)
    for spec in seed_tables:
        if detect_landed_format(spark, data_dir, spec) == "parquet":
            warehouse.table(spec).create(adopt=get_landed_path(data_dir, spec))
        else:
            warehouse.table(spec).overwrite(read_landed(spark, data_dir, spec))
    return warehouse


def get_or_create_database(
    spark: SparkSession, url: str | None, properties: Mapping[str, str] | None
) -> Database:
    """Return the database at ``url``, or a new embedded in-memory database if no URL is given.

    An embedded database is visible only to its own process, so on a cluster pass a URL the executors can reach.
    """
    if url is None and not is_local_mode(spark):
        raise ValueError(
            "Executors cannot see an embedded database; pass the url of a shared one."
        )
    return Database(
        spark, url or f"jdbc:derby:memory:index_{uuid4().hex};create=true", properties
    )


def create_indexed_warehouse(
    spark: SparkSession, data_dir: str, as_of: date, *extra_tables: TableSpec
) -> Warehouse:
    """Create a scratch warehouse seeded with the panel and ``extra_tables``, then run the index and composition jobs."""
    warehouse = create_scratch_warehouse(spark, data_dir, MARKET_DATA, *extra_tables)
    warehouse.create_tables()
    run_concurrently(
        spark, lambda: run_index(warehouse, as_of), lambda: run_composition(warehouse)
    )
    return warehouse
