"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indexloom import schemas
from indexloom.session import build_session

LANDED_TABLES = (
    schemas.CONSTITUENTS,
    schemas.COMPANY_SNAPSHOTS,
    schemas.DAILY_QUOTES,
    schemas.QUOTE_LINES,
    schemas.WIDE_QUOTES,
    schemas.STOCKS,
    schemas.MARKET_DATA,
    schemas.MARKET_UPDATES,
)


def create_spark_session(work_dir: Path) -> SparkSession:
    """Create a local SparkSession that stores its files in ``work_dir`` and retries failed tasks, as a cluster does."""
    spark = build_session(
        "indexloom-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={work_dir} -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(work_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def day(day_number: int) -> date:
    """Return the given day of January 2024; values above 31 roll over into later months."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def utc_timestamp(day_number: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp on ``day(day_number)``."""
    return datetime(2023, 12, 31, hour, minute, tzinfo=timezone.utc) + timedelta(
        days=day_number
    )


def create_arrow_table(ddl: str, records: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in column order or from mappings. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_dataframe(
    spark: SparkSession,
    schema: str | schemas.TableSpec,
    records: Iterable[Sequence | Mapping],
) -> DataFrame:
    ddl = schema if isinstance(schema, str) else schema.ddl
    return spark.createDataFrame(create_arrow_table(ddl, records), ddl)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _normalize_rows(table: pa.Table) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return sorted(
        (tuple(map(strip_timezone, row.values())) for row in table.to_pylist()),
        key=_sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each landed table in ``data_dir``."""
    connection = duckdb.connect()
    for spec in LANDED_TABLES:
        path = Path(data_dir) / f"{spec.name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(spec.name)
    return connection


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan with expression IDs removed."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return re.sub(r"#\d+L?", "", output.getvalue())


def record_writes(monkeypatch) -> list[tuple[str, list[str]]]:
    """Patch ``DataFrameWriter.parquet`` to record the physical plan and input files of each subsequent write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        writes.append((re.sub(r"#\d+L?", "", plan), writer._df.inputFiles()))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return writes


def get_parquet_size_bytes(data_dir: str | Path) -> int:
    return sum(path.stat().st_size for path in Path(data_dir).rglob("*.parquet"))
