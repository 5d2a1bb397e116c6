"""Test CLI commands other than the daily pipeline steps, which are covered in test_worked_example."""

from __future__ import annotations

import json
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from indexloom import cli
from indexloom.plans.catalog import build_reference_sql
from indexloom.schemas import MARKET_DATA, STOCKS
from indexloom.sources.landed import get_landed_path
from indexloom.storage.warehouse import Warehouse
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql, sample_dir


@pytest.fixture
def inputs() -> str:
    return sample_dir("sf0.001")


def run_cli(warehouse: Warehouse, *args: str) -> None:
    cli.main([*args, "--warehouse", warehouse.location])


@pytest.mark.parametrize(
    ("command", "table", "query"),
    [
        (["screen"], "quarantined_quotes", "quote_validation"),
        (["company-history"], "company_history", "company_history"),
        (["stream", "price-alerts"], "price_alerts", "stream_price_alerts"),
    ],
)
def test_command_output_table_is_queryable_with_sql(
    warehouse, inputs, tmp_path, command, table, query
):
    expected = run_sql(inputs, build_reference_sql(query))
    run_cli(warehouse, *command, "--inputs", inputs)
    run_cli(
        warehouse,
        "sql",
        f"SELECT {', '.join(expected.column_names)} FROM {table}",
        "--output",
        str(tmp_path / "out"),
    )
    assert_tables_equal(pq.read_table(tmp_path / "out"), expected)


def test_archive_and_coverage_commands_print_counts(warehouse, inputs, capsys):
    run_cli(
        warehouse,
        "load-archive",
        "--inputs",
        inputs,
        "--from",
        "2023-11-29",
        "--before",
        "2023-12-29",
    )
    assert "out_of_scope" in capsys.readouterr().out
    run_cli(warehouse, "coverage", "--inputs", inputs)
    assert "ticker_estimate" in capsys.readouterr().out


def test_push_and_pull_copy_table_between_warehouses_via_jdbc(
    spark, warehouse, inputs, tmp_path
):
    jdbc_config = {
        "url": f"jdbc:derby:memory:test_{uuid4().hex}",
        "properties": {"create": "true"},
    }
    (tmp_path / "database.json").write_text(json.dumps(jdbc_config))
    connection_args = ["--connection", str(tmp_path / "database.json")]
    target_warehouse = Warehouse(spark, tmp_path / "other")
    run_cli(warehouse, "adopt", "stocks", get_landed_path(inputs, STOCKS))
    run_cli(warehouse, "push", "stocks", *connection_args)
    run_cli(target_warehouse, "pull", "stocks", *connection_args)
    assert (
        collect_sorted_rows(target_warehouse.stocks.read())
        == collect_sorted_rows(warehouse.stocks.read())
        != []
    )


def test_symbols_command_prints_symbol_lists(spark, tmp_path, capsys):
    (tmp_path / "run_date=2024-01-01").mkdir()
    (tmp_path / "run_date=2024-01-01" / "list.csv").write_text('Symbol\n"A,B"\n')
    cli.main(["symbols", str(tmp_path)])
    assert "|2024-01-01|A,B|1|false|" in capsys.readouterr().out.replace(" ", "")


def test_queries_are_listed_and_run_by_name(spark, inputs, tmp_path, capsys):
    cli.main(["queries"])
    assert "index_series" in capsys.readouterr().out
    cli.main(
        ["query", "index_series", "--inputs", inputs, "--output", str(tmp_path / "out")]
    )
    assert_tables_equal(
        pq.read_table(tmp_path / "out"),
        run_sql(inputs, build_reference_sql("index_series")),
    )
