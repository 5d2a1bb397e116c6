"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from indexloom import schemas
from indexloom.defaults import INDEX_SIZE, WINDOW_DAYS
from indexloom.jobs import screening
from indexloom.jobs.backfill import merge_history, run_backfill
from indexloom.jobs.closes import QUOTE_SOURCES
from indexloom.jobs.company_history import COMPANY_HISTORY, store_company_history
from indexloom.jobs.composition import run_composition
from indexloom.jobs.coverage import COVERAGE_SKETCHES, store_coverage, read_coverage
from indexloom.jobs.daily import run_daily
from indexloom.jobs.index import run_index
from indexloom.jobs.ingest import run_ingest
from indexloom.jobs.report import run_report
from indexloom.jobs.restatement import restate_panel
from indexloom.jobs.transfer import transfer_table
from indexloom.operators.universe import symbol_lists
from indexloom.plans.catalog import discover_queries
from indexloom.quality.audit import audit_tables
from indexloom.session import build_session
from indexloom.sources.csv_files import read_symbol_lists
from indexloom.sources.database import Database
from indexloom.sources.landed import read_landed, stream_landed
from indexloom.storage.warehouse import Warehouse
from indexloom.streaming import closes, composition, feed_health, index, market_caps

TABLES = {spec.name: spec for spec in schemas.STORED_TABLES}

# Warehouse tables written by batch and streaming jobs outside the daily run.
OTHER_TABLES = (
    COMPANY_HISTORY,
    COVERAGE_SKETCHES,
    screening.ARCHIVED_QUOTES,
    screening.QUARANTINED_LINES,
    screening.ACCEPTED_QUOTES,
    screening.QUARANTINED_QUOTES,
    closes.CLOSES,
    closes.ALERT_CLOSES,
    closes.PRICED_DATES,
    closes.PRICE_ALERTS,
    composition.TOP_CANDIDATES,
    feed_health.QUOTE_OBSERVATIONS,
    feed_health.FEED_HEALTH,
    index.APPLIED_UPDATES,
    market_caps.LIVE_CAPS,
    market_caps.LIVE_MEMBERS,
)

# Maps each stream name to its start function and landed input tables.
STREAMS = {
    "quote-ingest": (closes.start_quote_ingest, [schemas.DAILY_QUOTES]),
    "price-alerts": (closes.start_price_alerts, [schemas.DAILY_QUOTES]),
    "feed-health": (feed_health.start_feed_health, [schemas.DAILY_QUOTES]),
    "market-caps": (
        market_caps.start_market_caps,
        [schemas.DAILY_QUOTES, schemas.COMPANY_SNAPSHOTS],
    ),
    "index-refresh": (index.start_index_refresh, [schemas.MARKET_UPDATES]),
    "composition-changes": (
        composition.start_composition_changes,
        [schemas.MARKET_DATA],
    ),
}


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _register_parquet_table(warehouse: Warehouse, table: str, source: str) -> None:
    """Register an existing Parquet table as a warehouse table without copying it."""
    if warehouse.table(TABLES[table]).current().version:
        raise SystemExit(f"{table} already exists in {warehouse.location}")
    warehouse.table(TABLES[table]).create(adopt=source)


def _restate(warehouse: Warehouse, data_dir: str) -> None:
    """Upsert the landed market updates into the stored panel."""
    restate_panel(
        warehouse, read_landed(warehouse.spark, data_dir, schemas.MARKET_UPDATES)
    )


def _screen(warehouse: Warehouse, data_dir: str) -> None:
    """Split the landed quotes into accepted and quarantined records."""
    screening.screen_quotes(
        warehouse, read_landed(warehouse.spark, data_dir, schemas.DAILY_QUOTES)
    )


def _load_archive(
    warehouse: Warehouse, data_dir: str, first: date, before: date
) -> None:
    """Load archived quote lines and show their counts by status."""
    lines = read_landed(warehouse.spark, data_dir, schemas.QUOTE_LINES)
    constituents = read_landed(warehouse.spark, data_dir, schemas.CONSTITUENTS)
    screening.load_quote_archive(warehouse, lines, constituents, first, before).groupBy(
        "status"
    ).count().show()


def _rebuild_company_history(warehouse: Warehouse, data_dir: str) -> None:
    """Rebuild the history of company names and sectors."""
    store_company_history(
        warehouse, read_landed(warehouse.spark, data_dir, schemas.COMPANY_SNAPSHOTS)
    )


def _compute_coverage(warehouse: Warehouse, data_dir: str, output: str | None) -> None:
    """Store daily sketches of the landed quotes and estimate distinct tickers per period."""
    store_coverage(
        warehouse, read_landed(warehouse.spark, data_dir, schemas.DAILY_QUOTES)
    )
    _write_or_show(read_coverage(warehouse), output)


def _run_stream(
    warehouse: Warehouse, data_dir: str, stream: str, every: str | None
) -> None:
    """Run a streaming job once over the available files, or on a processing-time trigger."""
    start_stream, input_specs = STREAMS[stream]
    inputs = [stream_landed(warehouse.spark, data_dir, spec) for spec in input_specs]
    start_stream(
        warehouse, *inputs, trigger={"processingTime": every} if every else None
    ).awaitTermination()


def _run_sql(
    warehouse: Warehouse, statement: str, parameters: dict | None, output: str | None
) -> None:
    """Run a SQL statement over the stored tables."""
    _write_or_show(warehouse.sql(statement, parameters, also=OTHER_TABLES), output)


def _push(warehouse: Warehouse, table: str, connection: Database) -> None:
    """Merge the new and changed rows of a stored table into a relational database."""
    transfer_table(warehouse, connection, TABLES[table])


def _pull(warehouse: Warehouse, table: str, connection: Database) -> None:
    """Upsert a relational database table into the corresponding warehouse table."""
    warehouse.table(TABLES[table]).upsert(connection.read(TABLES[table]))


def _audit(warehouse: Warehouse, size: int) -> None:
    """Validate table keys and the freshness of derived tables, failing on any violation."""
    findings = audit_tables(warehouse, size).filter("row_count > 0").collect()
    if findings:
        raise SystemExit(
            "\n".join(
                f"{table}: {count} rows {finding}" for table, finding, count in findings
            )
        )


def _list_superseded_dirs(warehouse: Warehouse) -> None:
    """List the data directories that are no longer referenced by any table."""
    for spec in (*schemas.STORED_TABLES, *OTHER_TABLES):
        for directory in warehouse.table(spec).superseded_folders():
            print(directory)


def _read_symbols(spark: SparkSession, source: str, output: str | None) -> None:
    """Read symbol lists from CSV files and flag the symbols that cannot be stored."""
    _write_or_show(symbol_lists(read_symbol_lists(spark, source)), output)


def _run_query(
    spark: SparkSession, data_dir: str, query: str, output: str | None
) -> None:
    """Run a predefined query over the landed tables."""
    _write_or_show(discover_queries()[query](spark, data_dir), output)


def _list_queries() -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {_get_docstring_summary(query)}")


COMMANDS = {
    "daily": run_daily,
    "ingest": run_ingest,
    "index": run_index,
    "composition": run_composition,
    "report": run_report,
    "backfill": run_backfill,
    "merge-history": merge_history,
    "adopt": _register_parquet_table,
    "restate": _restate,
    "screen": _screen,
    "load-archive": _load_archive,
    "company-history": _rebuild_company_history,
    "coverage": _compute_coverage,
    "stream": _run_stream,
    "sql": _run_sql,
    "push": _push,
    "pull": _pull,
    "audit": _audit,
    "superseded": _list_superseded_dirs,
    "symbols": _read_symbols,
    "query": _run_query,
    "queries": _list_queries,
}

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Maps each command parameter name to its CLI flag (None if positional) and argparse options.
ARGUMENTS = {
    "warehouse": (
        "--warehouse",
        {"required": True, "help": "folder of the stored tables"},
    ),
    "data_dir": ("--inputs", {"required": True, "help": "folder of the landed tables"}),
    "as_of": ("--as-of", {**_DATE, "required": True, "help": "run date"}),
    "size": (
        "--size",
        {"type": int, "default": INDEX_SIZE, "help": "members per date"},
    ),
    "window_days": (
        "--window-days",
        {"type": int, "default": WINDOW_DAYS, "help": "calendar days to look back"},
    ),
    "start": (
        "--start",
        {**_DATE, "help": "fixed first date of the index, instead of a moving window"},
    ),
    "replace": (
        "--replace",
        {"action": "store_true", "help": "drop outdated members of restated dates"},
    ),
    "resume": (
        "--resume",
        {"action": "store_true", "help": "skip what an interrupted run already stored"},
    ),
    "location": (
        "--report",
        {"required": True, "help": "folder of the exported report"},
    ),
    "report_location": (
        "--report",
        {"help": "folder of the exported report; by default inside the warehouse"},
    ),
    "first": ("--from", {**_DATE, "required": True, "help": "first date to load"}),
    "before": (
        "--before",
        {**_DATE, "required": True, "help": "first date not to load"},
    ),
    "every": (
        "--every",
        {"help": "keep running at this interval, such as '5 minutes'"},
    ),
    "parameters": (
        "--parameters",
        {"type": json.loads, "help": "JSON object with the values of :name markers"},
    ),
    "output": (
        "--output",
        {
            "help": "new folder for the whole result; by default its first rows are shown"
        },
    ),
    "sources": (
        "--sources",
        {
            "nargs": "+",
            "choices": QUOTE_SOURCES,
            "default": argparse.SUPPRESS,
            "help": "where closes come from",
        },
    ),
    "symbol_lists": (
        "--symbol-lists",
        {"help": "folder of CSV symbol lists to use instead of the landed table"},
    ),
    "connection": (
        "--connection",
        {"type": Path, "required": True, "help": "JSON file naming the database"},
    ),
    "database": (
        "--connection",
        {"type": Path, "help": "JSON file naming a database to keep current"},
    ),
    "table": (None, {"choices": TABLES}),
    "source": (None, {"help": "path to read"}),
    "stream": (None, {"choices": STREAMS}),
    "statement": (None, {"help": "the SQL text"}),
    "query": (None, {"choices": discover_queries(), "metavar": "QUERY"}),
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="indexloom", description="Build and analyse equity indices with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        for parameter in inspect.signature(command).parameters:
            if parameter == "spark":
                continue
            flag, options = ARGUMENTS[parameter]
            if flag:
                subparser.add_argument(flag, dest=parameter, **options)
            else:
                subparser.add_argument(parameter, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("indexloom").setLevel(logging.INFO)
    if "warehouse" in arguments:
        arguments["warehouse"] = Warehouse(build_session(), arguments["warehouse"])
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = build_session()
    for name in ("connection", "database"):
        if arguments.get(name):
            arguments[name] = Database(
                build_session(), **json.loads(arguments[name].read_text())
            )
    command(**arguments)
