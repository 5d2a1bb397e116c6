"""Test the readers, parsers and database connector. All payloads and input rows are synthetic."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import pytest

from indexloom import schemas
from indexloom.sources.csv_files import CSV_DIALECT, read_symbol_lists
from indexloom.sources.landed import get_landed_path, read_landed
from indexloom.sources.snapshots import parse_snapshots
from tests.support import day, create_dataframe, utc_timestamp, collect_sorted_rows

FAILED_LOOKUP = None

PAYLOAD_CASES = {
    '{"shortName": "A \\u00e9", "sector": " x ", "marketCap": 5}': ("A é", " x ", 5),
    '{"marketCap": -5}': ("", "", -5),
    '{"shortName": null, "marketCap": 5}': (None, "", 5),
    "{}": ("", "", 0),
    '{"error": {"marketCap": 1}, "marketcap": 2}': ("", "", 0),
    '{"marketCap": "N/A", "sector": "x"}': ("", "x", None),
    '{"marketCap": {"a": 1, "a": 2}}': ("", "", None),
    '{"marketCap": {"a": 1, "a": 2}, "sector": "x"}': ("", "x", None),
    '{"marketCap": 5.0}': ("", "", None),
    '{"marketCap": 9223372036854775807}': ("", "", 2**63 - 1),
    '{"marketCap": 9223372036854775808}': ("", "", None),
    '{"longBusinessSummary": "' + "word " * 50_000 + '", "marketCap": 7}': ("", "", 7),
    '{"marketCap": 5': FAILED_LOOKUP,
    '{"marketCap": 5} and more': FAILED_LOOKUP,
    '{"marketCap": 5}]': FAILED_LOOKUP,
    '{"marketCap": 5}, {}': FAILED_LOOKUP,
    '{"marketCap": NaN}': FAILED_LOOKUP,
    '[{"marketCap": 5}]': FAILED_LOOKUP,
    "{'marketCap': 5}": FAILED_LOOKUP,
    "null": FAILED_LOOKUP,
    "": FAILED_LOOKUP,
    None: FAILED_LOOKUP,
}


def test_parse_snapshots_distinguishes_missing_fields_nulls_and_failed_lookups(spark):
    snapshots = [
        (fetch_id, "A", day(1), utc_timestamp(1), payload)
        for fetch_id, payload in enumerate(PAYLOAD_CASES)
    ]
    parsed = {
        row[0]: row[3:]
        for row in collect_sorted_rows(
            parse_snapshots(
                create_dataframe(spark, schemas.COMPANY_SNAPSHOTS, snapshots)
            )
        )
    }
    assert [parsed.get(fetch_id) for fetch_id in range(len(PAYLOAD_CASES))] == list(
        PAYLOAD_CASES.values()
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize(
    "spec",
    [schemas.DAILY_QUOTES, schemas.COMPANY_SNAPSHOTS],
    ids=lambda spec: spec.name,
)
def test_landed_csv_and_json_tables_match_parquet(
    spark, odd_dir, tmp_path, spec, file_format
):
    table = read_landed(spark, odd_dir, spec)
    options = {"header": True, **CSV_DIALECT} if file_format == "csv" else {}
    table.write.save(
        get_landed_path(tmp_path, spec, file_format), file_format, **options
    )
    assert repr(collect_sorted_rows(read_landed(spark, tmp_path, spec))) == repr(
        collect_sorted_rows(table)
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table daily_quotes"):
        read_landed(spark, tmp_path, schemas.DAILY_QUOTES)


def write_constituents_csv(base_dir, run_date: date, text: str) -> None:
    (base_dir / f"run_date={run_date}").mkdir()
    (base_dir / f"run_date={run_date}" / "list.csv").write_bytes(text.encode())


def test_read_symbol_lists_raises_if_any_file_lacks_symbol_column(spark, tmp_path):
    write_constituents_csv(tmp_path, day(1), "Name,Symbol\nx,A\n")
    write_constituents_csv(tmp_path, day(8), "Name,Code\nx,B\n")
    with pytest.raises(
        ValueError,
        match="run_date=2024-01-08/list.csv has no Symbol column, only Name, Code",
    ):
        read_symbol_lists(spark, tmp_path)
