"""Key integrity and drift checks for the stored tables.

Parquet does not enforce primary keys, adopted tables come from external writers, and restating the
panel leaves derived tables stale until their jobs are rerun.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.functions.dates import between_dates
from indexloom.operators.calendar import join_by_date
from indexloom.operators.index import compute_index_levels, with_returns
from indexloom.operators.membership import composition_changes, daily_composition
from indexloom.operators.ranking import select_top_members
from indexloom.schemas import (
    COMPOSITION_CHANGES,
    DAILY_COMPOSITION,
    INDEX_VALUES,
    STORED_TABLES,
    TableSpec,
)
from indexloom.storage.scratch import materialize
from indexloom.storage.warehouse import Warehouse


def _aggregate_findings(
    df: DataFrame, spec: TableSpec, **count_exprs: str
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', coalesce({name}, 0)" for name in count_exprs)
    return df.agg(*alias_columns(**count_exprs)).selectExpr(
        f"'{spec.name}' AS table_name",
        f"stack({len(count_exprs)}, {stack_args}) AS (finding, row_count)",
    )


def _check_keys(stored: DataFrame, spec: TableSpec) -> DataFrame:
    has_null_key = " OR ".join(f"{column} IS NULL" for column in spec.key)
    key_counts = stored.groupBy(*spec.key).count()
    return _aggregate_findings(
        key_counts,
        spec,
        null_key=f"sum(count) FILTER (WHERE {has_null_key})",
        repeated_key="sum(count - 1)",
    )


def _check_drift(stored: DataFrame, expected: DataFrame, spec: TableSpec) -> DataFrame:
    """Count stored rows that are no longer expected, and expected rows that are not stored."""
    combined = stored.selectExpr(*expected.columns, "true AS is_stored").unionByName(
        expected.selectExpr("*", "false AS is_stored")
    )
    presence_flags = combined.groupBy(*expected.columns).agg(
        *alias_columns(stored="bool_or(is_stored)", derived="bool_or(NOT is_stored)")
    )
    return _aggregate_findings(
        presence_flags,
        spec,
        outdated="count_if(NOT derived)",
        missing="count_if(NOT stored)",
    )


def _get_last_index_window(
    stored: DataFrame, metadata: dict
) -> tuple[date | None, date | None]:
    """Return the latest index run's start and end dates. Without metadata, assume it starts at the last base date."""
    if "rule" not in metadata:
        base_date_expr = "max(trade_date) FILTER (WHERE cumulative_return = 0 AND daily_change IS NULL)"
        return stored.selectExpr(
            f"coalesce({base_date_expr}, min(trade_date))", "max(trade_date)"
        ).first()
    start, end = metadata["rule"].get("window", f"{date.min}/{date.max}").split("/")
    return date.fromisoformat(start), date.fromisoformat(end)


def _build_expected_index(
    stored: DataFrame, metadata: dict, levels: DataFrame
) -> DataFrame:
    """Build the expected index rows for the latest run's window and all other panel dates in the stored range.

    The windows of earlier runs are unknown, so their rows may use any base date. Daily metrics are null
    on a base date.
    """
    start, end = _get_last_index_window(stored, metadata)
    in_window = between_dates("trade_date", start, end) if start else F.lit(False)
    min_date, max_date = stored.selectExpr("min(trade_date)", "max(trade_date)").first()
    in_stored_range = (
        between_dates("trade_date", min_date, max_date) if min_date else F.lit(False)
    )
    stored_returns = stored.selectExpr(
        "trade_date",
        "cumulative_return AS stored_return",
        "coalesce(cumulative_return, 0) = 0 AND daily_change IS NULL AS is_base",
    )
    prior_run_rows = join_by_date(
        with_returns(levels).filter(in_stored_range & ~in_window),
        stored_returns,
        "left",
    ).selectExpr(
        "trade_date",
        "index_value",
        "IF(is_base, NULL, daily_return) AS daily_return",
        "IF(is_base, NULL, daily_change) AS daily_change",
        "stored_return AS cumulative_return",
    )
    return with_returns(levels.filter(in_window)).unionByName(prior_run_rows)


def audit_tables(warehouse: Warehouse, size: int = INDEX_SIZE) -> DataFrame:
    """Return the ``row_count`` per table and ``finding``; all counts are 0 in a consistent warehouse.

    All tables are checked for null keys ('null_key') and duplicate keys ('repeated_key'). Members,
    composition changes and all four index metrics are also recomputed to find 'outdated' and 'missing' rows.
    """
    stored = {spec.name: warehouse.table(spec).read() for spec in STORED_TABLES}
    members = materialize(select_top_members(warehouse.market_data.read(), size))
    index_metadata = warehouse.index_values.current().note
    expected_tables = [
        (
            INDEX_VALUES,
            _build_expected_index(
                stored[INDEX_VALUES.name], index_metadata, compute_index_levels(members)
            ),
        ),
        (DAILY_COMPOSITION, daily_composition(members, size)),
        (COMPOSITION_CHANGES, composition_changes(stored[DAILY_COMPOSITION.name])),
    ]
    findings = [_check_keys(stored[spec.name], spec) for spec in STORED_TABLES]
    findings += [
        _check_drift(stored[spec.name], expected, spec)
        for spec, expected in expected_tables
    ]
    return reduce(DataFrame.unionByName, findings)
