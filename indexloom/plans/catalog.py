"""Catalog of predefined queries and their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from indexloom.plans import (
    analytics,
    index,
    loading,
    models,
    quality,
    reporting,
    runs,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("indexloom.plans") / "sql"
_USES_PREFIX = "-- uses:"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            runs,
            loading,
            index,
            reporting,
            tables,
            quality,
            analytics,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    """Check whether a query has reference SQL. Estimates and ML models do not, as they have no single correct result."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _load_sql(name: str) -> str:
    sql = (
        _SQL_DIR / f"{name}.sql"
        if has_reference_sql(name)
        else _SQL_DIR / "shared" / f"{name}.sql"
    ).read_text("utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: _load_sql(match[1]), sql)


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = _load_sql(name)
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    _resolve_dependencies(dependency.strip(), resolved)
        resolved[name] = sql
    return resolved


def build_reference_sql(name: str) -> str:
    """Build a query's reference SQL as one DuckDB statement over views named after the landed tables.

    The SQL is written for clarity, not for scale. Each file declares its dependencies in a
    ``-- uses:`` line, and those become common table expressions. ``{{name}}`` inlines a shared
    expression.
    """
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
