"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.storage.files import TemporaryFolder
from indexloom.storage.scratch import create_scratch_folder, write_and_read_back

# Composite key that identifies and orders rows, even when their ids are duplicated or null.
ROW_KEY = ["id", "digest"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return F.expr(f"coalesce(make_valid_utf8(CAST({col_name} AS STRING)), '')")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Compute each document's ``ROW_KEY`` and nest its columns in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(
        f"coalesce(CAST(doc_id AS BIGINT), {_MAX_ID}) AS id",
        "xxhash64(text) AS digest",
        "struct(*) AS row",
    )


def expand_struct_fields(
    rows: DataFrame, struct_col: Column, names: Sequence[str], keep: str = "*"
) -> DataFrame:
    """Select ``keep``, then the fields of ``struct_col`` aliased to ``names``, replacing same-named columns.

    The struct is expanded with a generator so that a downstream filter cannot make Spark evaluate it twice.
    """
    temp_name = "_" * (
        1 + max(map(len, [*rows.columns, *rows.select(keep).columns, *names]))
    )
    rename_map = {temp_name + name: name for name in names}
    fields = F.inline(F.array(temp_name)).alias(*rename_map)
    return (
        rows.withColumn(temp_name, struct_col)
        .select(keep, fields)
        .drop(temp_name, *names)
        .withColumnsRenamed(rename_map)
    )


def unwrap_rows(rows: DataFrame, **exprs: Column | str) -> DataFrame:
    """Undo ``wrap_with_row_key`` and add columns or SQL expressions under the given names."""
    fields = [
        F.expr(expr) if isinstance(expr, str) else expr for expr in exprs.values()
    ]
    return expand_struct_fields(rows, F.struct(*fields), list(exprs), keep="row.*")


def settle(rows: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Materialize rows to shared scratch storage and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_and_read_back(
            rows, folder or create_scratch_folder(rows.sparkSession)
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
