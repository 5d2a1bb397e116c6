"""Exact medians for groups that are too large for a single task.

Spark's built-in ``median`` collects an entire group in one task. Here each pass builds a histogram
and keeps only the bucket containing the median. The first pass uses log-scale buckets, later passes
split the remaining range into equal-width buckets, and the last uses one bucket per distinct value.
Two passes are enough for millions of rows per date, and three for billions.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from indexloom.functions.columns import alias_columns
from indexloom.operators.calendar import join_by_date

# Maximum number of values per date to sort in a single task.
SORT_LIMIT = 100_000

_LOG_BUCKET = "signum(value) * rint(16 * (ln(abs(value) + 0.001D) - ln(0.001D)))"
_EVEN_BUCKET = "rint((value - low) / (high - low) * 1024)"


def _narrow_median_ranges(candidates: DataFrame, bucket_expr: str) -> DataFrame:
    """Return each date's ``median`` (null if unresolved), its bounds, and row counts below, within and above them."""
    return (
        candidates.groupBy(
            "trade_date", "below", "above", *alias_columns(bucket=bucket_expr)
        )
        .agg(*alias_columns(held="count(*)", low="min(value)", high="max(value)"))
        .selectExpr(
            "*",
            "below + sum(held) OVER (PARTITION BY trade_date ORDER BY bucket) AS reached",
            "below + above + sum(held) OVER (PARTITION BY trade_date) AS total",
        )
        # Keep the bucket containing the median, or two buckets if it falls between them.
        .filter("2 * (reached - held) <= total AND total <= 2 * reached")
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                median="IF(min(high) <= max(low), (min(high) + max(low)) / 2, NULL)",
                low="min(low)",
                high="max(high)",
                held="sum(held)",
                below="min(reached - held)",
                above="min(total - reached)",
            )
        )
    )


def _arrow_to_dataframe(spark: SparkSession, table: pa.Table) -> DataFrame:
    # Spark stops reading an Arrow table at an empty chunk, so combine the chunks first.
    return spark.createDataFrame(table.combine_chunks())


def compute_daily_medians(
    df: DataFrame, value_expr: str, output_column: str, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Compute the exact median of ``value_expr`` per ``trade_date`` as ``output_column``.

    Runs eagerly and scans ``df`` once per pass. Only one row per date is retained between passes.
    """
    spark = df.sparkSession
    values = df.selectExpr("trade_date", f"{value_expr} AS value").filter(
        "value IS NOT NULL"
    )
    candidates = values.selectExpr("*", "0L AS below", "0L AS above")
    bucket_expr = _LOG_BUCKET
    resolved_medians = []
    while True:
        ranges = _narrow_median_ranges(candidates, bucket_expr).toArrow()
        resolved_medians.append(ranges.select(["trade_date", "median"]).drop_null())
        unresolved_ranges = ranges.filter(pc.field("median").is_null())
        if not unresolved_ranges:
            return _arrow_to_dataframe(spark, pa.concat_tables(resolved_medians)).toDF(
                "trade_date", output_column
            )
        candidates = join_by_date(values, _arrow_to_dataframe(spark, unresolved_ranges))
        candidates = candidates.filter("value >= low AND value <= high")
        bucket_expr = f"IF(held <= {sort_limit}, value, {_EVEN_BUCKET})"
