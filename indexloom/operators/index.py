"""Compute the index level and its returns.

The level is the mean *price* of the members, not a mean of their returns, so it jumps when
membership changes. See ``indexloom.analytics.variants`` for indices without these jumps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.functions.numbers import exact_mean, percent_change
from indexloom.operators.ranking import select_top_members


def index_level(price_col: str = "price") -> Column:
    """Aggregate non-null prices to their exact mean, rounded to two decimal places; null if there are none."""
    return exact_mean(price_col, places=2)


def compute_index_levels(members: DataFrame) -> DataFrame:
    """Compute each date's ``index_value`` from the members present on that date."""
    return members.groupBy("trade_date").agg(*alias_columns(index_value=index_level()))


def with_returns(levels: DataFrame, series: Sequence[str] = ()) -> DataFrame:
    """Add ``daily_return``, ``daily_change`` and ``cumulative_return`` to a table with one level per date.

    Returns are percentages, and all three columns have two decimal places. The first date is the base
    of the cumulative return and has null daily values. ``series`` lists the columns to partition by
    when the table holds multiple indices.
    """
    partition_clause = f"PARTITION BY {', '.join(series)}" if series else ""
    series_window = f"OVER ({partition_clause} ORDER BY trade_date)"
    previous_level = f"lag(index_value) {series_window}"
    base_level = f"first_value(index_value) {series_window}"
    return levels.select(
        "*",
        *alias_columns(
            daily_return=percent_change("index_value", previous_level),
            daily_change=f"round(index_value - {previous_level}, 2)",
            cumulative_return=percent_change("index_value", base_level),
        ),
    )


def index_series(panel: DataFrame, size: int = INDEX_SIZE) -> DataFrame:
    """Compute the index level and returns for every date in a panel, using its first date as the base."""
    return with_returns(compute_index_levels(select_top_members(panel, size)))
