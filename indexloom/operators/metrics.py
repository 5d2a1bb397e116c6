"""Report metrics computed from the stored tables, as typed values and as labelled summary rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.defaults import MOST_REMOVED_SHOWN, STABLE_MEMBERS_SHOWN
from indexloom.functions.columns import alias_columns
from indexloom.functions.numbers import exact_mean
from indexloom.functions.text import (
    format_date_label,
    format_list_label,
    format_number_label,
    format_percent_label,
    split_tickers,
)

# Display labels for the summary metrics, in report order.
METRIC_LABELS = {
    "trading_days": "Total Trading Days",
    "change_days": "Total Composition Changes",
    "total_return": "Total Return (%)",
    "average_return": "Average Daily Return (%)",
    "volatility": "Volatility (%)",
    "best_day": "Best Day",
    "best_return": "Best Daily Return (%)",
    "worst_day": "Worst Day",
    "worst_return": "Worst Daily Return (%)",
    "stable_members": "Most Stable Stocks (100% presence)",
    "most_removed": "Most Frequently Removed Stocks",
    "average_changes": "Avg # of Daily Ticker Changes",
}


def best_and_worst_day(return_column: str) -> list[Column]:
    """Build ``best_day`` and ``worst_day`` aggregates, ignoring null returns and breaking ties by earliest date."""
    not_null_filter = f"FILTER (WHERE {return_column} IS NOT NULL)"
    return alias_columns(
        best_day=f"min_by(trade_date, struct(-{return_column}, trade_date)) {not_null_filter}",
        worst_day=f"min_by(trade_date, struct({return_column}, trade_date)) {not_null_filter}",
    )


def compute_performance_metrics(index_values: DataFrame) -> DataFrame:
    """Aggregate an index series into one row of performance metrics, with returns in percent.

    ``total_return`` is the last cumulative return, or 0 for an empty series. ``volatility`` is
    the population standard deviation of the daily returns, not annualised.
    """
    return index_values.agg(
        *alias_columns(
            trading_days="count(*)",
            total_return="IF(count(*) = 0, 0D, max_by(cumulative_return, trade_date))",
            average_return=exact_mean("daily_return"),
            volatility="stddev_pop(daily_return)",
            best_return="max(daily_return)",
            worst_return="min(daily_return)",
        ),
        *best_and_worst_day("daily_return"),
    )


def compute_turnover_metrics(changes: DataFrame) -> DataFrame:
    """Return one row with the number of dates with changes (``change_days``) and ``average_changes`` per date.

    A replacement counts as two changes. The average includes unchanged dates and is null for empty input.
    """
    counts = changes.select(
        *alias_columns(
            moved=F.size(split_tickers("added")) + F.size(split_tickers("removed"))
        )
    )
    return counts.agg(
        *alias_columns(change_days="count_if(moved > 0)", average_changes="avg(moved)")
    )


def count_composition_days(composition: DataFrame) -> DataFrame:
    """Return one row with the number of distinct dates in ``composition``."""
    return composition.selectExpr("count(DISTINCT trade_date) AS composition_days")


def get_stable_members(
    composition: DataFrame, limit: int = STABLE_MEMBERS_SHOWN
) -> DataFrame:
    """Return the first ``limit`` tickers, in ascending order, that are members on every date."""
    appearances = composition.groupBy("ticker").agg(
        *alias_columns(appearances="count(*)")
    )
    stable_members = appearances.filter(
        F.col("appearances") == count_composition_days(composition).scalar()
    )
    return stable_members.orderBy("ticker").limit(limit)


def count_removals(changes: DataFrame) -> DataFrame:
    """Return the removal count and first removal date for each ticker."""
    removals = changes.select(
        "trade_date", *alias_columns(ticker=F.explode(split_tickers("removed")))
    )
    return removals.groupBy("ticker").agg(
        *alias_columns(removals="count(*)", first_removed="min(trade_date)")
    )


def get_most_removed(changes: DataFrame, limit: int = MOST_REMOVED_SHOWN) -> DataFrame:
    """Return the most frequently removed tickers, breaking ties by earliest removal date, then by ticker."""
    return (
        count_removals(changes)
        .orderBy(F.desc("removals"), "first_removed", "ticker")
        .limit(limit)
    )


def _format_percent_or_zero(column: str) -> Column:
    return F.when(F.expr(f"{column} <> 0"), format_percent_label(column)).otherwise(
        "0%"
    )


def _unpivot_metrics(metrics: DataFrame, **values: Column | str) -> DataFrame:
    """Unpivot a single row of metrics into one (``ordinal``, ``metric``, ``value``) row per metric."""
    stack_args = ", ".join(
        f"{ordinal}, '{label}', {name}"
        for ordinal, (name, label) in enumerate(METRIC_LABELS.items(), start=1)
        if name in values
    )
    return metrics.select(*alias_columns(**values)).selectExpr(
        f"stack({len(values)}, {stack_args}) AS (ordinal, metric, value)"
    )


def summary_metrics(
    index_values: DataFrame,
    composition: DataFrame,
    changes: DataFrame,
    stable_limit: int = STABLE_MEMBERS_SHOWN,
    removed_limit: int = MOST_REMOVED_SHOWN,
) -> DataFrame:
    """Build the labelled summary. Best and worst day rows are omitted if there are no daily returns."""
    performance = _unpivot_metrics(
        compute_performance_metrics(index_values),
        trading_days="string(trading_days)",
        total_return=format_percent_label("total_return"),
        average_return=_format_percent_or_zero("average_return"),
        volatility=_format_percent_or_zero("volatility"),
        best_day=format_date_label("best_day"),
        best_return=format_percent_label("best_return"),
        worst_day=format_date_label("worst_day"),
        worst_return=format_percent_label("worst_return"),
    ).filter(f"value IS NOT NULL OR metric = '{METRIC_LABELS['total_return']}'")
    turnover = _unpivot_metrics(
        compute_turnover_metrics(changes),
        change_days="string(change_days)",
        average_changes=F.coalesce(format_number_label("average_changes"), F.lit("0")),
    )
    stable_members = _unpivot_metrics(
        get_stable_members(composition, stable_limit),
        stable_members=format_list_label("sort_array(collect_list(ticker))"),
    )
    sorted_removals_expr = (
        "sort_array(collect_list(struct(-removals, first_removed, ticker, removals)))"
    )
    most_removed = _unpivot_metrics(
        get_most_removed(changes, removed_limit).selectExpr(
            f"{sorted_removals_expr} AS leavers"
        ),
        most_removed=format_list_label(
            "transform(leavers, it -> concat(it.ticker, '(', it.removals, ')'))"
        ),
    )
    return reduce(
        DataFrame.unionByName, [performance, turnover, stable_members, most_removed]
    )
