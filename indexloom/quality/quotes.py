"""Quote validation rules and detection of closes revised between deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from indexloom.functions.columns import alias_columns
from indexloom.operators.quotes import BAR_KEY, DELIVERY_ORDER, filter_usable_quotes
from indexloom.operators.skew import SKEW_ROW_THRESHOLD, split_skewed_keys


def _finite_less_than(left: str, right: str) -> str:
    """Build a SQL predicate for ``left < right`` that requires finite operands. Spark orders NaN above infinity."""
    return f"({left} > double('-infinity') AND {left} < {right} AND {right} < double('infinity'))"


# Maps each rule name to its violation condition. Violations are listed in this order.
QUOTE_RULES = {
    "no_key": "ticker IS NULL OR ticker = '' OR trade_date IS NULL",
    "no_close": "close_price IS NULL OR abs(close_price) >= double('infinity')",
    "non_positive_close": "close_price <= 0 AND close_price > double('-infinity')",
    "inverted_range": _finite_less_than("high_price", "low_price"),
    "close_outside_range": " OR ".join(
        [
            _finite_less_than("high_price", "close_price"),
            _finite_less_than("close_price", "low_price"),
        ]
    ),
    "negative_volume": "volume < 0",
    "weekend": "weekday(trade_date) >= 5",
}


def with_rule_violations(quotes: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the violated ``QUOTE_RULES``, or '' for a valid bar."""
    violation_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in QUOTE_RULES.items()
    )
    return quotes.selectExpr("*", f"concat_ws(',', {violation_exprs}) AS reasons")


def _summarise_revisions(deliveries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarise revisions per group of deliveries. Duplicates share a version and have a price change of 0."""
    delivery_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(DELIVERY_ORDER)})"
    return (
        deliveries.selectExpr(
            "*",
            f"dense_rank() {delivery_window} AS version",
            f"lag(close_price) {delivery_window} AS before",
        )
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                deliveries="bigint(max(version))",
                revisions="count_if(close_price <> before)",
                first_close="min_by(close_price, version)",
                final_close="max_by(close_price, version)",
                largest_step="max(abs(close_price - before))",
            )
        )
    )


def _merge_range_summaries(range_summaries: DataFrame) -> DataFrame:
    """Merge each bar's range partition summaries, including price changes across partition boundaries."""
    prev_close_expr = (
        f"lag(final_close) OVER (PARTITION BY {', '.join(BAR_KEY)} ORDER BY range_no)"
    )
    return (
        range_summaries.selectExpr("*", f"{prev_close_expr} AS before")
        .groupBy(*BAR_KEY)
        .agg(
            *alias_columns(
                deliveries="sum(deliveries)",
                revisions="sum(revisions) + count_if(first_close <> before)",
                first_close="min_by(first_close, range_no)",
                final_close="max_by(final_close, range_no)",
                largest_step="max(greatest(largest_step, abs(first_close - before)))",
            )
        )
    )


def quote_revisions(
    quotes: DataFrame, crowded_rows: int = SKEW_ROW_THRESHOLD
) -> DataFrame:
    """Return bars whose close changed between deliveries, with the revision count and largest change.

    Each non-skewed bar is sorted in a single task. Skewed bars, such as those polled all day, are
    range-partitioned by delivery order, summarised per partition and then merged.
    """
    non_skewed, skewed = split_skewed_keys(
        filter_usable_quotes(quotes), BAR_KEY, crowded_rows
    )
    bar_summaries = _summarise_revisions(non_skewed, BAR_KEY)
    if skewed is not None:
        partitioned = skewed.distinct().repartitionByRange(*BAR_KEY, *DELIVERY_ORDER)
        range_summaries = _summarise_revisions(
            partitioned.selectExpr("*", "spark_partition_id() AS range_no"),
            [*BAR_KEY, "range_no"],
        )
        bar_summaries = bar_summaries.unionByName(
            _merge_range_summaries(range_summaries)
        )
    return bar_summaries.filter("revisions > 0")
