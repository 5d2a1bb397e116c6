"""Detect data quality issues in the stored panel that distort the index, and measure the impact of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.functions.dates import on_dates
from indexloom.operators.calendar import (
    collect_distinct_dates,
    join_by_date,
    build_trading_calendar,
    with_calendar,
)
from indexloom.operators.index import index_level
from indexloom.operators.keyed import get_latest_per_key, lookup_by_keys
from indexloom.operators.medians import compute_daily_medians
from indexloom.operators.quotes import (
    BAR_KEY,
    get_latest_closes,
    filter_usable_quotes,
    with_price,
)
from indexloom.operators.ranking import select_top_members, get_top_n_per_group
from indexloom.operators.returns import (
    BY_TICKER,
    compute_daily_returns,
    with_member_flag,
)
from indexloom.session import run_concurrently
from indexloom.storage.scratch import materialize

MIN_STALE_DAYS = 5
OUTLIER_THRESHOLD = 10.0

_TICKER_WINDOW = f"OVER ({BY_TICKER})"


def reconcile_panel(panel: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return mismatches between stored prices and the latest delivered closes, on dates present in both.

    ``finding`` is 'only_stored', 'only_quoted' or 'price_differs'. The shared dates are collected
    first to avoid shuffling either table's rows for other dates.
    """
    stored_dates, quoted_dates = run_concurrently(
        panel.sparkSession,
        lambda: collect_distinct_dates(panel),
        lambda: collect_distinct_dates(filter_usable_quotes(quotes)),
    )
    is_shared_date = on_dates(
        "trade_date", sorted(set(stored_dates) & set(quoted_dates))
    )
    stored = panel.filter(is_shared_date).selectExpr(
        *BAR_KEY, "price AS stored_price", "true AS is_stored"
    )
    quoted = with_price(get_latest_closes(quotes.filter(is_shared_date))).selectExpr(
        *BAR_KEY, "price AS quoted_price"
    )
    finding_expr = """CASE WHEN quoted_price IS NULL THEN 'only_stored'
                      WHEN is_stored IS NULL THEN 'only_quoted'
                      WHEN NOT (stored_price <=> quoted_price) THEN 'price_differs' END"""
    return (
        stored.join(quoted, list(BAR_KEY), "full")
        .selectExpr(
            *BAR_KEY, f"{finding_expr} AS finding", "stored_price", "quoted_price"
        )
        .filter("finding IS NOT NULL")
    )


def find_panel_gaps(panel: DataFrame) -> DataFrame:
    """Find ranges of trading dates with no price between each ticker's first and last priced dates."""
    calendar = build_trading_calendar(panel)
    gaps = (
        panel.filter("price IS NOT NULL")
        .selectExpr(
            "*",
            f"lag(trade_date) {_TICKER_WINDOW} AS last_priced",
            f"lag(price) {_TICKER_WINDOW} AS price_before",
        )
        .transform(with_calendar, calendar)
        .filter("last_priced < prev_date")
        .selectExpr(
            "ticker",
            "last_priced AS trade_date",
            "prev_date AS gap_end",
            "day_no AS resumed",
            "price_before",
            "price",
        )
    )
    return with_calendar(gaps, calendar).selectExpr(
        "ticker",
        "next_date AS gap_start",
        "gap_end",
        "resumed - day_no - 1L AS missing_days",
        "price_before",
        "price AS price_after",
    )


def find_stale_prices(
    panel: DataFrame, members: DataFrame, min_days: int = MIN_STALE_DAYS
) -> DataFrame:
    """Find prices unchanged for at least ``min_days`` consecutive trading days, and count their days in the index."""
    if min_days < 2:
        raise ValueError("A price needs at least two dates to stand still")
    unchanged_prices = (
        panel.filter("price IS NOT NULL")
        .selectExpr(
            "*",
            f"IF(lag(price) {_TICKER_WINDOW} = price, lag(trade_date) {_TICKER_WINDOW}, NULL) AS repeats_date",
            f"lead(price) {_TICKER_WINDOW} = price AS is_repeated",
        )
        .filter("repeats_date IS NOT NULL OR is_repeated")
        .transform(with_calendar, build_trading_calendar(members))
        .selectExpr(
            "*",
            f"max(IF(repeats_date = prev_date, NULL, trade_date)) {_TICKER_WINDOW} AS start_date",
        )
    )
    return (
        with_member_flag(unchanged_prices, members)
        .groupBy("ticker", "start_date", "price")
        .agg(
            *alias_columns(
                end_date="max(trade_date)",
                run_days="count(*)",
                member_days="count_if(is_member)",
            )
        )
        .filter(f"run_days >= {min_days}")
        .select("ticker", "start_date", "end_date", "run_days", "price", "member_days")
    )


def find_return_outliers(
    panel: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find returns more than ``threshold`` median absolute deviations (MAD) from their date's median.

    Both medians are exact. Dates with a MAD of 0 produce no rows.
    """
    returns = materialize(compute_daily_returns(panel).select(*BAR_KEY, "price_return"))
    medians = compute_daily_medians(returns, "price_return", "median_return")
    returns_with_median = join_by_date(returns, medians)
    daily_mad = compute_daily_medians(
        returns_with_median, "abs(price_return - median_return)", "spread"
    )
    return (
        join_by_date(returns_with_median, daily_mad)
        .withColumn("score", F.expr("try_divide(price_return - median_return, spread)"))
        .filter(f"abs(score) > {threshold}D")
        .select(*BAR_KEY, "price_return", "median_return", "score")
    )


def compute_restatement_impact(
    panel: DataFrame, updates: DataFrame, size: int = INDEX_SIZE
) -> DataFrame:
    """Compute how upserting ``updates`` would change the rows, index level and members of each affected date."""
    latest_updates = materialize(
        get_latest_per_key(updates, BAR_KEY, ["update_id"]).select(*panel.columns)
    )
    affected_panel = panel.filter(
        on_dates("trade_date", collect_distinct_dates(latest_updates))
    )
    existing_rows = materialize(lookup_by_keys(affected_panel, latest_updates, BAR_KEY))
    # Rows without an update yield the same membership candidates before and after the upsert.
    unchanged_candidates = materialize(
        select_top_members(
            affected_panel.join(latest_updates, list(BAR_KEY), "left_anti"), size
        ).select(*panel.columns)
    )

    # Wrap the values in a struct for a null-safe comparison.
    values_struct = "struct(price, market_cap)"
    row_changes = (
        latest_updates.join(
            existing_rows.selectExpr(*BAR_KEY, f"{values_struct} AS stored"),
            list(BAR_KEY),
            "left",
        )
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                inserted_rows="count_if(stored IS NULL)",
                changed_rows=f"count_if(stored <> {values_struct})",
            )
        )
    )
    combined_members = (
        get_top_n_per_group(unchanged_candidates.unionByName(existing_rows), size)
        .selectExpr("*", "false AS is_after")
        .unionByName(
            get_top_n_per_group(
                unchanged_candidates.unionByName(latest_updates), size
            ).selectExpr("*", "true AS is_after")
        )
    )
    index_changes = combined_members.groupBy("trade_date").agg(
        *alias_columns(
            level_before=index_level("IF(is_after, NULL, price)"),
            level_after=index_level("IF(is_after, price, NULL)"),
            members_before="collect_list(ticker) FILTER (WHERE NOT is_after)",
            members_after="collect_list(ticker) FILTER (WHERE is_after)",
        )
    )
    return row_changes.join(index_changes, "trade_date").selectExpr(
        *row_changes.columns,
        "level_before",
        "level_after",
        "bigint(size(array_except(members_after, members_before))) AS members_in",
        "bigint(size(array_except(members_before, members_after))) AS members_out",
    )
