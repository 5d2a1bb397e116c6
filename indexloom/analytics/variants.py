"""Alternative index construction methods using the same panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.operators.calendar import (
    join_by_date,
    build_trading_calendar,
    with_calendar,
)
from indexloom.operators.index import index_level, with_returns
from indexloom.operators.keyed import prefilter_by_tickers
from indexloom.operators.ranking import select_top_members
from indexloom.operators.returns import (
    BY_TICKER,
    compute_daily_returns,
    compute_holding_returns,
    with_member_flag,
)
from indexloom.storage.scratch import materialize

BASE_LEVEL = 100
INDEX_SIZES = (10, 50, 100, 500, 3000)
FORWARD_FILL_DAYS = 5


def _compounded_level_sql(growth: str, frame: str = "ROWS UNBOUNDED PRECEDING") -> str:
    """Build SQL for the base level times the cumulative product of positive growth factors. Nulls count as 1."""
    return f"{BASE_LEVEL} * exp(coalesce(sum(ln({growth})) OVER (ORDER BY trade_date {frame}), 0))"


def _return_and_level_sql(prefix: str) -> list[str]:
    """Build SQL for ``<prefix>_return`` (null on the first date, 0 if missing later) and ``<prefix>_level``."""
    return [
        f"IF(day_no = 1, NULL, coalesce({prefix}_return, 0)) AS {prefix}_return",
        f"{_compounded_level_sql(f'1 + {prefix}_return')} AS {prefix}_level",
    ]


def _mean_returns(holding_returns: DataFrame) -> DataFrame:
    return holding_returns.groupBy("trade_date").agg(
        *alias_columns(held_count="count(*)", index_return="avg(price_return)")
    )


def equal_weight_returns(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Compute ``index_return`` as the mean return of the previous date's members, omitting dates with no returns."""
    return _mean_returns(compute_holding_returns(panel, members))


def compounded_mean_returns(
    holding_returns: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the count and mean of ``holding_returns`` and the compounded level for every date in ``calendar``."""
    return join_by_date(calendar, _mean_returns(holding_returns), "left").selectExpr(
        "trade_date",
        "coalesce(held_count, 0) AS held_count",
        *_return_and_level_sql("index"),
    )


def equal_weight_return_index(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Build an equal-weighted return index, rebalanced daily. The level is continuous across membership changes."""
    return compounded_mean_returns(
        compute_holding_returns(panel, members), build_trading_calendar(members)
    )


def divisor_index(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Build a divisor-adjusted version of the standard price-weighted index, holding one share of each member.

    The level is the sum of the members' positive prices divided by ``divisor``, which is adjusted to keep
    the level continuous across membership changes.
    """
    holdings_by_date = compute_holding_returns(panel, members).groupBy("trade_date")
    returns = holdings_by_date.agg(
        *alias_columns(
            index_return="sum(previous_price * price_return) / sum(previous_price)"
        )
    )
    totals = members.groupBy("trade_date").agg(
        *alias_columns(price_sum="sum(price) FILTER (WHERE price > 0)")
    )
    return (
        join_by_date(totals, returns, "left")
        .selectExpr("*", "row_number() OVER (ORDER BY trade_date) AS day_no")
        .selectExpr("trade_date", "price_sum", *_return_and_level_sql("index"))
        .selectExpr("*", "price_sum / index_level AS divisor")
    )


def cap_weighted_index(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Compute cap-weighted index and market returns using the previous date's market caps and members."""
    calendar = build_trading_calendar(members)
    stock_returns = with_member_flag(
        compute_daily_returns(panel, calendar).filter("previous_cap > 0"),
        members,
        "prev_date",
    )
    member_filter = "FILTER (WHERE is_member)"
    daily_returns = stock_returns.groupBy("trade_date").agg(
        *alias_columns(
            index_return=f"sum(previous_cap * price_return) {member_filter} / sum(previous_cap) {member_filter}",
            market_return="sum(previous_cap * price_return) / sum(previous_cap)",
        )
    )
    return join_by_date(calendar, daily_returns, "left").selectExpr(
        "trade_date", *_return_and_level_sql("index"), *_return_and_level_sql("market")
    )


def monthly_rebalanced_index(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Build an index that rebalances to equal weights on the first trading day of each month.

    Each basket is valued through the next rebalance date using each holding's latest positive price.
    """
    rebalance_date = (
        "IF(trunc(trade_date, 'month') = trunc(prev_date, 'month'), NULL, trade_date)"
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    schedule = build_trading_calendar(members).selectExpr(
        "trade_date",
        f"{rebalance_date} IS NOT NULL AS rebalances",
        f"coalesce(max({rebalance_date}) OVER (ORDER BY trade_date {preceding_frame}), trade_date) AS basket_date",
    )
    baskets = members.filter("price > 0").selectExpr(
        "trade_date AS basket_date", "ticker", "price AS basket_price"
    )
    prices = prefilter_by_tickers(panel.filter("price > 0"), members).select(
        "ticker", "trade_date", "price"
    )
    latest_price = "last_value(price) IGNORE NULLS OVER (PARTITION BY basket_date, ticker ORDER BY trade_date)"
    growth = (
        baskets.join(F.broadcast(schedule), "basket_date")
        .join(prices, ["ticker", "trade_date"], "left")
        .selectExpr(
            "trade_date",
            f"coalesce({latest_price}, basket_price) / basket_price AS growth",
        )
        .groupBy("trade_date")
        .agg(*alias_columns(held_count="count(*)", growth="avg(growth)"))
    )
    basket_level = _compounded_level_sql(
        "IF(rebalances, growth, NULL)", preceding_frame
    )
    return join_by_date(schedule, growth, "left").selectExpr(
        "trade_date",
        "basket_date",
        "coalesce(held_count, 0) AS held_count",
        f"{basket_level} * coalesce(growth, 1) AS index_level",
    )


def index_size_sweep(panel: DataFrame, sizes: Sequence[int] = INDEX_SIZES) -> DataFrame:
    """Compute levels, returns, member counts and additions for several index sizes from a single ranking."""
    ranked = with_calendar(
        select_top_members(panel, max(sizes)), build_trading_calendar(panel)
    )
    previous_rank = f"IF(lag(day_no) OVER ({BY_TICKER}) = day_no - 1, lag(cap_rank) OVER ({BY_TICKER}), NULL)"
    levels = (
        ranked.selectExpr("*", f"{previous_rank} AS previous_rank")
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, sorted(set(sizes))))})) AS index_size",
        )
        .filter("cap_rank <= index_size")
        .groupBy("index_size", "trade_date")
        .agg(
            *alias_columns(
                member_count="count(*)",
                additions="IF(max(day_no) = 1, NULL, count(*) - count_if(previous_rank <= index_size))",
                index_value=index_level(),
            )
        )
    )
    return with_returns(levels, series=["index_size"])


def forward_filled_rows(
    panel: DataFrame, carry_days: int = FORWARD_FILL_DAYS
) -> DataFrame:
    """Forward-fill gaps from each ticker's last complete row for up to ``carry_days`` trading days.

    Only the filled rows are returned.
    """
    if carry_days < 1:
        raise ValueError("Rows must be carried for at least one date")
    following_frame = f"ROWS BETWEEN 1 FOLLOWING AND {carry_days} FOLLOWING"
    following_dates = (
        f"collect_list(trade_date) OVER (ORDER BY trade_date {following_frame})"
    )
    calendar = build_trading_calendar(panel).selectExpr(
        "trade_date", "next_date", f"{following_dates} AS following"
    )
    complete_rows = panel.dropna(subset=["price", "market_cap"])
    return (
        with_calendar(
            complete_rows.selectExpr(
                "*", f"lead(trade_date) OVER ({BY_TICKER}) AS resumes"
            ),
            calendar,
        )
        .filter("NOT (resumes <=> next_date)")
        .selectExpr(
            "ticker",
            "explode(filter(following, day -> resumes IS NULL OR day < resumes)) AS trade_date",
            "price",
            "market_cap",
        )
    )


def gap_filled_index(
    panel: DataFrame, size: int = INDEX_SIZE, carry_days: int = FORWARD_FILL_DAYS
) -> DataFrame:
    """Compute the index level with short gaps forward-filled so that a missing quote does not remove a member."""
    filled_rows = materialize(forward_filled_rows(panel, carry_days)).selectExpr(
        "*", "true AS is_carried"
    )
    filled_panel = panel.selectExpr("*", "false AS is_carried").unionByName(filled_rows)
    levels = (
        select_top_members(filled_panel.dropna(subset=["price", "market_cap"]), size)
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                carried_members="count_if(is_carried)",
                member_count="count(*)",
                index_value=index_level(),
            )
        )
    )
    return (
        filled_panel.groupBy("trade_date")
        .agg(*alias_columns(carried_rows="count_if(is_carried)"))
        .join(levels, "trade_date", "left")
        .fillna(0, ["carried_members", "member_count"])
    )
