"""Distinguish stock splits and bad ticks from real price moves, and correct the panel for both.

The index level is a mean of prices, so either one shifts it without any real gain or loss.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from indexloom.operators.returns import BY_TICKER

# Minimum factor by which a price must rise or fall between consecutive rows to count as a jump.
JUMP_FACTOR = 1.4

# Minimum share count change factor for a split, however small the price move. Low enough to detect an 11-for-10 split.
SPLIT_FACTOR = 1.08

# Number of positive prices compared on each side, which is also the longest detectable run of bad ticks.
NEIGHBOURS = 3

_BY_DATE = f"IGNORE NULLS OVER ({BY_TICKER})"


def _abs_log_ratio(numerator: str, denominator: str) -> str:
    return f"abs(ln({numerator} / {denominator}))"


def _with_bad_tick_flag(panel: DataFrame, log_threshold: str) -> DataFrame:
    """Add ``quote``, a struct of price and market cap for rows with a positive price, and ``is_misprint``.

    A bad tick is a spike relative to the nearest differing prices on both sides, which agree with each other in
    price or, across a split, in market cap. At most half of the prices in its window are at the same level.
    """
    offsets = range(1, NEIGHBOURS + 1)
    neighbour_exprs = {
        name: f"array_compact(array({', '.join(f'{window_fn}(quote, {offset}) {_BY_DATE}' for offset in offsets)})) AS {name}"
        for name, window_fn in (("earlier", "lag"), ("later", "lead"))
    }
    differing_exprs = [
        f"filter({name}, it -> {_abs_log_ratio('it.price', 'quote.price')} >= {log_threshold}) AS far_{name}"
        for name in neighbour_exprs
    ]
    before = "get(far_earlier, 0)"
    after = "get(far_later, 0)"
    spike_size = f"least({_abs_log_ratio('quote.price', f'{before}.price')}, {_abs_log_ratio('quote.price', f'{after}.price')})"
    neighbour_diff = f"least({_abs_log_ratio(f'{before}.price', f'{after}.price')}, {_abs_log_ratio(f'{before}.cap', f'{after}.cap')})"
    is_bad_tick = f"""(quote.price > {before}.price) = (quote.price > {after}.price)
        AND {neighbour_diff} < least({spike_size} / 2, {log_threshold})
        AND 2 * (size(far_earlier) + size(far_later)) > size(earlier) + size(later)"""
    quote_expr = "IF(price > 0, struct(price, IF(market_cap > 0, market_cap, NULL) AS cap), NULL)"
    return (
        panel.selectExpr("*", f"{quote_expr} AS quote")
        .selectExpr("*", *neighbour_exprs.values())
        .selectExpr("*", *differing_exprs)
        .selectExpr(
            *panel.columns,
            "quote",
            f"IF(quote IS NULL, NULL, coalesce({is_bad_tick}, false)) AS is_misprint",
        )
    )


def _with_jump_kind(panel: DataFrame, factor: float) -> DataFrame:
    """Add ``price_ratio`` (relative to the ticker's previous positive price), ``kind`` and ``split_ratio``."""
    log_threshold = f"{math.log(factor)}D"
    share_change = _abs_log_ratio("new_shares", "old_shares")
    # A split must explain most of the price move, and the share count must be stable before and after it.
    is_split = f"""{share_change} >= {math.log(SPLIT_FACTOR)}D
        AND abs(ln(sound / previous * new_shares / old_shares)) < {share_change} / 2
        AND coalesce({_abs_log_ratio('newer_shares', 'new_shares')}, 0) < {share_change} / 2
        AND coalesce({_abs_log_ratio('older_shares', 'old_shares')}, 0) < {share_change} / 2"""
    kind_expr = f"""CASE WHEN is_misprint THEN 'misprint'
                    WHEN previous IS NULL AND {_abs_log_ratio('next', 'sound')} >= {log_threshold} THEN 'unconfirmed'
                    WHEN next IS NULL AND (is_split OR has_jumped) THEN 'unconfirmed'
                    WHEN follows_first AND has_jumped THEN 'rebound'
                    WHEN is_split THEN 'split'
                    WHEN has_jumped THEN 'move'
                    WHEN follows_misprint AND sound IS NOT NULL THEN 'rebound' END"""
    return (
        _with_bad_tick_flag(panel, log_threshold)
        .selectExpr("*", "IF(is_misprint, NULL, quote.price) AS sound")
        .selectExpr("*", "quote.cap / sound AS shares")
        .selectExpr(
            "*",
            f"quote.price / lag(quote.price) {_BY_DATE} AS price_ratio",
            f"lag(is_misprint) {_BY_DATE} AS follows_misprint",
            f"lag(sound, 2) {_BY_DATE} IS NULL AS follows_first",
            f"lag(sound) {_BY_DATE} AS previous",
            f"lead(sound) {_BY_DATE} AS next",
            f"lag(shares, 2) {_BY_DATE} AS older_shares",
            f"lag(shares) {_BY_DATE} AS old_shares",
            f"coalesce(shares, lead(shares) {_BY_DATE}) AS new_shares",
            f"IF(shares IS NULL, lead(shares, 2) {_BY_DATE}, lead(shares) {_BY_DATE}) AS newer_shares",
        )
        .selectExpr(
            "*",
            f"{is_split} AS is_split",
            f"{_abs_log_ratio('sound', 'previous')} >= {log_threshold} AS has_jumped",
        )
        .selectExpr("*", f"{kind_expr} AS kind")
        .selectExpr(
            *panel.columns,
            "price_ratio",
            "kind",
            "IF(kind = 'split', new_shares / old_shares, NULL) AS split_ratio",
        )
    )


def price_jumps(panel: DataFrame, factor: float = JUMP_FACTOR) -> DataFrame:
    """Return all price jumps and splits, classified by ``kind``.

    A 'misprint' (bad tick) is a brief deviation from the surrounding prices. In a 'split', the implied share count
    changes permanently by ``split_ratio``, in the opposite direction to the price. A ticker's first or last price
    is 'unconfirmed' if it differs from its neighbour by at least ``factor``, as is a split on the last date. The
    reversal after a bad tick or an unconfirmed first price is a 'rebound'. Any other jump is a real 'move'.
    """
    jumps = _with_jump_kind(panel, factor).filter("kind IS NOT NULL")
    return jumps.select("ticker", "trade_date", "kind", "price_ratio", "split_ratio")


def repaired_panel(panel: DataFrame, factor: float = JUMP_FACTOR) -> DataFrame:
    """Return the panel with bad ticks and unconfirmed values set to null, and prices back-adjusted for splits."""
    log_split_ratio = "coalesce(ln(split_ratio), 0)"
    running_log_sum = (
        f"sum({log_split_ratio}) OVER ({BY_TICKER} ROWS UNBOUNDED PRECEDING)"
    )
    total_log_sum = f"sum({log_split_ratio}) OVER ({BY_TICKER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return _with_jump_kind(panel, factor).selectExpr(
        "ticker",
        "trade_date",
        f"IF(kind IN ('misprint', 'unconfirmed'), NULL, price / exp({total_log_sum} - {running_log_sum})) AS price",
        "IF(kind IN ('misprint', 'unconfirmed'), NULL, market_cap) AS market_cap",
    )
