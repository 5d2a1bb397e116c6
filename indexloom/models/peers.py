"""Find the most correlated stocks across the whole market for each current index member."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.dates import on_dates
from indexloom.models.matrix import (
    to_array_column,
    map_return_blocks,
    collect_price_histories,
    register_pickle_by_value,
)
from indexloom.operators.calendar import collect_distinct_dates
from indexloom.operators.ranking import select_top_members

register_pickle_by_value(__name__)

PEERS_PER_MEMBER = 5
MIN_PAIRED_DAYS = 60

# Maximum number of members whose returns are broadcast at once. A larger index takes multiple passes.
MEMBERS_PER_PASS = 500

# Below this fraction of the sum of squares, a variance computed by subtraction suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def _centred_correlation(x: np.ndarray, y: np.ndarray) -> float:
    is_paired = ~np.isnan(x + y)
    x, y = x[is_paired], y[is_paired]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def compute_pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping date count and the correlation on those dates for each ``left``/``right`` row pair.

    The correlation is NaN if fewer than ``min_days`` dates overlap or either series is constant on them.
    """
    left_mask = (~np.isnan(left)).astype(float)
    right_mask = (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    paired_days = left_mask @ right_mask.T
    sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
    sum_sq_x = (x * x) @ right_mask.T
    sum_sq_y = left_mask @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / paired_days
        sq_dev_y = sum_sq_y - sum_y**2 / paired_days
        correlations = (x @ y.T - sum_x * sum_y / paired_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    is_valid = (paired_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlations[~is_valid] = np.nan
    is_unstable = is_valid & (
        (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x)
        | (sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y)
    )
    for row, column in np.argwhere(is_unstable):
        correlations[row, column] = _centred_correlation(left[row], right[column])
    return paired_days.astype(np.int64), np.clip(correlations, -1, 1)


def _find_peer_candidates(
    panel: DataFrame,
    members: DataFrame,
    dates: Sequence[date],
    num_peers: int,
    min_days: int,
) -> DataFrame:
    """Return each block's top peer candidates per member. ``members`` must be small enough to broadcast."""
    member_rows = map_return_blocks(
        collect_price_histories(
            panel.join(members.hint("broadcast"), "ticker", "left_semi")
        ),
        dates,
        min_days,
        lambda blocks: (
            {"ticker": tickers, "returns": to_array_column(returns)}
            for tickers, returns in blocks
        ),
        "ticker STRING, returns ARRAY<DOUBLE>",
    ).collect()
    members_broadcast = panel.sparkSession.sparkContext.broadcast(
        (
            np.array([row.ticker for row in member_rows], dtype=object),
            np.array([row.returns for row in member_rows]).reshape(
                len(member_rows), len(dates)
            ),
        )
    )

    def find_block_peers(tickers: pa.Array, returns: np.ndarray) -> dict:
        member_tickers, member_returns = members_broadcast.value
        block_tickers = tickers.to_numpy(zero_copy_only=False)
        ticker_order = np.argsort(block_tickers)
        block_tickers = block_tickers[ticker_order]
        paired_days, correlations = compute_pairwise_correlations(
            member_returns, returns[ticker_order], min_days
        )
        # Take one extra candidate to allow for a self-match. NaN sorts last; ties keep ticker order.
        col_idx = np.argsort(-correlations, axis=1, kind="stable")[:, : num_peers + 1]
        row_idx = np.broadcast_to(
            np.arange(len(member_tickers))[:, None], col_idx.shape
        )
        is_valid = ~np.isnan(correlations[row_idx, col_idx]) & (
            member_tickers[row_idx] != block_tickers[col_idx]
        )
        row_idx = row_idx[is_valid]
        col_idx = col_idx[is_valid]
        return {
            "ticker": pa.array(member_tickers[row_idx], tickers.type),
            "peer": pa.array(block_tickers[col_idx], tickers.type),
            "paired_days": paired_days[row_idx, col_idx],
            "correlation": correlations[row_idx, col_idx],
        }

    schema = "ticker STRING, peer STRING, paired_days BIGINT, correlation DOUBLE"
    return map_return_blocks(
        collect_price_histories(panel),
        dates,
        min_days,
        partial(starmap, find_block_peers),
        schema,
    )


def member_peers(
    panel: DataFrame,
    size: int = INDEX_SIZE,
    num_peers: int = PEERS_PER_MEMBER,
    min_days: int = MIN_PAIRED_DAYS,
    members_per_pass: int = MEMBERS_PER_PASS,
) -> DataFrame:
    """Return the top ``num_peers`` other tickers by return correlation for each member on the latest date.

    The search is exact. Each task multiplies its blocks of the return matrix by the members' returns
    and keeps only the top candidates per block, so the full table of pairs is never built.
    """
    dates = collect_distinct_dates(panel)
    latest_members = select_top_members(
        panel.filter(on_dates("trade_date", dates[-1:])), size
    )
    candidate_batches = []
    for offset in range(0, size, members_per_pass):
        members = latest_members.filter(
            f"cap_rank > {offset} AND cap_rank <= {offset + members_per_pass}"
        )
        candidate_batches.append(
            _find_peer_candidates(panel, members, dates, num_peers, min_days)
        )
    rank_expr = (
        "row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer)"
    )
    return (
        reduce(DataFrame.unionByName, candidate_batches)
        .selectExpr(
            "ticker", f"{rank_expr} AS peer_rank", "peer", "paired_days", "correlation"
        )
        .filter(f"peer_rank <= {num_peers}")
    )
