"""A distributed return matrix with one row per ticker and one column per trading date.

Rows are partitioned across the cluster. Row length is bounded by the calendar, so tasks process
dense blocks of rows with NumPy.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from indexloom.functions.columns import alias_columns

_CELLS_PER_BLOCK = 500_000

# One partition of the return matrix, as (tickers, returns) blocks.
Blocks = Iterator[tuple[pa.Array, np.ndarray]]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def collect_price_histories(panel: DataFrame) -> DataFrame:
    """Aggregate each ticker's positive prices into an unordered ``history`` array."""
    history_expr = "collect_list(struct(unix_date(trade_date) AS day, price))"
    return (
        panel.filter("price > 0")
        .groupBy("ticker")
        .agg(*alias_columns(history=history_expr))
    )


def _build_return_matrix(histories: pa.Array, epoch_days: np.ndarray) -> np.ndarray:
    points = histories.flatten()
    row_idx = np.repeat(np.arange(len(histories)), histories.value_lengths().to_numpy())
    prices = np.full((len(histories), len(epoch_days) + 1), np.nan)
    prices[row_idx, np.searchsorted(epoch_days, points.field("day").to_numpy()) + 1] = (
        points.field("price").to_numpy()
    )
    return prices[:, 1:] / prices[:, :-1] - 1


def map_return_blocks(
    histories: DataFrame,
    dates: Sequence[date],
    min_returns: int,
    func: Callable[[Blocks], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's blocks, skipping tickers with fewer than ``min_returns`` returns.

    Each block has one column per date in ``dates``, with NaN for missing returns. ``func`` yields
    batches of rows as dicts keyed by the column names in ``schema``.
    """
    epoch_days = np.array(dates, dtype="datetime64[D]").astype(np.int64)
    rows_per_block = max(1, _CELLS_PER_BLOCK // max(1, len(epoch_days)))

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Blocks:
        for batch in batches:
            for offset in range(0, batch.num_rows, rows_per_block):
                block = batch.slice(offset, rows_per_block)
                returns = _build_return_matrix(block["history"], epoch_days)
                has_min_returns = (
                    np.count_nonzero(~np.isnan(returns), axis=1) >= min_returns
                )
                if has_min_returns.any():
                    yield block["ticker"].filter(has_min_returns), returns[
                        has_min_returns
                    ]

    return histories.mapInArrow(
        lambda batches: map(pa.RecordBatch.from_pydict, func(iter_blocks(batches))),
        schema,
    )


def clip_returns(returns: np.ndarray, limit: float) -> np.ndarray:
    """Clip returns to ``[-limit, limit]`` so that a bad tick cannot dominate, and fill missing values with 0."""
    return np.nan_to_num(np.clip(returns, -limit, limit))


def to_array_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))
