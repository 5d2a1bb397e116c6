"""The top common factors in daily returns, computed by tall-and-skinny singular value decomposition.

The return matrix has one column per date, so its Gram matrix is dates by dates regardless of the
number of tickers. The factors are the Gram matrix's leading eigenvectors. For a few years of dates,
tasks accumulate it in a single pass. For longer histories it is never materialized: each pass
multiplies it by a block of vectors until their span contains the factors (block Lanczos iteration).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from indexloom.functions.columns import alias_columns
from indexloom.models.matrix import (
    Blocks,
    to_array_column,
    clip_returns,
    map_return_blocks,
    collect_price_histories,
)
from indexloom.operators.calendar import collect_distinct_dates
from indexloom.storage.scratch import materialize

NUM_FACTORS = 3
MIN_RETURNS = 60
RETURN_LIMIT = 0.2

# The Gram matrix for this many dates takes 8 MB.
MAX_SINGLE_PASS_DATES = 1000

_OVERSAMPLING_VECTORS = 30
_TOLERANCE = 1e-12

# Multiplies the Gram matrix by a block of column vectors; returns the product and the Gram matrix's trace.
GramProduct = Callable[[np.ndarray], tuple[np.ndarray, float]]


def _compute_gram_product(
    histories: DataFrame, dates: Sequence[date], min_returns: int, vectors: np.ndarray
) -> tuple[np.ndarray, float]:
    num_vectors = vectors.shape[1]

    def compute_partition_product(blocks: Blocks) -> Iterator[dict]:
        # The extra last column accumulates the diagonal of the Gram matrix.
        product = np.zeros((len(vectors), num_vectors + 1))
        for _, returns in blocks:
            clipped = clip_returns(returns, RETURN_LIMIT)
            product += np.column_stack(
                [clipped.T @ (clipped @ vectors), (clipped * clipped).sum(axis=0)]
            )
        yield {
            "row": np.arange(len(vectors), dtype=np.int32),
            "products": to_array_column(product),
        }

    cells = (
        map_return_blocks(
            histories,
            dates,
            min_returns,
            compute_partition_product,
            "row INT, products ARRAY<DOUBLE>",
        )
        .selectExpr("row", "posexplode(products) AS (col, product)")
        .groupBy("row", "col")
        .agg(*alias_columns(total="sum(product)"))
        .toArrow()
    )
    totals = np.zeros((len(vectors), num_vectors + 1))
    totals[cells["row"].to_numpy(), cells["col"].to_numpy()] = cells["total"].to_numpy()
    return totals[:, :num_vectors], totals[:, num_vectors].sum()


def _compute_leading_eigenvectors(
    gram_product: GramProduct, initial_basis: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` leading eigenvectors as columns, and their eigenvalues as fractions of the trace.

    The orthonormal ``initial_basis`` is extended with its Gram products until the Ritz vectors
    converge. A basis that already spans the full space needs no further iterations.
    """
    basis = initial_basis
    products, trace = gram_product(initial_basis)
    while True:
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:k]
        coefficients = coefficients[:, ::-1][:, :k]
        vectors = basis @ coefficients
        is_full_basis = basis.shape[1] == len(basis)
        if (
            is_full_basis
            or np.linalg.norm(products @ coefficients - vectors * eigenvalues)
            <= _TOLERANCE * eigenvalues[0]
        ):
            return vectors, np.maximum(eigenvalues, 0) / (trace or 1)
        extended_basis = np.linalg.qr(
            np.hstack([basis, products[:, -initial_basis.shape[1] :]])
        )[0]
        new_vectors = extended_basis[:, basis.shape[1] :]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, gram_product(new_vectors)[0]])


def _factors(
    gram_product: GramProduct, dates: int, num_factors: int, one_pass_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the factors as columns, each with its largest-magnitude entry positive, and their explained shares."""
    factors = np.zeros((dates, num_factors))
    shares = np.zeros(num_factors)
    if dates == 0:
        return factors, shares
    if dates <= one_pass_dates:
        initial_basis = np.eye(dates)
    else:
        initial_basis = np.linalg.qr(
            np.random.default_rng(0).standard_normal(
                (dates, num_factors + _OVERSAMPLING_VECTORS)
            )
        )[0]
    vectors, explained_shares = _compute_leading_eigenvectors(
        gram_product, initial_basis, num_factors
    )
    for i, vector in enumerate(vectors.T):
        factors[:, i] = vector * np.sign(vector[np.argmax(np.abs(vector))])
        shares[i] = explained_shares[i]
    return factors, shares


def return_factors(
    panel: DataFrame,
    num_factors: int = NUM_FACTORS,
    min_returns: int = MIN_RETURNS,
    one_pass_dates: int = MAX_SINGLE_PASS_DATES,
) -> DataFrame:
    """Return each ticker's ``loading`` on the top ``num_factors`` factors, and each factor's ``explained_share``.

    Returns are clipped to ``[-RETURN_LIMIT, RETURN_LIMIT]`` and are neither centred nor scaled.
    """
    dates = collect_distinct_dates(panel)
    histories = materialize(collect_price_histories(panel))
    gram_product = partial(_compute_gram_product, histories, dates, min_returns)
    factors, shares = _factors(gram_product, len(dates), num_factors, one_pass_dates)

    def compute_partition_loadings(blocks: Blocks) -> Iterator[dict]:
        for tickers, returns in blocks:
            yield {
                "ticker": tickers.take(np.repeat(np.arange(len(tickers)), num_factors)),
                "factor_no": np.tile(
                    np.arange(1, num_factors + 1, dtype=np.int32), len(tickers)
                ),
                "loading": (clip_returns(returns, RETURN_LIMIT) @ factors).ravel(),
                "explained_share": np.tile(shares, len(tickers)),
            }

    schema = "ticker STRING, factor_no INT, loading DOUBLE, explained_share DOUBLE"
    return map_return_blocks(
        histories, dates, min_returns, compute_partition_loadings, schema
    )
