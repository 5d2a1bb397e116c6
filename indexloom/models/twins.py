"""Find ticker pairs with near-identical returns, using locality-sensitive hashing (LSH) to avoid a cross join.

The probability that two vectors fall on the same side of a random hyperplane depends only on the
angle between them (Charikar, 2002). Tickers that match on every hyperplane in a band share a
bucket. Pairs in the same bucket whose fingerprints are also close become candidates, and only those
are verified against the full vectors. Tickers with identical vectors are deduplicated first.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from indexloom.functions.columns import alias_columns
from indexloom.models.matrix import (
    to_array_column,
    clip_returns,
    map_return_blocks,
    collect_price_histories,
    register_pickle_by_value,
)
from indexloom.operators.skew import (
    join_salted,
    join_skewed,
    with_salt,
    aggregate_salted,
)
from indexloom.storage.scratch import materialize

register_pickle_by_value(__name__)

MIN_SIMILARITY = 0.98
MIN_RETURNS = 60
RETURN_LIMIT = 0.1

# Probability that a pair exactly at the threshold shares no bucket. It is lower for more similar pairs.
MISS_RATE = 0.001

# Buckets are split into tiles of about this many tickers, and each pair of tiles gets its own join key.
TILE_SIZE = 1000

_FINGERPRINT_WORDS = 4
_FINGERPRINT_BITS = 64 * _FINGERPRINT_WORDS

# Unrelated stocks still share the market factor, so they match on more than half of the hyperplanes.
_RANDOM_BIT_MATCH_PROBABILITY = 0.62
_TARGET_RANDOM_COLLISIONS = 8


class LshParams(NamedTuple):
    """The number of bands, the bits per band, and the maximum Hamming distance between fingerprints."""

    bands: int
    bits: int
    max_distance: int


def choose_lsh_params(
    ticker_count: int, min_similarity: float, miss_rate: float = MISS_RATE
) -> LshParams:
    """Scale the bits per band with the ticker count to keep buckets small, and add bands to maintain recall."""
    bit_mismatch_prob = math.acos(min_similarity) / math.pi
    bits = math.ceil(
        math.log(max(ticker_count, 1) / _TARGET_RANDOM_COLLISIONS)
        / -math.log(_RANDOM_BIT_MATCH_PROBABILITY)
    )
    bits = min(max(bits, 8), 48)
    band_miss_prob = max(1 - (1 - bit_mismatch_prob) ** bits, miss_rate)
    expected_distance = _FINGERPRINT_BITS * bit_mismatch_prob
    return LshParams(
        bands=math.ceil(math.log(miss_rate) / math.log(band_miss_prob)),
        bits=bits,
        max_distance=math.ceil(expected_distance + 5 * math.sqrt(expected_distance)),
    )


def _hash_return_vectors(
    panel: DataFrame, min_similarity: float, min_returns: int, seed: int
) -> tuple[DataFrame, LshParams]:
    """Return each ticker's unit ``vector``, ``digest``, ``fingerprint`` and ``buckets``, and the LSH parameters used."""
    dates, ticker_count = panel.selectExpr(
        "sort_array(collect_set(trade_date))", "approx_count_distinct(ticker)"
    ).collect()[0]
    lsh_params = choose_lsh_params(ticker_count, min_similarity)
    bands, bits, _ = lsh_params

    def hash_block(tickers: pa.Array, returns: np.ndarray) -> dict:
        vectors = clip_returns(returns, RETURN_LIMIT)
        norms = np.linalg.norm(vectors, axis=1)
        is_nonzero = norms > 0
        vectors = vectors[is_nonzero] / norms[is_nonzero, None]
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], _FINGERPRINT_BITS + bands * bits)
        )
        sign_bits = vectors @ hyperplanes > 0
        band_hashes = sign_bits[:, _FINGERPRINT_BITS:].reshape(-1, bands, bits) @ (
            1 << np.arange(bits)
        )
        return {
            "ticker": tickers.filter(is_nonzero),
            "vector": to_array_column(vectors),
            "fingerprint": to_array_column(
                np.packbits(sign_bits[:, :_FINGERPRINT_BITS], axis=1).view(np.int64)
            ),
            "buckets": to_array_column(band_hashes * bands + np.arange(bands)),
        }

    schema = "ticker STRING, vector ARRAY<DOUBLE>, fingerprint ARRAY<BIGINT>, buckets ARRAY<BIGINT>"
    hashed = map_return_blocks(
        collect_price_histories(panel),
        dates,
        min_returns,
        partial(starmap, hash_block),
        schema,
    )
    return materialize(hashed.selectExpr("*", "xxhash64(vector) AS digest")), lsh_params


def _find_duplicate_vectors(hashed: DataFrame) -> DataFrame:
    """Return the tickers with duplicate vectors, each with the smallest ticker in its group as ``original``."""
    vector_key = ["digest", "fingerprint"]
    salted = with_salt(hashed, "ticker")
    duplicate_groups = aggregate_salted(
        salted, *vector_key, original="min(ticker)", size="count(*)"
    ).filter("size > 1")
    return materialize(
        join_salted(salted, duplicate_groups, *vector_key).select("ticker", "original")
    )


def _expand_duplicate_pairs(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Propagate each original's pairs to its duplicates, and add the pairs within each duplicate group."""
    self_pairs = duplicates.filter("ticker = original").selectExpr(
        "ticker", "ticker", "1D"
    )
    pairs = materialize(
        pairs.union(self_pairs).selectExpr("*", "ticker_a = ticker_b AS same_group")
    )
    group_members = duplicates.selectExpr("original AS ticker_a", "ticker AS one")
    unmatched_pairs = pairs.join(
        duplicates.selectExpr("ticker AS ticker_a"), "ticker_a", "left_anti"
    )
    left_expanded = join_skewed(group_members, pairs, ["ticker_a"], "one").unionByName(
        unmatched_pairs.selectExpr("*", "ticker_a AS one")
    )
    # The second join fans out, so repartition now even though the row count is still small.
    left_expanded = left_expanded.repartition(
        int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "one"
    )
    return (
        join_skewed(
            left_expanded,
            duplicates.selectExpr("original AS ticker_b", "ticker AS copy"),
            ["ticker_b"],
            "one",
            "left",
        )
        .selectExpr("*", "coalesce(copy, ticker_b) AS other")
        .filter("NOT same_group OR one < other")
        .selectExpr(
            "least(one, other) AS ticker_a",
            "greatest(one, other) AS ticker_b",
            "similarity",
        )
    )


def _find_candidate_pairs(
    hashed: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return distinct same-bucket pairs with fingerprints within ``max_distance``, without shuffling the vectors."""
    bucket_entries = hashed.selectExpr(
        "ticker", "fingerprint", "explode(buckets) AS bucket"
    )
    skewed_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(*alias_columns(tiles=f"int(ceil(count(*) / {tile_size}))"))
        .filter("tiles > 1")
    )
    tiled = (
        bucket_entries.join(materialize(skewed_buckets), "bucket", "left")
        .fillna({"tiles": 1})
        .selectExpr("*", "pmod(hash(ticker), tiles) AS tile")
    )

    def build_join_side(suffix: str, *tile_exprs: str) -> DataFrame:
        word_exprs = [
            f"fingerprint[{word}] AS word_{word}_{suffix}"
            for word in range(_FINGERPRINT_WORDS)
        ]
        return tiled.selectExpr(
            "bucket", *tile_exprs, f"ticker AS ticker_{suffix}", *word_exprs
        )

    left = build_join_side(
        "a", "tile AS tile_a", "explode(sequence(0, tiles - 1)) AS tile_b"
    )
    right = build_join_side(
        "b", "explode(sequence(0, tiles - 1)) AS tile_a", "tile AS tile_b"
    )
    hamming_expr = " + ".join(
        f"bit_count(word_{word}_a ^ word_{word}_b)"
        for word in range(_FINGERPRINT_WORDS)
    )
    return (
        left.hint("merge")
        .join(right, ["bucket", "tile_a", "tile_b"])
        .filter(f"{hamming_expr} <= {max_distance} AND ticker_a < ticker_b")
        .select("ticker_a", "ticker_b")
        .distinct()
    )


def _verified(
    candidates: DataFrame, hashed: DataFrame, min_similarity: float
) -> DataFrame:
    cosine_expr = "aggregate(zip_with(vector_a, vector_b, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    return (
        candidates.join(
            hashed.selectExpr("ticker AS ticker_a", "vector AS vector_a"), "ticker_a"
        )
        .join(hashed.selectExpr("ticker AS ticker_b", "vector AS vector_b"), "ticker_b")
        .selectExpr("ticker_a", "ticker_b", f"least({cosine_expr}, 1D) AS similarity")
        .filter(f"similarity >= {min_similarity}D")
    )


def twin_listings(
    panel: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_returns: int = MIN_RETURNS,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return ticker pairs whose clipped daily returns have a cosine ``similarity`` of at least ``min_similarity``.

    The reported similarities are exact. A qualifying pair is missed with a probability of at most
    about ``MISS_RATE``.
    """
    hashed, lsh_params = _hash_return_vectors(panel, min_similarity, min_returns, seed)

    def find_pairs(tickers: DataFrame) -> DataFrame:
        return _verified(
            _find_candidate_pairs(tickers, lsh_params.max_distance, tile_size),
            hashed,
            min_similarity,
        )

    duplicates = _find_duplicate_vectors(hashed)
    if duplicates.isEmpty():
        return find_pairs(hashed)
    deduplicated = hashed.join(
        duplicates.filter("ticker <> original"), "ticker", "left_anti"
    )
    return _expand_duplicate_pairs(find_pairs(deduplicated), duplicates)
