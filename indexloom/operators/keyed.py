"""Deduplication, lookups and upserts for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns

# Approximate size of a short key, such as a ticker and a date, in the hash table of a broadcast join.
_BROADCAST_BYTES_PER_KEY = 100


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Spark applies the rank filter map-side before the shuffle, so even a heavily skewed key
    shuffles only one row per task.
    """
    order_clause = ", ".join(f"{column} DESC" for column in order_by)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_clause})"
    )
    return (
        df.selectExpr("*", f"{rank_expr} AS _recency")
        .filter("_recency = 1")
        .drop("_recency")
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a batch to one row per key.

    With ``order_by``, the highest version is kept. Without it, exact duplicates are dropped and
    conflicting rows fail the job, because a DataFrame has no row order to break the tie.
    """
    if order_by:
        return get_latest_per_key(df, key, order_by)
    row_expr = f"struct({', '.join(df.columns)})"
    error_expr = (
        f"concat('Conflicting rows for key ', string(struct({', '.join(key)})))"
    )
    return (
        df.groupBy(*key)
        .agg(
            *alias_columns(
                _row=f"IF(min({row_expr}) <=> max({row_expr}), min({row_expr}), raise_error({error_expr}))"
            )
        )
        .select("_row.*")
    )


def prefilter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Cheaply prefilter to the given tickers before an exact join, with rare false positives.

    The semi join compares 64-bit hashes, which Spark probes much faster than strings.
    """
    hashes = tickers.selectExpr("xxhash64(ticker) AS _hash")
    return df.join(hashes, F.expr("xxhash64(ticker) = _hash"), "left_semi")


def lookup_by_keys(
    stored: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows matching ``lookup_keys``. Unlike an outer join, this avoids a shuffle for small key sets."""
    return stored.join(lookup_keys.select(*key), list(key), "left_semi").select(
        *stored.columns
    )


def hint_shuffle_if_large(keys: DataFrame, key_count: int) -> DataFrame:
    """Hint a sort-merge join if the in-memory size of ``key_count`` keys would exceed the broadcast threshold.

    Spark estimates from compressed file sizes and counts an exploded array as one row, so it could broadcast millions of keys.
    """
    threshold = (
        keys.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        keys.hint("merge") if key_count * _BROADCAST_BYTES_PER_KEY > threshold else keys
    )


def upsert(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all incoming rows plus the stored rows with no matching incoming key.

    Reads ``incoming`` twice, and avoids shuffling ``stored`` if Spark can broadcast the keys.
    """
    unmatched = stored.join(incoming, list(key), "left_anti")
    return unmatched.unionByName(incoming).selectExpr(*stored.columns)


def upsert_in_one_pass(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert with a single read of ``incoming``, for when it is expensive to compute. Shuffles both sides."""
    values_expr = (
        f"struct({', '.join(column for column in stored.columns if column not in key)})"
    )
    old = stored.selectExpr(*key, f"{values_expr} AS _old")
    new = incoming.selectExpr(*key, f"{values_expr} AS _new")
    merged = old.join(new, list(key), "full").selectExpr(
        *key, "coalesce(_new, _old) AS _values"
    )
    return merged.selectExpr(
        *(column if column in key else f"_values.{column}" for column in stored.columns)
    )
