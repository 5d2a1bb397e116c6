"""Utilities for handling skewed keys in joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns
from indexloom.storage.files import Folder
from indexloom.storage.scratch import create_scratch_folder, write_and_read_back

# Approximate row count at which a key is treated as skewed and distributed across tasks.
SKEW_ROW_THRESHOLD = 10_000

# Maximum number of salt values per join key.
NUM_SALTS = 256

# Only the most frequent keys are isolated. Any remaining key then has under 1 / 10,000 of the rows.
_MAX_SKEWED_KEYS = 10_000
_SAMPLED_ROWS_PER_SKEWED_KEY = 20


def split_skewed_keys(
    df: DataFrame, key: Sequence[str], crowded_rows: int = SKEW_ROW_THRESHOLD
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` by key into ``(unskewed, skewed)`` rows. The latter is None if no skew is detected.

    Skewed keys are detected by sampling, which only affects routing: every row appears in exactly
    one output, and all rows with the same key appear in the same output.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    min_sample_count = min(_SAMPLED_ROWS_PER_SKEWED_KEY, crowded_rows)
    sample = df.selectExpr(*key).sample(min_sample_count / crowded_rows, seed=0)
    counts = sample.selectExpr(f"{key_hash} AS key").groupBy("key").count()
    skewed_keys = (
        counts.filter(f"count >= {min_sample_count}")
        .orderBy("count", ascending=False)
        .limit(_MAX_SKEWED_KEYS)
        .collect()
    )
    if not skewed_keys:
        return df, None
    is_skewed = f"{key_hash} IN ({', '.join(str(row.key) for row in skewed_keys)})"
    return df.filter(f"NOT {is_skewed}"), df.filter(is_skewed)


def prepare_skew_lookup(totals: DataFrame) -> DataFrame:
    """Prepare per-key totals for a join back to a potentially skewed DataFrame.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, which an
    aggregate on the join key does not. Rebalancing drops its partitioning and re-enables the split.
    """
    return totals.hint("rebalance")


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``salt`` for ``aggregate_salted`` and ``join_salted`` by hashing columns that vary within a key."""
    return df.withColumn(
        "salt",
        F.expr(
            f"CAST(pmod(xxhash64({', '.join(columns)}, 'salt'), {NUM_SALTS}) AS INT)"
        ),
    )


def aggregate_salted(df: DataFrame, *key: str, **aggregates: str) -> DataFrame:
    """Aggregate salted rows by key with map-side partial aggregation, collecting each key's distinct ``salts``."""
    return df.groupBy(*key).agg(*alias_columns(**aggregates, salts="collect_set(salt)"))


def join_salted(
    df: DataFrame, aggregated_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join aggregates back to salted rows. Each is replicated per observed salt, so only skewed keys add many copies."""
    return df.join(
        aggregated_df.withColumn("salt", F.explode("salts")).drop("salts"),
        [*key, "salt"],
        how,
    ).drop("salt")


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to ``lookup``, which is materialized eagerly.

    Broadcast the lookup if it fits the session's broadcast threshold. Otherwise, salt the join key using ``salt_by``.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    lookup = write_and_read_back(lookup, folder)
    if (
        Folder(spark, folder.path).size()
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return df.join(F.broadcast(lookup), list(key), how)
    salted_df = with_salt(df, salt_by)
    return join_salted(
        salted_df,
        aggregate_salted(salted_df, *key).join(lookup, list(key)),
        *key,
        how=how,
    )
