"""Ranking by market cap: descending, nulls last, with ties broken by ascending ticker.

Each date covers the whole market, so these operators avoid sorting a full date in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.operators.calendar import join_by_date
from indexloom.operators.keyed import prefilter_by_tickers
from indexloom.operators.skew import join_skewed
from indexloom.storage.scratch import materialize

_CAP_ORDER = "market_cap DESC NULLS LAST, ticker"

# Bucket by the eighth root, which is cheaper than a logarithm. Large-cap buckets are about 10% wide.
# A higher bucket always means a higher cap. There are at most 4,001 buckets, with null caps in the lowest.
_CAP_BUCKET = "floor(4 * sqrt(sqrt(sqrt(least(greatest(market_cap, 0D), 1e24)))))"

# By default, Spark applies a rank filter before the shuffle only for limits up to this size.
_MAP_SIDE_LIMIT = 1000


def _rank_and_limit(df: DataFrame, partition_by: Sequence[str], size: int) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {_CAP_ORDER})"
    return df.selectExpr("*", f"{rank_expr} AS cap_rank").filter(f"cap_rank <= {size}")


def get_top_n_per_group(
    df: DataFrame, size: int = INDEX_SIZE, within: Sequence[str] = ("trade_date",)
) -> DataFrame:
    """Return each group's top ``size`` rows by market cap with their ``cap_rank``, in a single scan.

    Each map task emits at most ``size`` rows per group. For sizes too large for Spark's map-side
    limit, a salted pre-ranking reduces the rows instead.
    """
    if size < 1:
        raise ValueError(f"An index needs at least one member, not {size}")
    if size > _MAP_SIDE_LIMIT:
        num_salts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        df = _rank_and_limit(
            df, [*within, f"pmod(xxhash64(ticker), {num_salts})"], size
        ).drop("cap_rank")
    return _rank_and_limit(df, within, size)


def _compute_cap_buckets(panel: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return each group's non-empty market-cap buckets, with the number of rows in higher buckets."""
    running_count_expr = (
        f"sum(count) OVER (PARTITION BY {', '.join(within)} ORDER BY band DESC)"
    )
    counts = panel.groupBy(*within, *alias_columns(band=_CAP_BUCKET)).count()
    return counts.selectExpr(
        *within, "band", f"{running_count_expr} - count AS rows_above"
    )


def select_top_members(
    panel: DataFrame, size: int = INDEX_SIZE, per: Sequence[str] = ()
) -> DataFrame:
    """Select each date's top ``size`` rows by market cap with their ``cap_rank``, or all rows if there are fewer.

    Row counts per market-cap bucket identify the lowest bucket that can contain a member, so only
    rows at or above that cutoff are sorted. The panel is scanned twice and never shuffled. ``per``
    lists additional grouping columns; each group gets its own index.
    """
    within = ["trade_date", *per]
    cutoffs = (
        _compute_cap_buckets(panel, within)
        .filter(f"rows_above < {size}")
        .groupBy(*within)
        .agg(*alias_columns(cutoff="min(band)"))
    )
    # One row per date is always small. With ``per``, the cardinality is unknown, so check the size before broadcasting.
    panel_with_cutoffs = (
        join_skewed(panel, cutoffs, within, "ticker")
        if per
        else join_by_date(panel, cutoffs)
    )
    return get_top_n_per_group(
        panel_with_cutoffs.filter(f"{_CAP_BUCKET} >= cutoff").drop("cutoff"),
        size,
        within,
    )


def get_largest_companies(companies: DataFrame, size: int = INDEX_SIZE) -> DataFrame:
    """Return the top ``size`` companies by market cap. Expects one row per ticker."""
    return companies.orderBy(F.desc("market_cap"), "ticker").limit(size)


def get_ranks_for_keys(panel: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``market_cap`` and exact ``cap_rank``, however large, for each date and ticker in ``keys``.

    The rank is the number of rows in higher market-cap buckets plus the row's position in its own
    bucket. Both are counts, so no sort is needed. Keys with no matching panel row are omitted.
    """
    bucketed = panel.selectExpr(
        "trade_date", "ticker", "market_cap", f"{_CAP_BUCKET} AS band"
    )
    matched = prefilter_by_tickers(bucketed, keys).join(
        keys, ["trade_date", "ticker"], "left_semi"
    )
    targets = matched.join(
        _compute_cap_buckets(panel, ["trade_date"]), ["trade_date", "band"]
    )
    peers = bucketed.withColumnsRenamed({"ticker": "rival", "market_cap": "rival_cap"})
    return (
        join_skewed(peers, targets, ["trade_date", "band"], "rival")
        .filter(
            "IF(rival_cap <=> market_cap, rival <= ticker, market_cap IS NULL OR rival_cap > market_cap)"
        )
        .groupBy("trade_date", "ticker", "market_cap")
        .agg(*alias_columns(cap_rank="max(rows_above) + count(*)"))
    )


def rank_all(panel: DataFrame) -> DataFrame:
    """Compute every row's exact ``cap_rank`` within its date, and the date's row count as ``ranked_rows``.

    A range-partitioned sort distributes each date across partitions, even when most caps are equal.
    A row's rank is its position in its partition plus the date's row count in earlier partitions.
    The sorted rows are materialized so that both steps see the same partitions if tasks are retried.
    """
    sorted_panel = materialize(
        panel.orderBy("trade_date", F.desc("market_cap"), "ticker").selectExpr(
            "trade_date",
            "ticker",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    # The data is sorted, so the offsets table has at most one row per date plus one per partition.
    offsets = (
        sorted_panel.groupBy("trade_date", "part")
        .agg(*alias_columns(first_place="min(place)", held="count(*)"))
        .selectExpr(
            "trade_date",
            "part",
            "sum(held) OVER (PARTITION BY trade_date ORDER BY part) - held - first_place + 1 AS shift",
            "sum(held) OVER (PARTITION BY trade_date) AS ranked_rows",
        )
    )
    return sorted_panel.join(F.broadcast(offsets), ["trade_date", "part"]).selectExpr(
        "trade_date", "ticker", "place + shift AS cap_rank", "ranked_rows"
    )
