"""Company attributes derived from snapshots. Within a ticker, a higher ``fetch_id`` is more recent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from indexloom.operators.keyed import get_latest_per_key
from indexloom.sources.snapshots import parse_snapshots
from indexloom.storage.scratch import materialize

UNKNOWN_SECTOR = "Unknown"


def with_usable_flag(companies: DataFrame) -> DataFrame:
    """Add a ``usable`` flag that is false for a null or zero market cap. Negative caps count as usable."""
    return companies.selectExpr("*", "coalesce(market_cap <> 0, false) AS usable")


def get_valid_snapshots(companies: DataFrame) -> DataFrame:
    """Return the parsed snapshots that have a usable market cap."""
    return with_usable_flag(companies).filter("usable").drop("usable")


def get_latest_market_caps(
    snapshots: DataFrame, also: Sequence[str] = (), per: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the latest snapshot with a usable ``market_cap`` for each ``per`` key, including the ``also`` fields."""
    return get_latest_per_key(
        get_valid_snapshots(parse_snapshots(snapshots, ["market_cap", *also])),
        per,
        ["fetch_id"],
    )


def with_sector(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each ticker's latest non-empty ``sector``, defaulting to 'Unknown'.

    The sector lookup is materialized eagerly, so ``df`` is shuffled only if the lookup is too large to broadcast.
    """
    valid_snapshots = parse_snapshots(snapshots, ["sector"]).filter("sector <> ''")
    sectors = materialize(
        get_latest_per_key(valid_snapshots, ["ticker"], ["fetch_id"]).select(
            "ticker", "sector"
        )
    )
    return df.join(sectors, "ticker", "left").fillna({"sector": UNKNOWN_SECTOR})


def company_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's name and sector.

    Snapshots missing either field are ignored, so a failed fetch never closes a version. ``valid_to``
    is the next version's ``valid_from``, or null for the current version.
    """
    valid_snapshots = parse_snapshots(snapshots, ["company_name", "sector"]).filter(
        "company_name <> '' AND sector <> ''"
    )
    ticker_window = "OVER (PARTITION BY ticker ORDER BY run_date)"
    return (
        get_latest_per_key(valid_snapshots, ["ticker", "run_date"], ["fetch_id"])
        .selectExpr(
            "*",
            f"lag(struct(company_name, sector)) {ticker_window} <=> struct(company_name, sector) AS same",
        )
        .filter("NOT same")
        .selectExpr(
            "ticker",
            "run_date AS valid_from",
            f"lead(run_date) {ticker_window} AS valid_to",
            "company_name",
            "sector",
        )
    )
