"""Sector-level index analytics. ``panel`` must have a ``sector`` column; use ``with_sector`` to add it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.operators.index import index_level, with_returns
from indexloom.operators.ranking import select_top_members
from indexloom.operators.returns import with_member_flag


def sector_indices(panel: DataFrame, size: int = INDEX_SIZE) -> DataFrame:
    """Build one index per sector from that sector's ``size`` largest stocks."""
    members = select_top_members(panel, size, per=["sector"])
    levels = members.groupBy("sector", "trade_date").agg(
        *alias_columns(member_count="count(*)", index_value=index_level())
    )
    return with_returns(levels, series=["sector"])


def sector_weights(
    panel: DataFrame, members: DataFrame, size: int = INDEX_SIZE
) -> DataFrame:
    """Compute each sector's index, market and active weights. Market weights include only positive market caps."""
    return (
        with_member_flag(panel, members)
        .groupBy("trade_date", "sector")
        .agg(
            *alias_columns(
                member_count="count_if(is_member)",
                sector_cap="sum(greatest(market_cap, 0D))",
            )
        )
        .selectExpr(
            "trade_date",
            "sector",
            "member_count",
            f"{1 / size}D * member_count AS index_weight",
            "try_divide(sector_cap, sum(sector_cap) OVER (PARTITION BY trade_date)) AS market_weight",
        )
        .selectExpr("*", "index_weight - market_weight AS active_weight")
    )
