"""Resolve share classes, renamed symbols and acquired companies to issuers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.operators.components import connected_components
from indexloom.operators.ranking import select_top_members, get_top_n_per_group
from indexloom.operators.skew import prepare_skew_lookup
from indexloom.storage.scratch import materialize


def issuer_groups(constituents: DataFrame) -> DataFrame:
    """Return each symbol with the minimum symbol and size of its issuer group.

    Symbols that ever shared a ``registry_id`` are grouped transitively using connected components.
    Nodes are registry IDs, and only symbols with multiple IDs add edges. This keeps the graph
    much smaller than the input, regardless of how many symbols share an ID.
    """
    listings = (
        constituents.filter("symbol <> ''").select("symbol", "registry_id").distinct()
    )
    symbol_nodes = listings.groupBy("symbol").agg(
        *alias_columns(node="min(registry_id)", ids="count(registry_id)")
    )
    edges = listings.join(
        prepare_skew_lookup(symbol_nodes.filter("ids > 1")), "symbol"
    ).select("registry_id", "node")

    labelled = symbol_nodes.filter("ids > 0").join(
        connected_components(edges), "node", "left"
    )
    labelled = labelled.selectExpr("symbol", "coalesce(root, node) AS issuer")
    groups = labelled.groupBy("issuer").agg(
        *alias_columns(group_symbol="min(symbol)", group_size="count(*)")
    )
    unlinked = symbol_nodes.filter("ids = 0").selectExpr(
        "symbol", "symbol AS group_symbol", "1L AS group_size"
    )
    return (
        labelled.join(prepare_skew_lookup(groups), "issuer")
        .drop("issuer")
        .unionByName(unlinked)
    )


def issuer_members(
    panel: DataFrame, groups: DataFrame, size: int = INDEX_SIZE
) -> DataFrame:
    """Select index members per date, considering only the largest listing of each ``issuer`` on that date.

    ``groups`` is the output of ``issuer_groups``. An unmatched ticker is treated as its own issuer.
    """
    issuer_lookup = materialize(
        groups.filter("group_size > 1").selectExpr(
            "symbol AS ticker", "group_symbol AS issuer"
        )
    )
    top_listings = materialize(
        get_top_n_per_group(
            panel.join(issuer_lookup, "ticker"), 1, within=["issuer", "trade_date"]
        ).drop("cap_rank")
    )
    single_listings = panel.join(issuer_lookup, "ticker", "left_anti").selectExpr(
        "*", "ticker AS issuer"
    )
    members = select_top_members(single_listings.unionByName(top_listings), size)
    return members.select(
        "trade_date", "ticker", "issuer", "cap_rank", "price", "market_cap"
    )
