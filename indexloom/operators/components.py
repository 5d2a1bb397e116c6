"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of n nodes takes about log n iterations. Neighbourhoods are
aggregated and joined, never collected, so a node may have any number of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from indexloom.functions.columns import alias_columns
from indexloom.operators.skew import prepare_skew_lookup
from indexloom.storage.scratch import create_scratch_folder, write_and_read_back


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_skew_lookup(
        edges.groupBy("child").agg(*alias_columns(smallest="min(parent)"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    return edges.join(grandparents, "parent", "left").selectExpr(
        "child", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        edges.join(_get_min_parents(edges), "child")
        .selectExpr(
            "IF(parent = smallest, child, parent) AS child", "smallest AS parent"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        *alias_columns(unsettled="bool_or(is_child) AND count(*) > 1")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label the nodes of ``edge_list``, a table of two comparable columns, by connected component.

    Returns each ``node`` with its component's smallest node as ``root``. Root nodes are omitted.
    """
    pairs = edge_list.toDF("a", "b").filter("a <> b")
    folder = create_scratch_folder(edge_list.sparkSession)
    edges = write_and_read_back(
        pairs.selectExpr("greatest(a, b) AS child", "least(a, b) AS parent").distinct(),
        folder,
    )
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = create_scratch_folder(edge_list.sparkSession)
        edges = write_and_read_back(_small_star(_large_star(edges)), folder)
        previous_folder.remove()
    return edges.selectExpr("child AS node", "parent AS root")
