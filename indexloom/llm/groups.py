"""Connected component helpers for skewed data, where one component may contain a large fraction of the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.operators.components import connected_components
from indexloom.operators.skew import join_salted, with_salt, aggregate_salted


def with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` of the connected component that each ``node`` belongs to, given the graph's ``edges``."""
    return nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_ids(nodes: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` among nodes with the same ``root``."""
    salted_df = with_salt(nodes, "node")
    return join_salted(
        salted_df,
        aggregate_salted(salted_df, "root", component_id="min(first_id)"),
        "root",
    )


class UnionFind:
    """Task-local union-find over nodes 0 to size - 1, so a task can emit one edge per node instead of all pairs."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed
