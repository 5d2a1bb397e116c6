"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity c are within epsilon = sqrt(2 - 2c) of each other, as are their
projections onto orthonormal axes. Distinct vectors are sorted by grid cell on the leading principal axes.
The sequence is then self-joined recursively: interval pairs whose bounding boxes are more than epsilon
apart are pruned, and the rest are split. Spark joins handle this down to block level, and the recursion
continues within tasks. At the leaves, only rows whose projections are within epsilon are compared in full.

The join has no false negatives. Pruning depends on the data and improves with the variance explained by
the leading axes. For vectors spread uniformly over many dimensions, nearly all projections are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns
from indexloom.llm.groups import UnionFind, with_component_ids, with_roots
from indexloom.llm.pieces import flatten_lists, concat_ranges
from indexloom.llm.rows import settle
from indexloom.llm.workers import make_arrow_udf, map_batches, map_groups
from indexloom.operators.skew import join_salted, with_salt, aggregate_salted

MIN_COSINE = 0.95
GRID_AXES = 16
LEAF_ROWS = 256

# Block size is bounded because each task holds two blocks in memory.
_MIN_BLOCK_ROWS = 2048
_MAX_BLOCK_COMPONENTS = 4 << 20

# PCA uses at most this many leading dimensions, which bounds the size of the covariance matrix.
_MAX_MEASURED_WIDTH = 1024
_FAN_OUT = 32
_ROUNDING_MARGIN = 1e-6
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)

_IS_VALID_EMBEDDING_SQL = """coalesce(
    forall(embedding, it -> it IS NOT NULL AND abs(it) < double('inf')) AND exists(embedding, it -> it <> 0), false)"""


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_and_resize(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width``."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        full_vectors = values[concat_ranges(offsets[rows], offsets[rows + 1])].reshape(
            -1, length
        )
        matrix[rows, :length] = _normalize_rows(full_vectors)[:, :width]
    return matrix


def _moments(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's nonzero Gram matrix entries. An appended column of ones gives the sums and row count."""
    gram = np.zeros((width + 1, width + 1))
    for batch in batches:
        matrix = np.pad(
            _normalize_and_resize(batch["vector"], width),
            ((0, 0), (0, 1)),
            constant_values=1,
        )
        gram += matrix.T @ matrix
    entries = np.flatnonzero(gram)
    yield {"entry": entries, "total": gram.ravel()[entries]}


def _principal_axes(vectors: DataFrame, width: int, axis_count: int) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as matrix columns."""
    moments_df = map_batches(
        vectors.select("vector"), partial(_moments, width), "entry BIGINT, total DOUBLE"
    )
    totals = (
        moments_df.groupBy("entry").agg(*alias_columns(total="sum(total)")).toArrow()
    )
    gram = np.zeros((width + 1, width + 1))
    gram.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    scatter = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / max(
        gram[-1, -1], 1
    )
    return np.ascontiguousarray(np.linalg.eigh(scatter)[1][:, ::-1][:, :axis_count])


class _Interval:
    """The row range [``start``, ``stop``) of the projected vectors, with its bounding box."""

    def __init__(self, points: np.ndarray, start: int, stop: int):
        self.points = points
        self.start = start
        self.stop = stop
        self.rows = slice(start, stop)
        self.low, self.high = points[self.rows].min(axis=0), points[self.rows].max(
            axis=0
        )

    @cached_property
    def halves(self) -> tuple[_Interval, _Interval]:
        middle = (self.start + self.stop) // 2
        return _Interval(self.points, self.start, middle), _Interval(
            self.points, middle, self.stop
        )

    def distance(self, other: _Interval) -> float:
        return np.linalg.norm(
            np.maximum(self.low - other.high, other.low - self.high).clip(min=0)
        )

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Left and right factors such that ``left @ right`` across two intervals gives pairwise squared distances."""
        points = self.points[self.rows].astype(np.float32)
        squared_norms = np.square(points).sum(axis=1)
        ones = np.ones(len(points), np.float32)
        return np.column_stack([-2 * points, squared_norms, ones]), np.vstack(
            [points.T, ones, squared_norms]
        )

    def rows_within(
        self, other: _Interval, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in each interval that may be within distance ``reach`` of a point in the other."""
        left, right = self._factors[0], other._factors[1]
        is_close = left @ right <= reach**2 + 4 * len(right) * _FLOAT32_EPSILON
        left_rows = np.flatnonzero(is_close.any(axis=1))
        return self.start + left_rows, other.start + np.flatnonzero(
            is_close[left_rows].any(axis=0)
        )


@dataclass(frozen=True)
class _Grid:
    axes: np.ndarray
    min_cosine: float
    leaf_rows: int

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine) + _ROUNDING_MARGIN

    def _project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors[:, : len(self.axes)] @ self.axes[: unit_vectors.shape[1]]

    def points(self, vectors: pa.ListArray) -> pa.ListArray:
        points = self._project(_normalize_and_resize(vectors, len(self.axes)))
        return pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]).cast(
            pa.list_(pa.float32())
        )

    def _near_leaves(
        self, a: _Interval, b: _Interval
    ) -> Iterator[tuple[_Interval, _Interval]]:
        if a.distance(b) > self.epsilon:
            return
        splits = [
            side.halves if side.stop - side.start > self.leaf_rows else (side,)
            for side in (a, b)
        ]
        if splits == [(a,), (b,)]:
            yield a, b
            return
        for pair in (
            combinations_with_replacement(a.halves, 2) if a is b else product(*splits)
        ):
            yield from self._near_leaves(*pair)

    def join_blocks(self, rows: pa.Table) -> dict:
        """Join blocks ``a`` and ``b`` and return the link count and local component root of each matched node."""
        rows = rows.sort_by("node")
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        unit_vectors = _normalize_rows(
            pc.list_flatten(rows["vector"]).to_numpy().reshape(len(nodes), -1)
        )
        points = self._project(unit_vectors)
        starts = np.unique(rows["block"].to_numpy(), return_index=True)[1]
        blocks = [
            _Interval(points, start, stop)
            for start, stop in pairwise([*starts, len(nodes)])
        ]
        # Vectors with an uncommon dimension may be absent from one of the two blocks.
        has_both_sides = len(blocks) == 2 or rows["a"][0] == rows["b"][0]
        union_find = UnionFind(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for a, b in self._near_leaves(blocks[0], blocks[-1]) if has_both_sides else ():
            left_rows, right_rows = a.rows_within(b, self.epsilon)
            is_match = (
                unit_vectors[left_rows] @ unit_vectors[right_rows].T >= self.min_cosine
            )
            is_match = (
                is_match & (left_rows[:, None] < right_rows) if a is b else is_match
            )
            if is_match.any():
                left, right = np.divmod(np.flatnonzero(is_match), len(right_rows))
                left, right = left_rows[left], right_rows[right]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                union_find.link(left, right)
        has_links = link_counts > 0
        return {
            "node": nodes[has_links],
            "root": nodes[union_find.roots[has_links]],
            "links": link_counts[has_links],
        }


def _assign_grid_order(vectors: DataFrame, grid: _Grid) -> DataFrame:
    """Add each vector's projection as ``point``, and its rank in the grid order as ``node``."""
    project_udf = make_arrow_udf(vectors.sparkSession, grid.points, "ARRAY<FLOAT>")
    cells = F.expr(f"transform(point, it -> floor(it / {grid.epsilon}D))")
    sorted_df = (
        vectors.withColumn("point", project_udf("vector"))
        .withColumns({"width": F.size("vector"), "cells": cells})
        .orderBy("width", "cells", "content")
        .drop("cells")
    )
    sorted_df = settle(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    # One row per sorted partition.
    partition_offsets = (
        sorted_df.groupBy("part")
        .agg(*alias_columns(size="count(*)", first="min(serial)"))
        .selectExpr("part", "sum(size) OVER (ORDER BY part) - size - first AS shift")
    )
    return sorted_df.join(F.broadcast(partition_offsets), "part").withColumn(
        "node", F.expr("serial + shift")
    )


def _near_blocks(boxes: DataFrame, block_count: int, grid: _Grid) -> DataFrame:
    """Return candidate block pairs (``a`` <= ``b``) using top-down bounding box pruning.

    ``boxes`` holds the ``low`` and ``high`` corners of any number of bounding boxes per ``block``.
    """
    if block_count <= 1:
        return boxes.sparkSession.range(1, numPartitions=1).selectExpr(
            "id AS a", "id AS b"
        )
    axes = range(grid.axes.shape[1])
    corners = alias_columns(
        low=f"array({', '.join(f'min(low[{axis}])' for axis in axes)})",
        high=f"array({', '.join(f'max(high[{axis}])' for axis in axes)})",
    )
    boxes = settle(boxes.groupBy("block").agg(*corners))
    parent_boxes = boxes.withColumn("block", F.expr(f"block DIV {_FAN_OUT}"))
    sq_distance_sql = " + ".join(
        f"pow(greatest(a_low[{i}] - b_high[{i}], b_low[{i}] - a_high[{i}], 0), 2)"
        for i in axes
    )
    return (
        _near_blocks(parent_boxes, math.ceil(block_count / _FAN_OUT), grid)
        .selectExpr(
            f"explode(sequence(a * {_FAN_OUT}, (a + 1) * {_FAN_OUT} - 1)) AS a", "b"
        )
        .join(boxes.toDF("a", "a_low", "a_high"), "a")
        .withColumn(
            "b",
            F.expr(
                f"explode(sequence(greatest(a, b * {_FAN_OUT}), (b + 1) * {_FAN_OUT} - 1))"
            ),
        )
        .join(boxes.toDF("b", "b_low", "b_high"), "b")
        .filter(f"sqrt({sq_distance_sql}) <= {grid.epsilon}D")
        .select("a", "b")
    )


def _choose_block_rows(vectors: DataFrame, vector_count: int, width: int) -> int:
    """Choose the largest block size that parallelism and memory allow, as vectors are shuffled once per block pair."""
    shuffle_partitions = int(
        vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_rows = max(
        math.ceil(vector_count / math.isqrt(4 * shuffle_partitions)), _MIN_BLOCK_ROWS
    )
    return min(target_rows, math.ceil(_MAX_BLOCK_COMPONENTS / width))


def _find_links(
    sorted_df: DataFrame, vector_count: int, grid: _Grid, block_rows: int
) -> DataFrame:
    blocked_df = sorted_df.selectExpr("*", f"node DIV {block_rows} AS block")
    pairs = _near_blocks(
        blocked_df.selectExpr("block", "point AS low", "point AS high"),
        -(-vector_count // block_rows),
        grid,
    )
    pair_blocks = pairs.selectExpr(
        "a", "b", "explode(array_distinct(array(a, b))) AS block"
    )
    rows = blocked_df.select("block", "width", "node", "copies", "vector").join(
        pair_blocks, "block"
    )
    return settle(
        map_groups(
            rows,
            ["a", "b", "width"],
            grid.join_blocks,
            "node BIGINT, root BIGINT, links BIGINT",
        )
    )


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    grid_axes: int = GRID_AXES,
    block_rows: int | None = None,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Find connected components of rows linked by an ``embedding`` cosine similarity of at least ``min_cosine``.

    Returns one row per input row, with only these columns: ``vec_id``; ``n_links``, the number of other
    rows directly linked to it; ``component_id``, the smallest non-null id in its component, including its
    own; and ``kept``, whether ``vec_id`` equals ``component_id``.

    Similarity is computed in double precision. Vectors that are null, empty or zero, or that contain a null
    or non-finite value, never match. Neither do vectors of different dimensions. Duplicate rows match each
    other, and identical vectors are deduplicated before comparison. The last three parameters affect only
    performance.
    """
    # Use a 128-bit content hash as the deduplication key.
    hashed_df = embeddings.selectExpr(
        "vec_id",
        "embedding AS vector",
        f"{_IS_VALID_EMBEDDING_SQL} AS usable",
        "array(xxhash64(embedding), xxhash64(size(embedding), embedding)) AS content",
    )
    valid_df = with_salt(hashed_df.filter("usable"), "vec_id")
    vectors = settle(
        aggregate_salted(
            valid_df,
            "content",
            vector="first(vector)",
            first_id="min(vec_id)",
            copies="count(*)",
        )
    )
    vector_count, width = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    grid = _Grid(
        _principal_axes(vectors, min(width, _MAX_MEASURED_WIDTH), grid_axes),
        min_cosine,
        leaf_rows,
    )
    sorted_df = _assign_grid_order(vectors, grid)
    links = _find_links(
        sorted_df,
        vector_count,
        grid,
        block_rows or _choose_block_rows(vectors, vector_count, width),
    )

    nodes = sorted_df.select("node", "content", "first_id", "copies", "salts")
    nodes = nodes.join(
        links.groupBy("node").agg(*alias_columns(links="sum(links)")), "node", "left"
    )
    nodes = with_component_ids(with_roots(nodes, links.select("node", "root")))
    return (
        join_salted(valid_df.select("vec_id", "content", "salt"), nodes, "content")
        .selectExpr(
            "vec_id", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
        .union(hashed_df.filter("NOT usable").selectExpr("vec_id", "0L", "vec_id"))
        .selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")
    )
