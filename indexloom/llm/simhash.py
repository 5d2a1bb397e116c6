"""Near-duplicate detection with SimHash (Charikar, 2002) and exact, tiled fingerprint comparison.

The difference in popcount between two fingerprints is a lower bound on their Hamming distance, as is
the sum of those differences over bit segments. Distinct fingerprints are therefore grouped into tiles
by segment popcounts, and only tiles within the radius are compared. Larger inputs use more segments:
one prunes about half of all pairs, four prune 96%, and eight 99.9%. The segment count does not affect results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from indexloom.functions.columns import alias_columns
from indexloom.llm.groups import UnionFind, with_component_ids, with_roots
from indexloom.llm.rows import ROW_KEY, wrap_with_row_key, settle, sanitize_text
from indexloom.llm.workers import make_arrow_udf, map_batches
from indexloom.operators.skew import join_salted, with_salt, aggregate_salted

SHINGLE_WORDS = 3
RADIUS = 3
TILE_ROWS = 4096

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_PAIR_BATCH_SIZE = 1 << 16

# A cell id encodes a fingerprint's segment popcounts as the digits of one integer.
_CELL_BASE = 128
_MAX_SEGMENTS = 8
_MAX_NEIGHBOUR_CELLS = 1000


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "little", signed=True)


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def _neighbour_cell_offsets(num_segments: int, radius: int) -> list[int]:
    """Return the cell id offsets of all cells within an L1 distance of ``radius``."""
    if not num_segments:
        return [0]
    return [
        delta + _CELL_BASE * higher_digits
        for delta in range(-radius, radius + 1)
        for higher_digits in _neighbour_cell_offsets(
            num_segments - 1, radius - abs(delta)
        )
    ]


def _segment_count(num_fingerprints: int, radius: int, tile_rows: int) -> int:
    """Return the largest segment count at which a random fingerprint's cell still fills a quarter of a tile."""
    for num_segments in range(2, _MAX_SEGMENTS + 1):
        cell_rows = (
            num_fingerprints / math.sqrt(math.pi * 64 / num_segments) ** num_segments
        )
        if (
            cell_rows < tile_rows / 4
            or len(_neighbour_cell_offsets(num_segments, radius)) > _MAX_NEIGHBOUR_CELLS
        ):
            return num_segments - 1
    return _MAX_SEGMENTS


def _build_tiles(nodes: DataFrame, num_segments: int, tile_rows: int) -> DataFrame:
    boundaries = [64 * segment // num_segments for segment in range(num_segments + 1)]
    cell_expr = " + ".join(
        f"bit_count(shiftleft(node >>> {low}, {64 - (high - low)})) * {_CELL_BASE**digit}L"
        for digit, (low, high) in enumerate(pairwise(boundaries))
    )
    salted = with_salt(nodes.selectExpr("node", f"{cell_expr} AS cell"), "node")
    return (
        join_salted(
            salted,
            aggregate_salted(salted, "cell", parts=f"ceil(count(*) / {tile_rows})"),
            "cell",
        )
        .groupBy(
            *alias_columns(tile="struct(cell, pmod(xxhash64(node), parts) AS part)")
        )
        .agg(*alias_columns(nodes="collect_list(node)"))
    )


def _tile_pairs(tiles: DataFrame, num_segments: int, radius: int) -> DataFrame:
    """Return the fingerprints of each tile pair with popcounts within ``radius``, including self-pairs."""
    offsets = ", ".join(
        f"{offset}L"
        for offset in _neighbour_cell_offsets(num_segments, radius)
        if offset >= 0
    )
    neighbours = tiles.selectExpr(
        "tile AS a", f"explode(array({offsets})) AS step"
    ).selectExpr("a", "a.cell + step AS cell")
    # Sort-merge joins partition the pairs by tile. Broadcast joins would concentrate them in a few tasks.
    return (
        neighbours.join(tiles.selectExpr("tile AS b", "tile.cell AS cell"), "cell")
        .filter("a <= b")
        .join(tiles.toDF("a", "ours").hint("merge"), "a")
        .join(tiles.toDF("b", "theirs").hint("merge"), "b")
        .select("ours", "theirs")
    )


def _link_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a 2 x N array of (node, root) edges spanning the components formed by matches between two tiles."""
    union_find = UnionFind(len(left) + len(right))
    batch_size = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_size):
        is_match = (
            np.bitwise_count(left[start : start + batch_size, None] ^ right) <= radius
        )
        if is_match.any():
            rows, columns = np.divmod(np.flatnonzero(is_match), len(right))
            union_find.link(start + rows, len(left) + columns)
    nodes = np.concatenate([left, right])
    roots = nodes[union_find.roots]
    return np.stack([nodes, roots])[:, nodes != roots]


def _find_links(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        left, right = (
            [tile.values.to_numpy().view(np.uint64) for tile in column]
            for column in batch.columns
        )
        nodes, roots = np.hstack(
            list(map(_link_tiles, left, right, repeat(radius)))
        ).astype(np.int64)
        yield {"node": nodes, "root": roots}


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = make_arrow_udf(
        docs.sparkSession, partial(_fingerprints, shingle_words), "BIGINT"
    )
    return wrap_with_row_key(docs).select(
        *ROW_KEY, "row.doc_id", simhash_udf(sanitize_text("row.text")).alias("node")
    )


def link_fingerprints(
    nodes: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add each node's connected component ``root``. The ``node`` column must hold distinct 64-bit fingerprints."""
    nodes = settle(nodes)
    num_segments = _segment_count(nodes.count(), radius, tile_rows)
    pairs = _tile_pairs(
        settle(_build_tiles(nodes, num_segments, tile_rows)), num_segments, radius
    )
    return with_roots(
        nodes,
        map_batches(pairs, partial(_find_links, radius), "node BIGINT, root BIGINT"),
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return only the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 shingle hashes, counting duplicates. A text shorter than ``shingle_words`` forms
    a single shingle. Null, empty and blank texts have fingerprint 0, which is matched like any other.

    Fingerprints match if their Hamming distance is at most ``radius``. The component id is the smallest
    non-null id in the connected component, including the row's own. Duplicate rows are preserved.
    """
    salted = with_salt(settle(_fingerprint_documents(docs, shingle_words)), *ROW_KEY)
    nodes = with_component_ids(
        link_fingerprints(
            aggregate_salted(salted, "node", first_id="min(doc_id)"), radius, tile_rows
        )
    )
    return join_salted(salted, nodes, "node").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Deduplicate to exactly one row per component (see ``simhash_components``), keeping the smallest id."""
    nodes = (
        _fingerprint_documents(docs, shingle_words)
        .groupBy("node")
        .agg(*alias_columns(first="min(struct(id, digest))"))
    )
    min_keys = (
        link_fingerprints(nodes, radius, tile_rows)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    return (
        wrap_with_row_key(docs)
        .join(min_keys.select("first.*"), ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
