"""Test the grid order join against the full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from indexloom.llm import embedding_join
from indexloom.llm.embedding_join import embedding_components
from tests.llm.support import reference_connected_components
from tests.support import create_dataframe, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def reference_cosine_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold).tolist()
    roots = reference_connected_components(len(vectors), lambda a, b: adjacency[a][b])
    return [
        (vec_id, sum(adjacency[vec_id]) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(3, 0.998, 16), (48, 0.95, 300)]
)
def test_join_matches_brute_force_and_prunes_distant_blocks(
    spark, monkeypatch, width, threshold, block_rows
):
    rng = np.random.default_rng(8)
    centroids = rng.standard_normal((150, width))
    cluster_ids = np.concatenate([np.zeros(250, int), rng.integers(0, 150, 500)])
    noise = rng.standard_normal((750, width)) * math.sqrt(1 - threshold)
    vectors = ((centroids[cluster_ids] + noise) * rng.uniform(0.1, 9, (750, 1))).astype(
        np.float32
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[[3] * 200], vectors[-9:]]))

    original_near_blocks = embedding_join._near_blocks
    pairs_by_level = []
    monkeypatch.setattr(
        embedding_join,
        "_near_blocks",
        lambda *args: pairs_by_level.append(original_near_blocks(*args))
        or pairs_by_level[-1],
    )
    embeddings_df = create_dataframe(
        spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())
    ).repartition(3)
    result_df = embedding_components(
        embeddings_df, threshold, block_rows=block_rows, leaf_rows=block_rows // 4
    )
    assert collect_sorted_rows(result_df) == reference_cosine_dedup(vectors, threshold)
    if width == 3:
        assert (
            len(pairs_by_level) == 3
            and pairs_by_level[-1].count() < math.comb(750 // block_rows, 2) / 2
        )


def test_similarities_near_threshold_use_double_precision(spark):
    threshold = 0.9999
    angle_steps = [
        math.acos(threshold + (1e-12 if i % 3 else -1e-12)) for i in range(300)
    ]
    vectors = np.column_stack(
        [np.cos(np.cumsum(angle_steps)), np.sin(np.cumsum(angle_steps))]
    )
    embeddings_df = create_dataframe(
        spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", enumerate(vectors.tolist())
    )
    actual = collect_sorted_rows(
        embedding_components(embeddings_df, threshold, leaf_rows=8)
    )
    assert (
        actual == reference_cosine_dedup(vectors, threshold)
        and sum(is_kept for *_, is_kept in actual) == 100
    )


def test_invalid_vectors_and_different_dimensions_never_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1e-30, 0.0]),
        (21, [3e38, -0.0]),
        (None, [1.0, 0.01]),
        (22, [1.0, 0.0, 0.0]),
        *[(23, [5.0])] * 2,
    ]
    embeddings_df = create_dataframe(
        spark, EMBEDDINGS_SCHEMA, [*enumerate(invalid_vectors), *valid_rows]
    ).selectExpr("*", "1 AS content", "2 AS n_links")
    assert collect_sorted_rows(embedding_components(embeddings_df, block_rows=2)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (23, 1, 23, True),
        (None, 2, 20, False),
    ]
