"""Small corpora and helpers for the tests in this package. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "two  words ",
    "It's they'll 'd  x'\t\ty\r\n\nz,  \n w. 12.5% \x00\x1c\x85",
    "Ünï\u00a0cödé ẞ İstanbul 漢字かな \u2003\u2003б в 👩\u200d👩\u200d👧 e\u0301",
    "before <|endoftext|>  <|endoftext|> after",
    "a" * 5000,
    "ends in blanks   ",
    "solid start",
]

# Draws from characters that the splitting rules treat differently.
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("ab Zs'tl1.,\n\t\r\x0b\x1c\x85\u00a0\u2003é×漢’€ ", max_size=24), max_size=6
)


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_dataframe(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3)


def generate_words(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ren tu sha vo bel"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def reference_connected_components(num_nodes: int, has_edge) -> list[int]:
    """Label nodes 0 to num_nodes - 1 with the smallest node in their component, given ``has_edge(a, b)``."""
    labels = [None] * num_nodes
    for root in range(num_nodes):
        stack = [root] if labels[root] is None else []
        while stack:
            node = stack.pop()
            labels[node] = root
            neighbors = [
                other
                for other in range(num_nodes)
                if labels[other] is None and has_edge(node, other)
            ]
            for other in neighbors:
                labels[other] = root
            stack += neighbors
    return labels
