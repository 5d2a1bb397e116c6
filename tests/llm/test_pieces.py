"""Test splitting text batches into distinct pieces for tokenization."""

from __future__ import annotations

import pyarrow as pa
import regex
from hypothesis import given, settings

from indexloom.llm.pieces import (
    SPLIT_PATTERN,
    ArrowLruCache,
    StringIndex,
    split_into_pieces,
)
from tests.llm.support import EDGE_CASE_TEXTS_STRATEGY


@settings(max_examples=500, deadline=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_pretokenizing_pieces_matches_pretokenizing_full_texts(texts):
    pieces = split_into_pieces(pa.array(["sliced off", *texts], pa.string())[1:])
    matches = [
        regex.findall(SPLIT_PATTERN, piece) for piece in pieces.distinct.to_pylist()
    ]
    matches_by_text = pieces.expand(pa.array(matches, pa.list_(pa.string())))
    assert matches_by_text.to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_string_index_distinguishes_strings_with_same_prefix_and_suffix():
    strings = ["", "a", "a\x00", *(f"same start {i} same ending" for i in range(9))]
    index = StringIndex(pa.array(strings[:6]))
    index.extend(pa.array(strings[6:10]))
    assert index.find(pa.array(strings[::-1])).tolist() == [-1, -1, *range(9, -1, -1)]


def test_lru_cache_retains_hot_keys_and_evicts_cold_keys():
    cache_misses = []

    def compute_lengths(words: list[str]) -> pa.Array:
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = ArrowLruCache(compute_lengths, max_bytes=200)
    for length in [*range(1, 40), 1]:
        assert cache(pa.array(["x" * length, "the"])).to_pylist() == [length, 3]
    assert (cache_misses.count("the"), cache_misses.count("x")) == (1, 2)
