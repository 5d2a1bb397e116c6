"""Detect benchmark contamination in training documents with size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct word shingles found in that document.
Unlike Jaccard similarity, it does not decrease as the document grows.

Each item's sketch consists of its k smallest shingle hashes (bottom-k MinHash; Broder, 1997), and the
fraction of the sketch found in a document estimates the containment. Items are partitioned by size, and
each partition uses a k greater than the number of missing shingles allowed for its largest item. Candidate
generation therefore has no false negatives. Candidates are then verified against the actual words.

Items shorter than one shingle get one partition per word count, which is searched using document
shingles of that length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from indexloom.llm.pieces import (
    HASH_MULTIPLIER,
    PLAIN_WORD,
    ArrowLruCache,
    split_into_pieces,
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
)
from indexloom.llm.rows import (
    ROW_KEY,
    wrap_with_row_key,
    settle,
    unwrap_rows,
    sanitize_text,
)
from indexloom.llm.workers import make_arrow_udf

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BLOCK_BYTES = 16 << 20

# Extra hashes per sketch beyond what recall requires, so one common phrase does not produce a candidate.
_EXTRA_MIN_HASHES = 2

# In scripts written without spaces, each character counts as a word.
_WORD = regex.compile(
    r"(?V1)[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hira}\p{Kana}]]+|[\p{Han}\p{Hira}\p{Kana}]"
)
_PLAIN_WORD = re.compile(PLAIN_WORD)


def _words(text: str) -> list[str]:
    return (
        [text.lstrip().casefold()]
        if _PLAIN_WORD.fullmatch(text)
        else _WORD.findall(text.casefold())
    )


def _word_hashes(pieces: list[str]) -> pa.Array:
    hashes = [
        [xxh3_64_intdigest(word.encode()) for word in _words(piece)] for piece in pieces
    ]
    return pa.array(hashes, pa.list_(pa.uint64()))


def _shingles(words: list[str], width: int) -> Iterator[tuple[str, ...]]:
    return zip(*(islice(words, offset, None) for offset in range(width)))


def _hash_text_words(
    texts: pa.Array, hash_cache: ArrowLruCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes of all texts and the per-text offsets."""
    pieces = split_into_pieces(texts)
    return flatten_lists(pieces.expand(hash_cache(pieces.distinct)))


def _shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the source text index of each hash."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        hashes += word_hashes[position : position + len(hashes)]
        hashes *= HASH_MULTIPLIER
    starts = offsets[:-1]
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return hashes[concat_ranges(starts, starts + counts)], offsets_to_row_indices(
        np.append(0, np.cumsum(counts))
    )


def _sort_and_deduplicate(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, text_ids))
    hashes, text_ids = hashes[order], text_ids[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return hashes[is_first], text_ids[is_first]


@dataclass(frozen=True)
class _SizePartition:
    """Sketches of similarly sized items, stored as sorted hashes with the item index of each hash."""

    minima: np.ndarray
    items: np.ndarray
    fewest_shingles: int

    def hits(
        self, hashes: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (text index, matched items, sketch matches per item) for matching texts with enough shingles."""
        in_range = np.flatnonzero(hashes <= self.minima[-1])
        matched = in_range[
            pc.is_in(hashes[in_range], value_set=pa.array(self.minima)).to_numpy(
                zero_copy_only=False
            )
        ]
        sizes = np.searchsorted(
            text_ids, text_ids[matched], side="right"
        ) - np.searchsorted(text_ids, text_ids[matched])
        matched = matched[sizes >= self.fewest_shingles]
        hashes, text_ids = _sort_and_deduplicate(hashes[matched], text_ids[matched])
        unique_text_ids, starts = np.unique(text_ids, return_index=True)
        for text_id, keys in zip(
            unique_text_ids.tolist(), np.split(hashes, starts[1:])
        ):
            entries = concat_ranges(
                np.searchsorted(self.minima, keys),
                np.searchsorted(self.minima, keys, side="right"),
            )
            yield text_id, *np.unique(self.items[entries], return_counts=True)


class _ItemIndex:
    """Size-partitioned index over one block of benchmark items. Retains the item texts for verification."""

    def __init__(self, items: pa.Table, width: int, min_containment: float):
        self._ids = items["item_id"].combine_chunks()
        self._texts = items["text"].combine_chunks()
        self._min_containment = min_containment
        word_hashes, offsets = _hash_text_words(
            self._texts, ArrowLruCache(_word_hashes)
        )
        self._widths = np.minimum(np.diff(offsets), width)
        self._needed_minima = np.zeros(len(items), np.int64)
        widths = np.unique(self._widths[self._widths > 0]).tolist()
        self._partitions = {w: self._sketch(word_hashes, offsets, w) for w in widths}

    def _sketch(
        self, word_hashes: np.ndarray, offsets: np.ndarray, width: int
    ) -> list[_SizePartition]:
        """Build size partitions for items with ``width``-word shingles and record each item's match threshold."""
        hashes, item_indices = _shingle_hashes(word_hashes, offsets, width)
        matches_width = self._widths[item_indices] == width
        hashes, item_indices = _sort_and_deduplicate(
            hashes[matches_width], item_indices[matches_width]
        )
        sizes = np.bincount(item_indices, minlength=len(self._texts))
        rank = np.arange(len(item_indices)) - np.searchsorted(
            item_indices, item_indices
        )
        max_missing = np.floor(sizes * (1 - self._min_containment) + 1e-9).astype(
            np.int64
        )
        size_buckets = np.frexp(sizes)[1]
        partitions = []
        for mask in (
            size_buckets == bucket for bucket in np.unique(size_buckets[sizes > 0])
        ):
            k = max_missing[mask].max() + 1 + _EXTRA_MIN_HASHES
            self._needed_minima[mask] = np.minimum(sizes[mask], k) - max_missing[mask]
            entries = np.flatnonzero(mask[item_indices] & (rank < k))
            entries = entries[np.argsort(hashes[entries])]
            partitions.append(
                _SizePartition(
                    hashes[entries],
                    item_indices[entries],
                    (sizes - max_missing)[mask].min(),
                )
            )
        return partitions

    @cached_property
    def _hash_words(self) -> ArrowLruCache:
        return ArrowLruCache(_word_hashes)

    def _verified(self, text: str, candidates: list[int]) -> list[dict]:
        words = _words(text)
        widths = self._widths[candidates].tolist()
        shingle_sets = [
            set(_shingles(_words(self._texts[i].as_py()), width))
            for i, width in zip(candidates, widths)
        ]
        matched = (
            set()
            .union(*shingle_sets)
            .intersection(chain(*(_shingles(words, width) for width in set(widths))))
        )
        return [
            {"item_id": self._ids[i].as_py(), "containment": containment}
            for i, shingles in zip(candidates, shingle_sets)
            if (containment := len(shingles & matched) / len(shingles))
            >= self._min_containment
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        word_hashes, offsets = _hash_text_words(texts, self._hash_words)
        candidates = [[] for _ in range(len(texts))]
        for width, partitions in self._partitions.items():
            shingles = _shingle_hashes(word_hashes, offsets, width)
            for partition in partitions:
                for text_id, items, match_counts in partition.hits(*shingles):
                    candidates[text_id] += items[
                        match_counts >= self._needed_minima[items]
                    ].tolist()
        leaks = [
            items and self._verified(texts[text_id].as_py(), items)
            for text_id, items in enumerate(candidates)
        ]
        return pa.array(
            leaks,
            pa.list_(
                pa.struct({"item_id": self._ids.type, "containment": pa.float64()})
            ),
        )


def _search_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    min_containment: float,
    block_bytes: int,
) -> DataFrame:
    """Return the documents wrapped with a row key, plus a ``leaks`` column."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    block_count = math.ceil(
        (items.selectExpr("sum(octet_length(text) + 8)").first()[0] or 1) / block_bytes
    )
    return_type = f"ARRAY<STRUCT<item_id {items.schema['item_id'].dataType.simpleString()}, containment DOUBLE>>"

    def search_block(block: int) -> Column:
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {block_count}) = {block}"
        ).toArrow()
        index = _ItemIndex(block_items, shingle_words, min_containment)
        return make_arrow_udf(docs.sparkSession, index.search, return_type)(
            sanitize_text("row.text")
        )

    keyed_df, leaks = wrap_with_row_key(docs), search_block(0)
    if block_count > 1:
        scans = (
            keyed_df.select(*ROW_KEY, F.explode(search_block(i)).alias("leak"))
            for i in range(1, block_count)
        )
        extra_leaks_df = (
            reduce(DataFrame.union, map(settle, scans))
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("leak").alias("more"))
        )
        keyed_df, leaks = keyed_df.join(extra_leaks_df, ROW_KEY, "left"), F.concat(
            leaks, F.expr("coalesce(more, array())")
        )
    return keyed_df.withColumn("leaks", F.sort_array(leaks))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and exact ``containment`` of each benchmark item in the row.

    ``benchmark`` must have ``item_id`` and ``text`` columns and is deduplicated. Words are case-insensitive
    runs of letters and digits. An item shorter than one shingle matches wherever its words appear
    consecutively, even if they are common. Null and empty texts never match on either side. The
    ``min_containment`` threshold is inclusive. Duplicate documents each get their own result.

    The benchmark is broadcast in blocks of about ``block_bytes``. The first block needs no shuffle, and
    each additional block requires another scan of the documents.
    """
    return unwrap_rows(
        _search_documents(docs, benchmark, shingle_words, min_containment, block_bytes),
        leaks="leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a benchmark item and return the rest unchanged."""
    annotated_df = _search_documents(
        docs, benchmark, shingle_words, min_containment, block_bytes
    )
    return annotated_df.filter("size(leaks) = 0").select("row.*")
