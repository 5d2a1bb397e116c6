"""Byte-level BPE that encodes each distinct word of a corpus once.

Texts are split into words (pre-tokens), which are deduplicated in one shuffle and then encoded.
The token ids are joined back to the word occurrences and reassembled in order for each text.

A few words account for most occurrences and would skew that join. The most frequent words, up to a
size limit, therefore use a broadcast join, and the rest use a shuffle join on the word. Each text is
shuffled as an outline: the varint-packed ranks of its frequent words, about a third of its original size.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns
from indexloom.llm.pieces import (
    PLAIN_WORD,
    SPLIT_PATTERN,
    Pieces,
    StringIndex,
    split_into_pieces,
    flatten_strings,
)
from indexloom.llm.rows import (
    ROW_KEY,
    wrap_with_row_key,
    settle,
    unwrap_rows,
    sanitize_text,
)
from indexloom.llm.workers import make_arrow_udf, map_batches

BROADCAST_BYTES = 32 << 20

_MAX_BROADCAST_WORD_LENGTH = 1024
_WORD_COUNT_BATCH_SIZE = 1_000_000
_VARINT_SHIFTS = np.array([0, 7, 14, 21], np.int32)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. Ranks also serve as token ids."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # ends[i] is the end offset of the segment starting at byte i, or 0 once it is merged into its predecessor.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (pair := word[prev_starts[start] : end]) in ranks:
            heapq.heappush(merge_heap, (ranks[pair], prev_starts[start], start, end))
        if end < size and (pair := word[start : ends[end]]) in ranks:
            heapq.heappush(merge_heap, (ranks[pair], start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _encode_words(ranks: Mapping[bytes, int], words: pa.Array) -> pa.Array:
    return pa.array(
        [encode_word(word, ranks) for word in words.cast(pa.binary()).to_pylist()],
        pa.list_(pa.int32()),
    )


def _pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode values as varints: seven bits per byte, with the high bit as the continuation flag."""
    digits = values[:, None] >> _VARINT_SHIFTS
    is_used = digits > 0
    is_used[:, 0] = True
    digits = digits[is_used]
    data = (digits & 127 | (digits > 127) << 7).astype(np.uint8)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)[offsets].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    )


def _unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(packed)
    data = np.frombuffer(data, np.uint8)
    starts = np.append(0, np.flatnonzero(data < 128) + 1).astype(np.int32)
    lengths = np.diff(starts)
    values = np.zeros(len(lengths), np.int32)
    for byte_index, shift in enumerate(_VARINT_SHIFTS):
        has_byte = lengths > byte_index
        values[has_byte] |= (data[starts[:-1][has_byte] + byte_index] & 127).astype(
            np.int32
        ) << shift
    return values, np.searchsorted(starts, offsets)


class _PreTokenizer:
    """Splits texts into pre-tokens using a regex pattern."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def _matches(self, texts: list[str]) -> pa.Array:
        finditer = self._pattern.finditer
        return pa.array(
            [[match[0] for match in finditer(text)] for text in texts],
            pa.list_(pa.string()),
        )

    def words(self, texts: pa.Array) -> Pieces:
        if self._pattern.pattern != SPLIT_PATTERN:
            indices = np.arange(len(texts) + 1)
            return Pieces(texts, indices[:-1], indices).refine(
                self._matches(texts.to_pylist())
            )
        pieces = split_into_pieces(texts)
        # Most pieces are a single plain word, so run the full split pattern only on the rest.
        needs_split = ~pc.match_substring_regex(
            pieces.distinct, f"^{PLAIN_WORD}$"
        ).to_numpy(zero_copy_only=False)
        unsplit = pa.ListArray.from_arrays(
            np.arange(len(needs_split) + 1, dtype=np.int32), pieces.distinct
        )
        parts = pa.concat_arrays(
            [unsplit, self._matches(pieces.distinct.filter(needs_split).to_pylist())]
        )
        return pieces.refine(
            parts.take(
                np.where(
                    needs_split,
                    len(needs_split) + np.cumsum(needs_split) - 1,
                    np.arange(len(needs_split)),
                )
            )
        )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield partial word counts, pre-aggregated across batches in a bounded buffer."""
        buffered_counts = []
        for batch in batches:
            words = self.words(batch["text"])
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            buffered_counts.append(pa.table({"word": words.distinct, "uses": counts}))
            if sum(map(len, buffered_counts)) >= _WORD_COUNT_BATCH_SIZE:
                yield _sum_word_counts(buffered_counts)
                buffered_counts = []
        if buffered_counts:
            yield _sum_word_counts(buffered_counts)


def _sum_word_counts(counts: list[pa.Table]) -> dict:
    totals = (
        pa.concat_tables(counts)
        .group_by("word", use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return {
        "word": totals["word"].combine_chunks(),
        "uses": totals["uses_sum"].combine_chunks(),
    }


class _FrequentWords:
    """Lookup of the words on the broadcast side of the join, most frequent first."""

    def __init__(self, words: pa.Array, pre_tokenizer: _PreTokenizer):
        self._words = words.cast(pa.string())
        self._splitter = pre_tokenizer

    @cached_property
    def _index(self) -> StringIndex:
        return StringIndex(self._words)

    def _ranked(self, texts: pa.Array) -> tuple[Pieces, np.ndarray]:
        words = self._splitter.words(texts)
        return words, self._index.find(words.distinct)[words.codes]

    def explode_others(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            words, ranks = self._ranked(batch["text"])
            rare_indices = np.flatnonzero(ranks < 0)
            row_indices = np.searchsorted(words.offsets, rare_indices, side="right") - 1
            yield {
                **{name: batch[name].take(row_indices) for name in ROW_KEY},
                "position": (rare_indices - words.offsets[row_indices]).astype(
                    np.int32
                ),
                "word": words.distinct.take(words.codes[rare_indices]),
            }

    def outline(self, texts: pa.Array) -> pa.Array:
        """Pack each text's word frequency ranks as varints, using 0 as a placeholder for rare words."""
        words, ranks = self._ranked(texts)
        return _pack_varints(ranks.clip(min=0), words.offsets)


def _reassemble_token_ids(
    frequent_ids: pa.ListArray, outlines: pa.Array, others: pa.ListArray
) -> pa.Array:
    """Rebuild each text's token ids from its outline, filling the rare-word placeholders from ``others``."""
    codes, offsets = _unpack_varints(outlines)
    positions, rare_ids = others.flatten().flatten()
    rare_indices = (
        offsets[pc.list_parent_indices(others).to_numpy()] + positions.to_numpy()
    )
    codes[rare_indices] = len(frequent_ids) + np.arange(len(rare_ids))
    ids_by_code = pa.concat_arrays([frequent_ids, rare_ids.cast(frequent_ids.type)])
    return Pieces(ids_by_code, codes, offsets).expand(ids_by_code)


def _split_vocabulary(
    vocabulary: DataFrame, max_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Split the vocabulary into the most frequent repeated words that fit in ``max_bytes`` and the rest."""
    banded_df = vocabulary.selectExpr(
        "*",
        f"IF(octet_length(word) > {_MAX_BROADCAST_WORD_LENGTH}, 0, floor(8 * log2(uses))) AS band",
        "octet_length(word) + 4 * size(ids) + 8 AS bytes",
    )
    band_sizes = banded_df.groupBy("band").agg(*alias_columns(bytes="sum(bytes)"))
    cumulative_sizes = band_sizes.selectExpr(
        "band", "sum(bytes) OVER (ORDER BY band DESC) AS bytes"
    )
    cutoff_band = (
        cumulative_sizes.filter(f"bytes > {max_bytes}").agg(F.max("band")).first()[0]
        or 0
    )
    frequent_df = banded_df.filter(f"band > {cutoff_band}").selectExpr(
        "word", "ids", "CAST(band AS SHORT) AS band"
    )
    rare_df = banded_df.filter(f"band <= {cutoff_band}").select("word", "ids")
    return frequent_df.toArrow().sort_by([("band", "descending")]), rare_df


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace each row's ``text`` with its token ``ids``.

    Each match of ``pattern`` is encoded independently, with no special-token handling. Null or empty
    text produces no tokens. Duplicate rows and rows with duplicate or null document ids are all encoded.
    ``broadcast_bytes`` caps the size of the broadcast words and their ids, and does not affect the result.
    """
    spark = docs.sparkSession
    pre_tokenizer = _PreTokenizer(pattern)
    keyed_docs = wrap_with_row_key(docs).withColumn("text", sanitize_text("row.text"))

    counts = map_batches(
        keyed_docs.select("text"), pre_tokenizer.count, "word STRING, uses BIGINT"
    )
    encode_udf = make_arrow_udf(spark, partial(_encode_words, ranks), "ARRAY<INT>")
    vocabulary = settle(
        counts.groupBy("word")
        .agg(*alias_columns(uses="sum(uses)"))
        .withColumn("ids", encode_udf("word"))
    )
    frequent_vocab, rare_vocab = _split_vocabulary(vocabulary, broadcast_bytes)
    frequent_words = _FrequentWords(
        frequent_vocab["word"].combine_chunks(), pre_tokenizer
    )

    schema = "id BIGINT, digest BIGINT, position INT, word STRING"
    rare_tokens = (
        map_batches(
            keyed_docs.select(*ROW_KEY, "text"), frequent_words.explode_others, schema
        )
        .join(rare_vocab, "word")
        # A document's rare words are spread across partitions, so map-side aggregation would not help.
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(*alias_columns(others="collect_set(struct(position, ids))"))
    )
    outlines = keyed_docs.select(
        *ROW_KEY,
        F.col("row").withField("text", F.lit("")).alias("row"),
        make_arrow_udf(spark, frequent_words.outline, "BINARY")("text").alias(
            "outline"
        ),
    )
    reassemble_udf = make_arrow_udf(
        spark,
        partial(_reassemble_token_ids, frequent_vocab["ids"].combine_chunks()),
        "ARRAY<INT>",
    )
    return unwrap_rows(
        outlines.join(rare_tokens, ROW_KEY, "left"),
        ids=reassemble_udf("outline", "others"),
    ).drop("text")


class _TokenBytes:
    """Lookup table from token id to bytes. It is bounded by the vocabulary size, so it can be broadcast."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ids = pa.array(ranks.values(), pa.int32())
        self._tokens = pa.array(ranks.keys(), pa.binary())

    def join(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(ids.values, value_set=self._ids))
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), joined, None)


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's token ``ids`` into a binary ``decoded`` column.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, decodes to null.
    """
    return df.withColumn(
        "decoded",
        make_arrow_udf(df.sparkSession, _TokenBytes(ranks).join, "BINARY")("ids"),
    )
