"""Parquet storage for a tokenized corpus, with random access for training.

``documents`` holds one file per shard, sorted by ascending document id, with token ids in a list column
alongside the metadata. Small row groups and pages, with their statistics and page indexes, let readers
skip to a range of documents or tokens. ``shards`` records each shard's offset in the token stream, so
assigning global offsets requires no file rewrites. It is written last and serves as the completion marker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from indexloom.functions.columns import alias_columns
from indexloom.llm.pieces import (
    PLAIN_WORD,
    ArrowLruCache,
    split_into_pieces,
    flatten_lists,
)
from indexloom.llm.rows import sanitize_text
from indexloom.llm.workers import map_batches

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10

# Dictionary encoding uses log2(vocabulary size) bits per id. Delta is smaller only if adjacent ids are close.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary#ids.list.element": "true"},
    "delta": {"parquet.writer.version": "v2"},
}

_DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, shard INT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_SHARDS_SCHEMA = (
    "shard INT, shard_start BIGINT, shard_tokens BIGINT, shard_documents BIGINT"
)

# Byte-level tokenizers map printable bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def _supports_piecewise_encoding(config: dict) -> bool:
    """Return whether encoding a text piece by piece yields the same ids as encoding it whole."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or config["model"].get("dropout")
        )
    )


class _ShardEncoder:
    def __init__(self, tokenizer_json: str, end_id: int, special_tokens_as_text: bool):
        config = json.loads(tokenizer_json)
        self._json = tokenizer_json
        self._end_id = end_id
        self._special_tokens_as_text = special_tokens_as_text
        self._by_word = _supports_piecewise_encoding(config)
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        return tokenizer

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Encode each piece. Plain words need no pre-tokenization and go directly to the model, halving the cost."""
        is_plain = re.compile(PLAIN_WORD).fullmatch
        tokenize = self._tokenizer.model.tokenize
        ids = [
            (
                [
                    token.id
                    for token in tokenize(
                        piece.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                    )
                ]
                if is_plain(piece)
                else self._tokenizer.encode(piece, add_special_tokens=False).ids
            )
            for piece in pieces
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _encode_distinct(self) -> ArrowLruCache:
        return ArrowLruCache(self._encode_pieces)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts word by word when doing so yields the same ids.

        Added tokens may span words, so texts that contain one are encoded whole.
        """
        encode_whole = np.full(len(texts), not self._by_word)
        for token in self._added_tokens:
            encode_whole |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        pieces = split_into_pieces(texts.filter(~encode_whole))
        ids = pieces.expand(self._encode_distinct(pieces.distinct))
        if not encode_whole.any():
            return ids
        ids = pa.concat_arrays(
            [ids, self._encode_each(texts.filter(encode_whole).to_pylist())]
        )
        return ids.take(np.argsort(np.argsort(encode_whole, kind="stable")))

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokens_written = 0
        for batch in batches:
            ids, offsets = flatten_lists(self._encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            }
            tokens_written += len(ids)


class TokenStore:
    """Reads and writes a tokenized corpus under a single directory."""

    def __init__(self, spark: SparkSession, path: str | Path):
        self._spark = spark
        self._documents_path = f"{path}/documents"
        self._shards_path = f"{path}/shards"

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path,
        end_id: int = 0,
        special_tokens_as_text: bool = False,
        encoding: str = "dictionary",
        row_group_bytes: int = ROW_GROUP_BYTES,
        page_bytes: int = PAGE_BYTES,
    ) -> None:
        """Encode each ``text`` using a Hugging Face tokenizer file, append ``end_id``, and write the token ids.

        No other special tokens are added, and nothing is truncated. Special tokens in the text map to their own
        ids unless ``special_tokens_as_text`` is set. Null or empty text is encoded as just ``end_id``.

        Every row is written and extra columns are dropped. Null document ids sort last, and ties are broken
        by text hash. An existing store is never overwritten.
        """
        sorted_docs = docs.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        sorted_docs = sorted_docs.orderBy(
            F.asc_nulls_last("doc_id"), F.xxhash64("text")
        )
        encoder = _ShardEncoder(
            Path(tokenizer_file).read_text("utf-8"), end_id, special_tokens_as_text
        )
        write_options = {
            "compression": "zstd",
            "parquet.block.size": row_group_bytes,
            "parquet.page.size": page_bytes,
            # A row is a whole document, so sizes must be checked far more often than every 100 rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            "parquet.enable.dictionary": "false",
            **ENCODINGS[encoding],
        }
        tokens = map_batches(
            sorted_docs.withColumn("shard", F.spark_partition_id()),
            encoder,
            _DOCUMENTS_SCHEMA,
        )
        tokens.write.options(**write_options).parquet(self._documents_path)

        shard_sizes = (
            self._documents()
            .groupBy("shard")
            .agg(
                *alias_columns(shard_tokens="sum(n_tokens)", shard_documents="count(*)")
            )
        )
        shard_start = F.expr("sum(shard_tokens) OVER (ORDER BY shard) - shard_tokens")
        shard_sizes.withColumn("shard_start", shard_start).write.parquet(
            self._shards_path
        )

    def _documents(self) -> DataFrame:
        return self._spark.read.schema(_DOCUMENTS_SCHEMA).parquet(self._documents_path)

    def shards(self) -> DataFrame:
        """Return one row per shard with its global token offset, token count and document count."""
        return self._spark.read.schema(_SHARDS_SCHEMA).parquet(self._shards_path)

    def _numbered(self, documents: DataFrame) -> DataFrame:
        joined = documents.join(F.broadcast(self.shards()), "shard")
        return joined.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
        )

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` prune row groups and pages, and queries that omit ``ids`` read no token data.
        """
        return self._numbered(self._documents())

    def read_tokens(self, start: int, stop: int) -> DataFrame:
        """Like ``read``, but limited to the token range ``[start, stop)``. Boundary documents are trimmed."""
        overlapping = self.shards().filter(
            f"greatest(shard_start, {start}) < least(shard_start + shard_tokens, {stop})"
        )
        first, last = overlapping.selectExpr(
            "min(struct(shard, shard_start))", "max(struct(shard, shard_start))"
        ).first()
        if first is None:
            return self.read().filter("false")
        documents = self._documents()
        preceding_docs = documents.filter(
            f"shard = {first.shard} AND offset <= {start - first.shard_start}"
        )
        first_offset = preceding_docs.agg(F.max("offset")).first()[0] or 0
        stop_offset = stop - last.shard_start
        documents = documents.filter(
            f"shard > {first.shard} OR shard = {first.shard} AND offset >= {first_offset}"
        )
        documents = documents.filter(
            f"shard < {last.shard} OR shard = {last.shard} AND offset < {stop_offset}"
        )
        offset = f"greatest({start} - start, 0)"
        length = f"least({stop} - start, n_tokens) - {offset}"
        return self._numbered(documents).selectExpr(
            "doc_id",
            f"start + {offset} AS start",
            f"{length} AS n_tokens",
            f"slice(ids, {offset} + 1, {length}) AS ids",
        )
