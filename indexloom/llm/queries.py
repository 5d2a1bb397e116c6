"""Queries that run each operator on a full Parquet table in a data directory, reducing large outputs to digests."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns
from indexloom.llm import byte_bpe
from indexloom.llm.decontamination import find_leaks
from indexloom.llm.embedding_join import embedding_components
from indexloom.llm.language import identify_languages, train_language_model
from indexloom.llm.line_chunks import remove_repeated_chunks
from indexloom.llm.main_text import extract_main_text
from indexloom.llm.personal_data import BASE_KINDS, find_personal_data
from indexloom.llm.pieces import flatten_lists
from indexloom.llm.simhash import simhash_components
from indexloom.llm.token_store import TokenStore
from indexloom.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from indexloom.llm.workers import make_arrow_udf
from indexloom.storage.scratch import create_scratch_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {num_folds} <=> {fold}")


def _as_uint32(ids: pa.ListArray) -> Iterator[np.ndarray]:
    values, offsets = flatten_lists(ids)
    values = values.astype("<u4")
    return (values[start:stop] for start, stop in pairwise(offsets.tolist()))


def _sha256_of_ids(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [hashlib.sha256(token_ids).hexdigest() for token_ids in _as_uint32(ids)],
        pa.string(),
    )


def _crc32_of_ids(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [zlib.crc32(token_ids) for token_ids in _as_uint32(ids)], pa.int64()
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and containment scores."""
    docs = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "coalesce(array_max(leaks.containment), 0) AS containment",
        "leaks",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing line chunks that occur earlier in the corpus."""
    docs = remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.selectExpr(
        "doc_id", "text", "CAST(size(removed_lines) AS BIGINT) AS n_removed_lines"
    )


def with_token_digests(tokens: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 digests of ``ids`` (as little-endian uint32) and the ``decoded`` bytes."""
    sha256_udf = make_arrow_udf(tokens.sparkSession, _sha256_of_ids, "STRING")
    return tokens.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": sha256_udf("ids"),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_path(RANKS_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = with_token_digests(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks))
    return tokens.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a temporary token store and read back each one's offset, token count and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark).path)
    store.write(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    crc32_udf = make_arrow_udf(spark, _crc32_of_ids, "BIGINT")
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32_udf("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component id."""
    docs = simhash_components(read_table(spark, data_dir, "documents"))
    return docs.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest for the base PII kinds, plus all spans formatted as kind:start:end."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    counts = {
        f"n_{kind}": f"CAST(size(filter(spans, it -> it.kind = '{kind}')) AS BIGINT)"
        for kind in BASE_KINDS
    }
    base_spans = format_spans(f"filter(spans, it -> it.kind IN {BASE_KINDS})")
    docs = find_personal_data(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        *alias_columns(
            **counts,
            base_sha256=f"sha2({base_spans}, 256)",
            spans=format_spans("spans"),
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are excluded from training and flagged as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its component, and whether it is the representative to keep."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def train_toxicity_with_holdout(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one fifth of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was ``held_out`` from training."""
    docs = score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_toxicity_with_holdout(spark, data_dir),
    )
    return docs.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted")
