"""Test byte-level BPE against the tiktoken library."""

from __future__ import annotations

import hashlib
import random
import struct

import pytest
import tiktoken

from indexloom.llm import byte_bpe
from indexloom.llm.pieces import SPLIT_PATTERN
from indexloom.llm.queries import RANKS_FILE, bpe_round_trip, read_table, tokenizer_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from tests.support import create_dataframe, collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(tokenizer_path(RANKS_FILE))


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    ("pattern", "broadcast_bytes"),
    [(SPLIT_PATTERN, 0), (SPLIT_PATTERN, 5000), (r"(\p{L}{1,3})|\P{L}", 1 << 20)],
)
def test_token_ids_match_tiktoken_and_round_trip_with_either_join_strategy(
    spark, ranks, pattern, broadcast_bytes
):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *(generate_text(rng, 30) for _ in range(50)),
    ]
    result_df = byte_bpe.decode(
        byte_bpe.encode(
            make_documents_df(spark, texts), ranks, pattern, broadcast_bytes
        ),
        ranks,
    )
    encode = make_tiktoken_encoder(ranks, pattern)
    assert collect_sorted_rows(result_df) == [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_rows_with_duplicate_or_null_doc_ids_are_encoded_independently(spark, ranks):
    rows = [
        (1, "alpha beta"),
        (1, "alpha beta"),
        (1, "gamma"),
        (None, "delta epsilon"),
        (None, "zeta"),
    ]
    result_df = byte_bpe.decode(
        byte_bpe.encode(
            create_dataframe(spark, DOCUMENTS_SCHEMA, rows), ranks, broadcast_bytes=0
        ),
        ranks,
    )
    assert collect_sorted_rows(result_df, "doc_id", "decoded") == [
        (doc_id, text.encode()) for doc_id, text in rows
    ]


def test_unknown_and_null_token_ids_decode_to_null(spark):
    token_ids_df = create_dataframe(
        spark,
        "number INT, ids ARRAY<INT>",
        enumerate([[7, 3], [], None, [3, 4], [None]]),
    )
    assert [
        row[2]
        for row in collect_sorted_rows(
            byte_bpe.decode(token_ids_df, {b"a": 3, b"\xff": 7})
        )
    ] == [b"\xffa", b"", None, None, None]


def test_sample_document_digests_match_tiktoken(spark, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_dir("sf0.01"), "documents"), "doc_id", "text"
    ):
        token_ids = encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir("sf0.01"))) == expected
