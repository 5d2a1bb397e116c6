"""Test the token store's contents against the tokenizers library and verify its Parquet layout."""

from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from indexloom.llm.queries import (
    TOKENIZER_FILE,
    read_table,
    stored_tokens,
    tokenizer_path,
)
from indexloom.llm.token_store import TokenStore
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    sample_dir,
    session_settings,
)

MULTI_SHARD_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(random.Random(seed), 150) for seed in range(300)),
    generate_text(random.Random(0), 30_000),
]


def reference_tokenize(
    texts: list[str | None], tokenizer_file: str = TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_file)))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    return list(
        zip(range(len(ids)), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens")
    write_options = {
        "encoding": request.param,
        "row_group_bytes": 10_000,
        "page_bytes": 4000,
    }
    with session_settings(spark, MULTI_SHARD_CONF):
        TokenStore(spark, store_dir).write(
            make_documents_df(spark, TEXTS),
            tokenizer_path(TOKENIZER_FILE),
            **write_options,
        )
    return store_dir, request.param


def test_documents_and_token_ranges_round_trip(spark, written):
    store = TokenStore(spark, written[0])
    expected = reference_tokenize(TEXTS)
    assert collect_sorted_rows(store.read()) == expected
    all_tokens = [token for *_, ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (2001, 90_000),
        (len(all_tokens) - 5, len(all_tokens) + 5),
        (70, 70),
    ]:
        assert [
            token
            for *_, ids in collect_sorted_rows(store.read_tokens(start, stop))
            for token in ids
        ] == all_tokens[start:stop]


def test_files_are_sorted_with_configured_encoding_row_groups_and_page_indexes(written):
    store_dir, encoding = written
    files = [
        pq.ParquetFile(path)
        for path in sorted((store_dir / "documents").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(len(TEXTS)))
    assert len(files) == 3
    for file in files:
        doc_id_metadata, *_, ids_metadata = map(
            file.metadata.row_group(0).column, range(file.metadata.num_columns)
        )
        assert (
            file.num_row_groups > 1
            and doc_id_metadata.has_column_index
            and ids_metadata.has_offset_index
        )
        assert {"dictionary": "PLAIN_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
            encoding
        ] in ids_metadata.encodings


def test_reads_use_pushdown_and_overwrite_is_rejected(spark, written):
    store = TokenStore(spark, written[0])
    plan = get_physical_plan(
        store.read().filter("doc_id = 7").select("start"), "formatted"
    )
    assert "EqualTo(doc_id,7)" in plan and "array<int>" not in plan
    assert "GreaterThanOrEqual(offset" in get_physical_plan(
        store.read_tokens(5000, 5010), "formatted"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(make_documents_df(spark, ["other"]), tokenizer_path(TOKENIZER_FILE))


def test_normalizing_tokenizer_encodes_unsplit_texts(spark, tmp_path):
    store = TokenStore(spark, tmp_path)
    store.write(
        make_documents_df(spark, EDGE_CASE_TEXTS), tokenizer_path("word_bpe_49k.json")
    )
    assert collect_sorted_rows(store.read()) == reference_tokenize(
        EDGE_CASE_TEXTS, "word_bpe_49k.json"
    )


def test_special_token_literal_can_be_encoded_as_plain_text(spark, tmp_path):
    store = TokenStore(spark, tmp_path)
    store.write(
        make_documents_df(spark, ["<|endoftext|>"]),
        tokenizer_path(TOKENIZER_FILE),
        50256,
        special_tokens_as_text=True,
    )
    assert store.read().first().ids == [27, 91, 437, 1659, 5239, 91, 29, 50256]


def test_token_checksums_match_reference_on_sample_documents(spark):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_table(spark, sample_dir("sf0.001"), "documents"), "doc_id", "text"
        )
    ]
    expected = [
        (*doc_metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *doc_metadata, ids in reference_tokenize(texts)
    ]
    assert collect_sorted_rows(stored_tokens(spark, sample_dir("sf0.001"))) == expected
