"""Test the pipeline end to end on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from corpus_pipeline import run
from tests.llm.support import generate_text
from tests.support import create_arrow_table, collect_sorted_rows


def test_pipeline_removes_injected_cases_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    benchmark_item = generate_text(rng, 20)
    duplicate_passage = "\n".join(generate_text(rng, 12) for _ in range(6))
    texts = {doc_id: generate_text(rng, 40) for doc_id in range(100)}
    texts[0] += f"\n\n{duplicate_passage}"
    expected = texts | {204: texts[1][::-1] + "\n"}
    texts |= {
        doc_id: f"{generate_text(rng, 20)} nitwit. {generate_text(rng, 9)}"
        for doc_id in range(100, 130)
    }
    texts |= {
        201: texts[0],
        202: texts[5].upper(),
        203: f"{generate_text(rng, 300)} {benchmark_item}",
    }
    texts[204] = f"{expected[204]}\n{duplicate_passage}"
    tables = {
        "documents": (
            "doc_id BIGINT, text STRING, n_chars BIGINT",
            [(*doc, len(doc[1])) for doc in texts.items()],
        ),
        "labels": (
            "doc_id BIGINT, toxic INT",
            [(doc_id, int(doc_id >= 100)) for doc_id in range(120)],
        ),
        "benchmark": ("item_id BIGINT, text STRING", [(1, benchmark_item)]),
    }
    for name, table in tables.items():
        pq.write_table(create_arrow_table(*table), tmp_path / f"{name}.parquet")

    result_df = run(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (*doc, len(doc[1])) for doc in expected.items()
    ]
    assert result_df.filter(
        "n_tokens <> size(ids) OR n_tokens < 40 OR decoded_sha256 <> sha2(text, 256)"
    ).isEmpty()
