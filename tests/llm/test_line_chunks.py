"""Test line-chunk deduplication against a sequential pure-Python reference implementation."""

from __future__ import annotations

import random
from functools import reduce
from itertools import combinations, pairwise
from operator import xor

import pytest
from xxhash import xxh64_intdigest

from indexloom.llm import line_chunks
from indexloom.llm.line_chunks import remove_repeated_chunks
from indexloom.llm.queries import read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    sample_dir,
    session_settings,
)


def reference_chunks(
    lines: list[str], spacing: int, window_size: int
) -> list[tuple[int, int]]:
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
    hashes = [xxh64_intdigest(lines[i].encode(), 42) for i in nonblank_indices]

    def rolling_hash(pos: int) -> int:
        value = reduce(
            xor,
            (
                line_hash << shift | line_hash >> 64 - shift
                for shift, line_hash in enumerate(hashes[pos : pos + window_size])
            ),
        )
        return (value + 2**63) % 2**64 - 2**63

    window_starts = range(len(nonblank_indices) - window_size + 1)
    candidate_ranges = [
        window_starts[pos : pos + spacing]
        for pos in window_starts
        if pos == 0 or pos + spacing <= len(window_starts)
    ]
    paragraph_boundaries = {
        pos
        for pos in window_starts
        if nonblank_indices[pos] - 1 not in nonblank_indices
        or nonblank_indices[pos + window_size - 1] + 1 not in nonblank_indices
    }
    chunk_boundaries = sorted(
        paragraph_boundaries
        | {min(candidates, key=rolling_hash) for candidates in candidate_ranges}
    )
    return [
        (
            nonblank_indices[start],
            nonblank_indices[max(stop, start + window_size) - 1] + 1,
        )
        for start, stop in pairwise([*chunk_boundaries, 0])
    ]


def reference_passages(lines: list[str], min_lines: int) -> list[tuple[int, int]]:
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
    spans = combinations(range(len(nonblank_indices) + 1), 2)
    return [
        (nonblank_indices[start], nonblank_indices[stop - 1] + 1)
        for start, stop in spans
        if stop - start >= min_lines
    ]


def reference_line_dedup(
    texts: list[str | None], spacing: int = 2, min_lines: int = 2
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), set()
        for start, end in sorted(
            {
                *reference_chunks(lines, spacing, min_lines),
                *reference_passages(lines, min_lines),
            }
        ):
            content = "\n".join(lines[start:end])
            if content in seen and len(content.encode()) >= 32:
                removed.update(range(start, end))
            seen.add(content)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append(
            (doc_id, deduplicated_text if removed else text, sorted(removed))
        )
    return results


@pytest.fixture(scope="module")
def corpus() -> list[str | None]:
    rng = random.Random(3)
    passages = [
        [generate_text(rng, rng.randint(0, 8)) for _ in range(rng.randint(1, 9))]
        for _ in range(12)
    ]
    texts = [
        "\n".join(
            line
            for _ in range(3)
            for line in [*rng.choice(passages), generate_text(rng, 4)]
        )
        for _ in range(60)
    ]
    return [*EDGE_CASE_TEXTS, *texts, *texts[:5], *EDGE_CASE_TEXTS]


def test_deduplication_matches_reference(spark, corpus):
    expected = reference_line_dedup(corpus)
    assert (
        collect_sorted_rows(remove_repeated_chunks(make_documents_df(spark, corpus)))
        == expected
    )
    assert sum(bool(removed) for _, _, removed in expected) > 40


def test_longer_chunks_match_reference_and_preserve_all_distinct_lines(spark, corpus):
    actual = collect_sorted_rows(
        remove_repeated_chunks(make_documents_df(spark, corpus), spacing=5, min_lines=3)
    )
    assert actual == reference_line_dedup(corpus, spacing=5, min_lines=3)
    before, after = (
        "\n".join(filter(None, texts))
        for texts in (corpus, [text for _, text, _ in actual])
    )
    assert len(after) < len(before) and set(after.split("\n")) == set(
        before.split("\n")
    )


def test_removes_short_duplicate_passages_and_entire_paragraphs(spark):
    rng = random.Random(5)
    passages = [
        [generate_text(rng, 18) for _ in range(num_lines)]
        for num_lines in [3, 4, 5, 8] * 25
    ]
    passages += [
        ["", *(generate_text(rng, 18) for _ in range(num_lines)), ""]
        for num_lines in [2, 3, 6] * 10
    ]
    texts = [
        "\n".join(
            [
                generate_text(rng, 9),
                generate_text(rng, 9),
                *lines,
                generate_text(rng, 9),
                generate_text(rng, 9),
            ]
        )
        for lines in passages * 2
    ]
    removed_by_doc = [
        set(lines)
        for _, _, lines in collect_sorted_rows(
            remove_repeated_chunks(make_documents_df(spark, texts))
        )
    ]
    assert not any(removed_by_doc[: len(passages)])
    for lines, removed in zip(passages, removed_by_doc[len(passages) :]):
        assert set(range(3, len(lines) + 1)) <= removed <= set(range(2, len(lines) + 2))


@pytest.mark.parametrize(
    "line_words",
    [[30, 30], [18] * 5, [1, 1, 30, 30, 1, 1], [1] * 60],
    ids=["two_lines", "long_edges", "short_edges", "short_lines"],
)
def test_removes_entire_duplicate_passage_within_paragraph(spark, line_words):
    rng = random.Random(6)
    passages = [
        [generate_text(rng, num_words) for num_words in line_words] for _ in range(30)
    ]
    texts = [
        "\n".join(
            [
                generate_text(rng, 9),
                generate_text(rng, 9),
                *lines,
                generate_text(rng, 9),
                generate_text(rng, 9),
            ]
        )
        for lines in passages * 2
    ]
    removed_by_doc = [
        lines
        for _, _, lines in collect_sorted_rows(
            remove_repeated_chunks(make_documents_df(spark, texts))
        )
    ]
    assert removed_by_doc == [[]] * 30 + [list(range(2, len(line_words) + 2))] * 30


def test_hash_collisions_do_not_remove_distinct_chunks(spark, corpus, monkeypatch):
    original_chunks = line_chunks._chunks
    monkeypatch.setattr(
        line_chunks,
        "_chunks",
        lambda *args: original_chunks(*args).replace("xxhash64(content)", "0L"),
    )
    assert collect_sorted_rows(
        remove_repeated_chunks(make_documents_df(spark, corpus))
    ) == reference_line_dedup(corpus)


def test_finds_passages_at_any_offset_and_keeps_isolated_duplicate_lines(spark):
    rng = random.Random(4)
    passage = [generate_text(rng, 9) for _ in range(30)]
    isolated_line = generate_text(rng, 60)
    texts = [
        "\n".join(
            [
                isolated_line,
                *(generate_text(rng, 9) for _ in range(n + 1)),
                *passage,
                generate_text(rng, 9),
            ]
        )
        for n in range(9)
    ]
    first_row, *other_rows = collect_sorted_rows(
        remove_repeated_chunks(make_documents_df(spark, [*texts, texts[0]])),
        "doc_id",
        "text",
    )
    assert first_row == (0, texts[0]) and other_rows.pop() == (9, "")
    for doc_id, text in other_rows:
        removed_lines = set(texts[doc_id].split("\n")) - set(text.split("\n"))
        assert removed_lines <= set(passage) and len(removed_lines) >= 24


def test_deduplicates_very_long_documents_without_truncation(spark):
    text = "\n".join(f"this is line number {i}" for i in range(100_000))
    assert collect_sorted_rows(
        remove_repeated_chunks(make_documents_df(spark, [text, text])), "doc_id", "text"
    ) == [(0, text), (1, "")]


def test_plan_has_no_python_udfs_and_scans_corpus_once(spark):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_physical_plan(
            remove_repeated_chunks(
                read_table(spark, sample_dir("sf0.001"), "documents")
            )
        )
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("FileScan parquet [doc_id,text") == 1
