"""Test containment search against a brute-force comparison of all benchmark items and documents."""

from __future__ import annotations

import random
import re

import pytest

from indexloom.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.support import make_documents_df, generate_words, generate_text
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, 1 << 20), (0.5, 5000), (1.0, 1 << 20)]
)
def test_find_leaks_matches_brute_force_containment(spark, threshold, block_bytes):
    rng = random.Random(1)
    items = [
        generate_text(rng, num_words)
        for num_words in [2, 5, 6, 9, 14, 14, 20, 35, 36, 70, 300] * 3
    ]
    texts = [None, "", items[0], generate_text(rng, 60_000) + " " + items[4].upper()]
    for item in items * 4:
        words = item.split()[: rng.choice([None, -1, -2, -3, -8])]
        for _ in range(rng.randint(0, len(words) // 25 + 1)):
            words.insert(rng.randint(0, len(words)), *generate_words(rng, 1))
        texts.append(
            f"{generate_text(rng, rng.randint(0, 200))}\n{', '.join(words)}! {generate_text(rng, 9)}"
        )
    benchmark_df = create_dataframe(
        spark,
        BENCHMARK_SCHEMA,
        [*enumerate(items), (0, items[0]), (98, None), (99, "?!")],
    )

    def reference_leaks(text: str | None) -> list[tuple]:
        widths = [min(len(item.split()), 5) for item in items]
        doc_shingles = set().union(*(shingles(text, width) for width in set(widths)))
        containments = [
            len(item_shingles & doc_shingles) / len(item_shingles)
            for item_shingles in map(shingles, items, widths)
        ]
        return [
            (item_id, containment)
            for item_id, containment in enumerate(containments)
            if containment >= threshold
        ]

    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        benchmark_df,
        min_containment=threshold,
        block_bytes=block_bytes,
    )
    expected = [reference_leaks(text) for text in texts]
    assert [
        list(map(tuple, leaks)) for _, _, leaks in collect_sorted_rows(leaks_df)
    ] == expected
    assert 5 < sum(map(bool, expected)) < len(texts) - 5


@pytest.mark.parametrize("block_bytes", [1 << 20, 50])
def test_finds_items_shorter_than_shingle_width(spark, block_bytes):
    benchmark_df = create_dataframe(
        spark,
        BENCHMARK_SCHEMA,
        enumerate(["ka", "lo mi", "ren tu sha", "a b c d", "a b c d e", "漢字"]),
    )
    item_ids_by_text = {
        "KA, and then many other words": [0],
        "many other words and then lo\nmi": [1],
        "x ren tu sha": [2],
        "x y a b c d z": [3],
        "x ka a b c d e lo mi ka": [0, 1, 3, 4],
        "これは漢字です": [5],
        "lo mi": [1],
        "kalo mi lo ren x tu sha a b c lo": [],
        "mi ren tu": [],
        "": [],
    }
    docs_df = create_dataframe(
        spark, "doc_id BIGINT, text STRING", enumerate(item_ids_by_text)
    ).coalesce(1)
    actual = collect_sorted_rows(
        find_leaks(docs_df, benchmark_df, block_bytes=block_bytes)
    )
    expected = [
        [(item_id, 1.0) for item_id in item_ids]
        for item_ids in item_ids_by_text.values()
    ]
    assert [list(map(tuple, leaks)) for _, _, leaks in actual] == expected
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes), "doc_id"
    ) == [(7,), (8,), (9,)]


def test_drops_document_with_non_contiguous_match_exactly_at_threshold(spark):
    benchmark_df = create_dataframe(
        spark, "item_id STRING, text STRING", [(None, "a b c d e f g h i j k l m n")]
    )
    docs_df = make_documents_df(
        spark, ["e f g h i j k l, then a b c d e f g h", "a b c d e f g h i j k"]
    )
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (1,)
    ]


def test_small_benchmark_plan_has_no_shuffle_and_one_udf_evaluation(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(
        drop_contaminated(
            docs_df, create_dataframe(spark, BENCHMARK_SCHEMA, [(1, "one item")])
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
