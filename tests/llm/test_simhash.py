"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from indexloom.llm.queries import read_table, simhash_groups
from indexloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_components,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_text,
    reference_connected_components,
)
from tests.support import create_dataframe, collect_sorted_rows, sample_dir


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        f"{xxh64_intdigest(' '.join(words[start : start + 3]).encode(), 42):064b}"
        for start in shingle_starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_hamming_components(fingerprints: list[int], radius: int = 3) -> list[int]:
    return reference_connected_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )


def test_fingerprints_and_components_match_reference_on_edge_case_long_and_mutated_texts(
    spark,
):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c a b c d",
        "a b c d",
        generate_text(rng, 60_000),
    ]
    words = generate_words(rng, 400)
    for _ in range(60):
        words[rng.randrange(400)] = generate_text(rng, 1)
        texts.append(" ".join(words))
    fingerprints = list(map(fingerprint, texts))
    result = collect_sorted_rows(simhash_components(make_documents_df(spark, texts)))
    assert [(signed_hash % 2**64, root) for _, signed_hash, root in result] == list(
        zip(fingerprints, reference_hamming_components(fingerprints))
    )


@pytest.mark.parametrize(("radius", "tile_rows"), [(3, 1), (3, 40), (6, 4096)])
def test_connected_components_match_reference_across_tile_sizes(
    spark, radius, tile_rows
):
    rng = random.Random(7)
    fingerprints = [0, 7, 2**64 - 1, 2**64 - 8, 2**63]
    while len(fingerprints) < 700:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.choice([1, radius, radius, radius + 1, 30])
            )
        )
        if (candidate := rng.choice(fingerprints[-3:]) ^ flip_mask) not in fingerprints:
            fingerprints.append(candidate)
    nodes = [(i, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)]
    components_df = link_fingerprints(
        create_dataframe(spark, "number INT, node BIGINT", nodes), radius, tile_rows
    )
    roots = [root for _, root in collect_sorted_rows(components_df, "number", "root")]
    assert list(map(roots.index, roots)) == reference_hamming_components(
        fingerprints, radius
    )


def test_deduplication_keeps_one_row_per_group_on_skewed_data(spark):
    duplicates = [
        (n, "Much  copied TEXT here" if n % 2 else "much copied text here")
        for n in range(9, 9000)
    ]
    rows = [
        *duplicates,
        (None, "much copied text here"),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (5, None),
        (4, ""),
    ]
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(create_dataframe(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert deduplicated_rows == [(3, "twice"), (4, ""), duplicates[0], (None, "no id")]


def test_simhash_groups_match_reference_on_sample_documents(spark):
    docs = collect_sorted_rows(
        read_table(spark, sample_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    fingerprints = [fingerprint(text) for _, text in docs]
    expected = zip(
        range(len(docs)),
        (f"{value:016x}" for value in fingerprints),
        reference_hamming_components(fingerprints),
    )
    assert collect_sorted_rows(simhash_groups(spark, sample_dir("sf0.001"))) == list(
        expected
    )
