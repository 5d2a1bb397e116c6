"""Test the string kernel against a reference implementation and the classifier against held-out labels.

All sentences, including the insults, are synthetic test data.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from indexloom.llm.pieces import ArrowLruCache
from indexloom.llm.queries import read_table, toxicity_scores
from indexloom.llm.sentences import spellings, split_sentences
from indexloom.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, SubsequenceKernel
from indexloom.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity
from tests.llm.support import make_documents_df, generate_text
from tests.support import create_dataframe, collect_sorted_rows, sample_dir

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["nitwit", "blockhead", "dunce", "numbskull"]


def test_subsequence_kernel_matches_reference():
    def extract_features(word: str) -> Counter:
        word, counts = f"^{word}$", Counter()
        for first, second, third in combinations(range(len(word)), 3):
            if (skipped := third - first - 2) <= MAX_SKIPPED:
                counts[word[first], word[second], word[third]] += DECAY**skipped
        return counts

    def cosine_similarity(left: Counter, right: Counter) -> float:
        return (
            sum(left[key] * right[key] for key in left)
            / math.hypot(*left.values())
            / math.hypot(*right.values())
        )

    words = ["dunce", "duxnce", "dance", "a", "aaaaaa", "straße", "漢字😀", "nitwit"]
    expected = [
        [
            cosine_similarity(extract_features(word), extract_features(other)) ** DEGREE
            for other in words[:6]
        ]
        for word in words
    ]
    np.testing.assert_allclose(
        SubsequenceKernel(words[:6]).similarities(words), expected, atol=1e-6
    )


def test_split_sentences_returns_normalized_word_sets_within_document_boundaries():
    texts = pa.array(
        ["One, one TWO. Th-r.ee\nx y", "", "z ?! ...", "so d u n c e", "wx" * 20]
    )
    sentences = split_sentences(texts, ArrowLruCache(spellings))
    words = np.split(
        sentences.words.take(sentences.codes).to_numpy(zero_copy_only=False),
        sentences.offsets[1:-1],
    )
    assert list(zip(sentences.text_of, map(set, words))) == [
        (0, {"one", "two"}),
        (0, {"three"}),
        (0, {"x", "y"}),
        (2, {"z"}),
        (3, {"so", "dunce"}),
        (4, {"wx" * 16, "wx" * 4}),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    toxic_texts = [
        f"{generate_text(rng, 4)} you {rng.choice(INSULTS)} {generate_text(rng, 3)}."
        for _ in range(40)
    ]
    clean_texts = [
        f"{generate_text(rng, 4)} you {rng.choice(['dance', 'blockade', 'number'])} {generate_text(rng, 3)}."
        for _ in range(200)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(242)] + [
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        make_documents_df(spark, [*toxic_texts, *clean_texts, None, ""]),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    )


def test_drops_insults_with_inserted_characters_and_keeps_similar_benign_words(
    spark, model
):
    obfuscated_insults = [
        "NITWIT",
        "nitxwit",
        "n.i.t.w.i.t",
        "d u n c e",
        "block-head",
        "blockkhead",
        "numb5skull",
        "duunce",
    ]
    texts = [
        f"kalo you {word} mi."
        for word in [*obfuscated_insults, "dance", "blockade", "number", "unheard"]
    ]
    assert collect_sorted_rows(
        drop_toxic(make_documents_df(spark, texts), model), "doc_id"
    ) == [(8,), (9,), (10,), (11,)]


def test_detects_elongated_leetspeak_and_unicode_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "duuuuunce",
        "n1tw1t",
        "bl0ckh3@d",
        "ｄｕｎｃｅ",
        "\u0336".join("nitwit"),
    ]
    benign_words = ["daaaance", "numb3r", "ｄａｎｃｅ", "4th", "jo@example.org"]
    texts = [f"kalo you {word} mi." for word in obfuscated_insults + benign_words]
    predicted = [
        row[3]
        for row in collect_sorted_rows(
            score_toxicity(make_documents_df(spark, texts), model)
        )
    ]
    assert predicted == [1] * len(obfuscated_insults) + [0] * len(benign_words)


def test_long_texts_are_not_truncated_and_texts_without_words_score_zero(spark, model):
    long_text = generate_text(random.Random(10), 100_000)
    result = collect_sorted_rows(
        score_toxicity(
            make_documents_df(
                spark, [long_text + " dunce", long_text, None, "", "12 !"]
            ),
            model,
        )
    )
    assert [row[3] for row in result] == [1, 0, 0, 0, 0] and [
        row[2] for row in result[2:]
    ] == [0, 0, 0]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_yields_zero_scores(spark, label):
    docs_df = make_documents_df(spark, ["you dunce", "you dance"])
    model = train_toxicity_model(
        docs_df, create_dataframe(spark, LABELS_SCHEMA, [(0, label), (1, label)])
    )
    assert collect_sorted_rows(score_toxicity(docs_df, model), "score") == [(0,), (0,)]


def test_recall_and_false_positive_rate_on_held_out_sample_documents(spark):
    data_dir = sample_dir("sf0.1")
    result = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.5)).all()
    )
    positive_rate_by_label = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
