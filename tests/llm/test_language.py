"""Test cross-parsing against substring search, and language predictions against held-out labels."""

from __future__ import annotations

import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from indexloom.llm.language import (
    LanguageModel,
    PhraseCounter,
    identify_languages,
    train_language_model,
)
from indexloom.llm.queries import document_languages, read_table
from tests.llm.support import make_documents_df, generate_words
from tests.support import create_dataframe, collect_sorted_rows, sample_dir

# Syllables for each synthetic test language.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "ak ol im ner ut", "cc": "жи ра но 漢 字"}


def generate_sentence(language: str, num_words: int, seed: int = -1) -> str:
    return " ".join(generate_words(random.Random(seed), num_words, SYLLABLES[language]))


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_phrase_counter_matches_greedy_parse(reference, text):
    num_phrases, start = 0, 0
    while start < len(text):
        start = max(
            [
                start + 1,
                *(
                    end
                    for end in range(start, len(text) + 1)
                    if text[start:end] in reference
                ),
            ]
        )
        num_phrases += 1
    byte_column = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert PhraseCounter(reference.encode()).count(byte_column).tolist() == [
        num_phrases
    ]


def test_learns_low_resource_languages_and_predicts_from_full_text(spark):
    doc_counts = {"aa": 400, "bb": 12, "cc": 3}
    training_rows = [
        (language, generate_sentence(language, 40, seed))
        for language, count in doc_counts.items()
        for seed in range(2, count + 2)
    ]
    training_rows += [
        ("tiny", "k"),
        ("none", "123"),
        ("none", None),
        (None, "unlabelled"),
    ]
    model = train_language_model(
        create_dataframe(spark, "lang STRING, text STRING", training_rows)
    )
    assert model.languages == ["aa", "bb", "cc", "tiny"]
    texts = [
        generate_sentence("aa", 9).upper(),
        generate_sentence("cc", 9),
        f"{generate_sentence('aa', 20_000)} {generate_sentence('bb', 60_000)}",
    ]
    actual = collect_sorted_rows(
        identify_languages(
            make_documents_df(spark, [*texts, None, "", "12 ½ 😀?"]), model
        )
    )
    assert [row[2] for row in actual] == ["aa", "cc", "bb", "und", "und", "und"]
    assert [round(row[3], 2) for row in actual] == [1, 1, 1, 0, 0, 0]


def test_tie_breaks_alphabetically_with_half_score(spark):
    model = LanguageModel({"y": "same words", "x": "same words"})
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, ["words"]), model)
    ) == [(0, "words", "x", 0.5)]


def test_accuracy_on_held_out_sample_documents(spark):
    data_dir = sample_dir("sf0.1")
    labels_df = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    result_pdf = (
        document_languages(spark, data_dir).join(labels_df, "doc_id").toPandas()
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() >= 0.98
    assert result_pdf.score.between(0, 1).all()
