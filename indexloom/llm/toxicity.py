"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel between two sentences is the sum of the subsequence kernel over all word pairs. Landmark words
provide an explicit feature map (the Nyström method; Williams and Seeger, 2001), so the SVM is linear,
a sentence's margin is a sum over its words, and each distinct word in a corpus is scored once.

Labels may apply to single sentences or longer texts. All sentences in a clean text are treated as clean. In a
toxic text, only sentences with a discriminative cue word inherit the label. There is no built-in word list.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.llm.cue_words import SENTENCES_PER_CUE, choose_cues, select_cue_sentences
from indexloom.llm.pieces import ArrowLruCache, offsets_to_row_indices, concat_ranges
from indexloom.llm.rows import sanitize_text, expand_struct_fields
from indexloom.llm.sentences import Sentences, spellings, split_sentences
from indexloom.llm.string_kernel import (
    NEIGHBOUR_SIMILARITY_THRESHOLD,
    SubsequenceKernel,
)
from indexloom.llm.svm import Examples, fit_svm
from indexloom.llm.workers import make_arrow_udf, map_batches

# Training sample limits, applied per class.
SAMPLE_ROWS = 6000
SAMPLE_BYTES = 6 << 20

LANDMARKS = 384
PENALTY = 10.0

_MINING_PASSES = 2
_HARD_SENTENCES_PER_PASS = 2000
_MAX_NEIGHBOUR_LANDMARKS = 5
_SENTENCE_BATCH_SIZE = 64

# Sigmoid slope: a margin of 1 maps to a score of 0.95.
_SCORE_SLOPE = 3


def _pool_margins(
    sentences: Sentences, margins: np.ndarray, text_count: int
) -> np.ndarray:
    """Pool sentence margins into four features per text.

    The features are the maximum sentence severity, its excess over 1, the severity-weighted count of
    toxic sentences beyond the first, and the weighted count per 100 words.
    """
    severity = ((margins + 1) / 2).clip(min=0)
    max_severity = np.zeros(text_count)
    np.maximum.at(max_severity, sentences.text_of, severity)
    toxic_counts = np.bincount(
        sentences.text_of, severity.round().clip(max=2), text_count
    )
    word_counts = np.bincount(sentences.text_of, np.diff(sentences.offsets), text_count)
    density = 100 * toxic_counts / np.maximum(word_counts, 1)
    # Scale up the first feature so that it dominates unless the training data favours the others.
    return np.column_stack(
        [
            4 * max_severity.clip(max=1),
            (max_severity - 1).clip(0, 2),
            (toxic_counts - 1).clip(0, 2),
            density.clip(max=1),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A two-stage linear toxicity classifier.

    ``sentence_weights`` apply to landmark similarities and ``text_weights`` to pooled sentence margins.
    The last element of each is the bias.
    """

    kernel: SubsequenceKernel
    sentence_weights: np.ndarray
    text_weights: np.ndarray

    @classmethod
    def untrained(cls) -> ToxicityModel:
        """Return a model that scores every text as 0."""
        return cls(
            SubsequenceKernel([]), np.array([-1.0]), np.array([0, 0, 0, 0, -np.inf])
        )

    def _word_weights(self, words: list[str]) -> pa.Array:
        return pa.array(self.kernel.weighted_sums(words, self.sentence_weights[:-1]))

    @cached_property
    def _memos(self) -> tuple[ArrowLruCache, ArrowLruCache]:
        return ArrowLruCache(spellings), ArrowLruCache(self._word_weights)

    def predict(self, texts: pa.Array) -> pa.Array:
        spelling_cache, weight_cache = self._memos
        sentences = split_sentences(texts, spelling_cache)
        margins = (
            sentences.sums(weight_cache(sentences.words).to_numpy())
            + self.sentence_weights[-1]
        )
        text_margins = (
            _pool_margins(sentences, margins, len(texts)) @ self.text_weights[:-1]
            + self.text_weights[-1]
        )
        has_words = np.bincount(sentences.text_of, minlength=len(texts)) > 0
        scores = has_words * (1 + np.tanh(_SCORE_SLOPE * text_margins / 2)) / 2
        return pa.StructArray.from_arrays(
            [scores, (scores >= 0.5).astype(np.int32)], ["score", "predicted"]
        )


def _top_k_indices(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _kernel_rows(
    sentences: Sentences, indices: np.ndarray, kernel: SubsequenceKernel
) -> np.ndarray:
    """Compute the kernel matrix between the sentences at ``indices`` and the landmarks."""
    rows = np.zeros((len(indices), len(kernel.landmarks)), np.float32)
    for batch_start in range(0, len(indices), _SENTENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SENTENCE_BATCH_SIZE)
        starts = sentences.offsets[indices[batch]]
        stops = sentences.offsets[indices[batch] + 1]
        codes, inverse = np.unique(
            sentences.codes[concat_ranges(starts, stops)], return_inverse=True
        )
        bag_of_words = np.zeros((len(starts), len(codes)), np.float32)
        bag_of_words[np.repeat(np.arange(len(starts)), stops - starts), inverse] = 1
        rows[batch] = bag_of_words @ kernel.similarities(
            sentences.words.take(codes).to_pylist()
        )
    return rows


def _obfuscated_cue_rows(kernel: SubsequenceKernel, cue_count: int) -> np.ndarray:
    """Compute kernel rows for cue words obfuscated by inserting a non-letter character.

    Cues with many neighbours are skipped, since a one-character edit is likely to produce another valid word.
    """
    neighbour_counts = np.sum(
        kernel.similarities(kernel.landmarks[:cue_count])
        >= NEIGHBOUR_SIMILARITY_THRESHOLD,
        axis=1,
    )
    isolated_cues = [
        cue
        for cue, count in zip(kernel.landmarks, neighbour_counts)
        if count <= _MAX_NEIGHBOUR_LANDMARKS
    ]
    return kernel.similarities(
        [f"{cue[:i]}*{cue[i:]}" for cue in isolated_cues for i in range(1, len(cue))]
    )


def fit_toxicity(
    texts: pa.Array,
    toxic: np.ndarray,
    landmarks: int = LANDMARKS,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Fit a model in memory on labelled sentences or longer texts.

    Up to half of the landmarks are cue words from toxic texts, and the rest are the most similar words from
    clean texts. Each hard negative mining pass adds the highest-scoring clean sentences to the training set.
    Finally, a text-level SVM learns whether one borderline sentence makes a text toxic or several are needed.
    """
    sentences = split_sentences(texts, ArrowLruCache(spellings))
    cues = choose_cues(sentences, toxic, landmarks // 2)
    if not cues:
        return ToxicityModel.untrained()
    words = sentences.words.to_pylist()
    cue_words = [words[code] for code in cues]
    word_weights = SubsequenceKernel(cue_words).weighted_sums(words, np.ones(len(cues)))

    is_unused_negative = ~toxic[sentences.text_of]
    is_candidate = np.zeros(len(words), bool)
    is_candidate[
        sentences.codes[is_unused_negative[offsets_to_row_indices(sentences.offsets)]]
    ] = True
    is_candidate[cues] = False
    neighbour_codes = _top_k_indices(word_weights, is_candidate, landmarks - len(cues))
    kernel = SubsequenceKernel(cue_words + [words[code] for code in neighbour_codes])
    feature_map = kernel.feature_map()

    examples = [
        Examples(
            _kernel_rows(
                sentences, select_cue_sentences(sentences, toxic, cues), kernel
            )
            @ feature_map,
            1,
            penalty,
        ),
        Examples(
            _obfuscated_cue_rows(kernel, len(cues)) @ feature_map,
            1,
            penalty * SENTENCES_PER_CUE,
        ),
        # Add the zero vector as a heavily weighted negative so that text unlike any landmark is not flagged.
        Examples(
            np.zeros((1, feature_map.shape[1])), -1, penalty * _HARD_SENTENCES_PER_PASS
        ),
    ]
    for _ in range(_MINING_PASSES):
        hard_negatives = _top_k_indices(
            sentences.sums(word_weights), is_unused_negative, _HARD_SENTENCES_PER_PASS
        )
        is_unused_negative[hard_negatives] = False
        examples.append(
            Examples(
                _kernel_rows(sentences, hard_negatives, kernel) @ feature_map,
                -1,
                penalty,
            )
        )
        svm_weights = fit_svm(examples)
        weights = np.append(feature_map @ svm_weights[:-1], svm_weights[-1])
        word_weights = kernel.weighted_sums(words, weights[:-1])

    pooled = _pool_margins(
        sentences, sentences.sums(word_weights) + weights[-1], len(toxic)
    )
    return ToxicityModel(
        kernel,
        weights,
        fit_svm([Examples(pooled[toxic], 1, 1), Examples(pooled[~toxic], -1, 1)]),
    )


def _fit_sample(landmarks: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    if batches := list(batches):
        sample = pa.Table.from_batches(batches).sort_by(
            [("toxic", "ascending"), ("bytes", "ascending")]
        )
        model = fit_toxicity(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy(), landmarks
        )
        yield {"model": [pickle.dumps(model)]}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    For each class, up to ``sample_rows`` ids are sampled by hash, and their full texts are taken shortest first,
    up to ``sample_bytes``. Texts are deduplicated, null ids and labels are ignored, and an id with conflicting
    labels is treated as toxic. If either class has no examples, the model scores every text as 0.
    """
    labelled = labels.filter("CAST(toxic AS INT) IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = labelled.groupBy("doc_id").agg(
        F.expr("max(CAST(toxic AS INT)) = 1").alias("toxic")
    )
    clean, toxic = (
        labelled.filter(predicate).orderBy(F.xxhash64("doc_id")).limit(sample_rows)
        for predicate in ("!toxic", "toxic")
    )
    window_spec = (
        "PARTITION BY toxic ORDER BY octet_length(text), text ROWS UNBOUNDED PRECEDING"
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .select("toxic", sanitize_text().alias("text"))
        .distinct()
        .withColumn("bytes", F.expr(f"sum(octet_length(text)) OVER ({window_spec})"))
        .filter(f"bytes <= {sample_bytes}")
    )
    # Fit on an executor rather than the driver, since training needs about 20x the sample size in memory.
    model_rows = map_batches(
        sample.repartition(1), partial(_fit_sample, landmarks), "model BINARY"
    ).collect()
    return (
        pickle.loads(model_rows[0].model) if model_rows else ToxicityModel.untrained()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] based on sentence margins, and a ``predicted`` label that is 1 if ``score >= 0.5``.

    Scoring uses the full ``text`` and no other columns. Text that is null, empty or has no letters scores 0.
    Duplicate rows are preserved.
    """
    predict_udf = make_arrow_udf(
        docs.sparkSession, model.predict, "score DOUBLE, predicted INT"
    )
    return expand_struct_fields(
        docs, predict_udf(sanitize_text()), ["score", "predicted"]
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return (
        score_toxicity(docs.selectExpr("text", "struct(*) AS row"), model)
        .filter("predicted = 0")
        .select("row.*")
    )
