"""Select the cue words that predict a toxic label, and the sentences that contain them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from indexloom.llm.pieces import offsets_to_row_indices
from indexloom.llm.sentences import Sentences
from indexloom.llm.string_kernel import (
    NEIGHBOUR_SIMILARITY_THRESHOLD,
    SubsequenceKernel,
)

SENTENCES_PER_CUE = 24

# Priors: the expected number of cues, their lift in toxic texts, and the log-odds that a word similar to
# a known cue is also a cue.
_EXPECTED_CUES = 50
_CUE_LIFT = 50
_SHARED_STEM_LOG_ODDS = -2.5

_STEM_LETTERS = 5


def _shared_stem_evidence(words: pa.Array, evidence: np.ndarray) -> np.ndarray:
    """For each word, sum the evidence of all other words with the same stem."""
    stem_codes = (
        pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(stem_codes, evidence)[stem_codes] - evidence


def choose_cues(sentences: Sentences, is_toxic: np.ndarray, max_cues: int) -> list[int]:
    """Greedily select the words with the highest log-odds of being toxicity cues, and return their codes.

    Each toxic text containing a word raises its log-odds, discounted by the number of cues already in that text,
    so that near-duplicates do not turn all their words into cues. Each non-toxic text lowers them. A word needs
    less evidence if it is similar to a selected cue, or if other words with its stem jointly indicate toxicity.
    """
    vocab_size = len(sentences.words)
    pair_keys = np.sort(
        sentences.text_of[offsets_to_row_indices(sentences.offsets)] * vocab_size
        + sentences.codes
    )
    text_ids, word_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocab_size
    )
    in_toxic = is_toxic[text_ids]
    if in_toxic.all() or not in_toxic.any():
        return []
    base_rate = in_toxic.mean()
    cue_toxic_rate = _CUE_LIFT * base_rate / (_CUE_LIFT * base_rate + 1 - base_rate)
    toxic_weight = np.log(cue_toxic_rate / base_rate)
    clean_weight = np.log((1 - base_rate) / (1 - cue_toxic_rate))
    penalty = clean_weight * np.bincount(word_ids[~in_toxic], minlength=vocab_size)
    evidence = (
        toxic_weight * np.bincount(word_ids[in_toxic], minlength=vocab_size) - penalty
    )
    is_candidate = in_toxic & (evidence > 0)[word_ids]
    text_ids, (candidates, word_ids) = text_ids[is_candidate], np.unique(
        word_ids[is_candidate], return_inverse=True
    )

    candidate_words = sentences.words.take(candidates).to_pylist()
    kernel = SubsequenceKernel(candidate_words)
    log_prior = np.log(min(_EXPECTED_CUES / vocab_size, 0.1))
    stem_evidence = _shared_stem_evidence(
        sentences.words, evidence.clip(-2 * clean_weight, 2 * toxic_weight)
    )
    stem_log_odds = np.where(log_prior + stem_evidence > 0, evidence, -np.inf)[
        candidates
    ]
    cues = []
    is_cue_neighbour = np.zeros(len(candidates), bool)
    cues_per_text = np.zeros(len(is_toxic))
    while len(cues) < min(max_cues, len(candidates)):
        base_log_odds = (
            log_prior
            + toxic_weight
            * np.bincount(word_ids, (1 + cues_per_text[text_ids]) ** -0.5)
            - penalty[candidates]
        )
        log_odds = np.where(
            is_cue_neighbour,
            _SHARED_STEM_LOG_ODDS + evidence[candidates],
            base_log_odds,
        ).clip(min=stem_log_odds)
        log_odds[cues] = -np.inf
        best_index = int(np.argmax(log_odds))
        if cues and log_odds[best_index] < 0:
            break
        cues.append(best_index)
        cues_per_text[text_ids[word_ids == best_index]] += 1
        if base_log_odds[best_index] > 0:
            is_cue_neighbour |= (
                kernel.similarities([candidate_words[best_index]])[0]
                >= NEIGHBOUR_SIMILARITY_THRESHOLD
            )
    return candidates[cues].tolist()


def _first_n_per_group(groups: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the first ``n`` elements of each group."""
    order = np.argsort(groups, kind="stable")
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < n
    ]


def select_cue_sentences(
    sentences: Sentences, is_toxic: np.ndarray, cues: list[int]
) -> np.ndarray:
    """Return the indices of sentences in toxic texts that contain a cue.

    A few sentences per cue are enough, and the cap prevents frequent cues from dominating rare ones.
    """
    sentence_ids = offsets_to_row_indices(sentences.offsets)
    cue_positions = np.flatnonzero(
        np.isin(sentences.codes, cues) & is_toxic[sentences.text_of][sentence_ids]
    )
    return np.unique(
        sentence_ids[
            cue_positions[
                _first_n_per_group(sentences.codes[cue_positions], SENTENCES_PER_CUE)
            ]
        ]
    )
