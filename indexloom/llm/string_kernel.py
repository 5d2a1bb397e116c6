"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmarks.

Words are similar if they share three-character subsequences, with word boundaries counted as characters.
Short gaps are allowed but penalized by a decay factor, so "idxiot" remains similar to "idiot".
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from indexloom.llm.pieces import HASH_MULTIPLIER, offsets_to_row_indices, concat_ranges

MAX_SKIPPED = 2
DECAY = 0.6

# Cosine similarity is raised to this power so that words sharing only a syllable score near zero.
DEGREE = 4

# Minimum similarity for two words to be neighbours. Words with the same stem usually meet it.
NEIGHBOUR_SIMILARITY_THRESHOLD = 0.05

_SUBSEQUENCE_OFFSETS = [
    (second, third) for third in range(2, MAX_SKIPPED + 3) for second in range(1, third)
]

# The word index, subsequence hash and number of skipped characters are packed into one integer sort key.
_SKIP_BITS, _HASH_BITS = 2, 40

_WORD_BATCH_SIZE = 256
_MIN_EIGENVALUE = 1e-4


def _subsequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode words as L2-normalized sparse vectors, returned as (word indices, subsequence hashes, weights)."""
    characters = np.frombuffer(
        "".join(f"^{word}$" for word in words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_indices = offsets_to_row_indices(
        np.cumsum([0, *(len(word) + 2 for word in words)])
    ).astype(np.uint64)
    keys = []
    for second, third in _SUBSEQUENCE_OFFSETS:
        first = np.flatnonzero(word_indices[:-third] == word_indices[third:])
        trigrams = (
            characters[first] << 42
            | characters[first + second] << 21
            | characters[first + third]
        )
        hashes = (trigrams ^ trigrams >> 29) * HASH_MULTIPLIER >> (64 - _HASH_BITS)
        keys.append(
            (word_indices[first] << _HASH_BITS | hashes) << _SKIP_BITS | third - 2
        )
    keys = np.sort(np.concatenate(keys)).astype(np.int64)
    entries = keys >> _SKIP_BITS
    starts = np.flatnonzero(np.diff(entries, prepend=-1))
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[keys & (1 << _SKIP_BITS) - 1], starts
    )
    word_indices = entries[starts] >> _HASH_BITS
    hashes = entries[starts] & (1 << _HASH_BITS) - 1
    return (
        word_indices,
        hashes,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )


class SubsequenceKernel:
    """Computes similarities in [0, 1] between words and ``landmarks`` using an inverted index of subsequences."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        landmark_indices, hashes, weights = _subsequences(self.landmarks)
        order = np.argsort(hashes, kind="stable")
        self._landmark_of = landmark_indices[order]
        self._weights = weights[order]
        hashes, starts = np.unique(hashes[order], return_index=True)
        self._hashes = pa.array(hashes)
        self._offsets = np.append(starts, len(order))

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the similarity matrix, with one row per word and one column per landmark."""
        word_indices, hashes, weights = _subsequences(words)
        matches = pc.index_in(hashes, value_set=self._hashes)
        is_match = matches.is_valid().to_numpy(zero_copy_only=False)
        positions = matches.drop_null().to_numpy()
        starts = self._offsets[positions]
        stops = self._offsets[positions + 1]
        entries = concat_ranges(starts, stops)
        flat_indices = (
            np.repeat(word_indices[is_match] * len(self.landmarks), stops - starts)
            + self._landmark_of[entries]
        )
        products = np.repeat(weights[is_match], stops - starts) * self._weights[entries]
        cosines = np.bincount(
            flat_indices, products, len(words) * len(self.landmarks)
        ).astype(np.float32)
        return reduce(np.multiply, [cosines] * DEGREE).reshape(
            len(words), len(self.landmarks)
        )

    def feature_map(self) -> np.ndarray:
        """Return the Nyström projection from similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.landmarks).astype(float)
        )
        is_stable = eigenvalues > _MIN_EIGENVALUE
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Return each word's weighted sum of landmark similarities, computed in batches to bound memory use."""
        sums = np.zeros(len(words), np.float32)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            sums[batch] = np.einsum(
                "ij,j->i", self.similarities(words[batch]), weights.astype(np.float32)
            )
        return sums
