"""Split a batch of texts into sentences, each a set of normalized, deobfuscated words."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from indexloom.llm.pieces import ArrowLruCache, Pieces, split_into_pieces, concat_ranges

# Longer words and sentences are split into chunks rather than truncated.
MAX_WORD_LETTERS = 32
MAX_SENTENCE_WORDS = 24

_MIN_SPACED_LETTERS = 3
_SENTENCE_END = ""
_SENTENCE_TERMINATORS = tuple(".!?。")

# Also strip diacritics left uncomposed after normalization, such as strikethrough marks.
_NON_LETTER = regex.compile(r"[^\p{L}\p{M}]+|\p{InCombiningDiacriticalMarks}+")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = str.maketrans("013457@$", "oieastas")
_LEETSPEAK_BEFORE_LETTER = regex.compile(r"[013457@$]\p{L}")


def _word_variants(word: str) -> list[str]:
    """Return the word with non-letters removed, plus a decoded variant if it contains leetspeak."""
    variants = (
        [word, word.translate(_LEETSPEAK_MAP)]
        if _LEETSPEAK_BEFORE_LETTER.search(word)
        else [word]
    )
    return [
        _REPEATED_CHARS.sub(r"\1\1", _NON_LETTER.sub("", variant))
        for variant in variants
    ]


def _normalize_piece(piece: str) -> list[str]:
    piece = unicodedata.normalize("NFKC", piece).casefold()
    if (
        len(piece) <= MAX_WORD_LETTERS
        and (word := piece.lstrip(" ")).isalpha()
        and not _REPEATED_CHARS.search(word)
    ):
        return [word]
    words = [variant for word in piece.split() for variant in _word_variants(word)]
    words = [
        word[i : i + MAX_WORD_LETTERS]
        for word in words
        for i in range(0, len(word), MAX_WORD_LETTERS)
    ]
    return (
        [*words, _SENTENCE_END]
        if "\n" in piece or piece.rstrip().endswith(_SENTENCE_TERMINATORS)
        else words
    )


def spellings(pieces: list[str]) -> pa.Array:
    """Return the normalized words of each piece, with an empty string marking the end of a sentence.

    "I.d-iot", "1d10t" and full-width or strikethrough forms all yield "idiot". Letter runs are capped at two.
    """
    return pa.array(
        [_normalize_piece(piece) for piece in pieces], pa.list_(pa.string())
    )


def _join_spaced_letters(words: Pieces) -> Pieces:
    """Replace each letter in a spaced-out run such as "i d i o t" with the joined word."""
    letter_indices = np.flatnonzero(
        (pc.utf8_length(words.distinct).to_numpy() == 1)[words.codes]
    )
    run_starts = np.flatnonzero(
        (np.diff(letter_indices, prepend=-2) > 1)
        | np.isin(letter_indices, words.offsets)
    )
    lengths = np.diff(run_starts, append=len(letter_indices))
    is_spaced_word = (lengths >= _MIN_SPACED_LETTERS) & (lengths <= MAX_WORD_LETTERS)
    starts = letter_indices[run_starts[is_spaced_word]]
    lengths = lengths[is_spaced_word]
    positions = concat_ranges(starts, starts + lengths)
    letters = words.distinct.take(words.codes[positions])
    joined = pc.binary_join(
        pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32), letters
        ),
        "",
    )
    # Existing words come first and are distinct, so re-encoding preserves their dictionary codes.
    encoded = pa.concat_arrays([words.distinct, joined]).dictionary_encode()
    codes = words.codes.copy()
    codes[positions] = np.repeat(
        encoded.indices.to_numpy()[len(words.distinct) :], lengths
    )
    return Pieces(encoded.dictionary, codes, words.offsets)


@dataclass(frozen=True)
class Sentences:
    """Sentence ``i`` belongs to text ``text_of[i]`` and contains ``words[codes[offsets[i]:offsets[i + 1]]]``."""

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    text_of: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the distinct words of each sentence."""
        return np.add.reduceat(word_values[self.codes], self.offsets[:-1], dtype=float)


def split_sentences(texts: pa.Array, spelling_cache: ArrowLruCache) -> Sentences:
    """Split texts into non-empty sentences. ``spelling_cache`` must wrap ``spellings``."""
    pieces = split_into_pieces(texts)
    words = _join_spaced_letters(pieces.refine(spelling_cache(pieces.distinct)))
    is_end = pc.equal(words.distinct, _SENTENCE_END).to_numpy(zero_copy_only=False)[
        words.codes
    ]
    is_start = np.append(True, is_end)
    is_start[words.offsets] = True
    starts = np.flatnonzero(is_start)
    for i in np.flatnonzero(np.diff(starts) > MAX_SENTENCE_WORDS):
        is_start[starts[i] : starts[i + 1] : MAX_SENTENCE_WORDS] = True
    keys = np.sort((np.cumsum(is_start[:-1]) - 1 << 32 | words.codes)[~is_end])
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    text_indices = (
        np.searchsorted(
            words.offsets, np.flatnonzero(is_start)[keys[offsets] >> 32], side="right"
        )
        - 1
    )
    return Sentences(
        words.distinct,
        keys.astype(np.int32),
        np.append(offsets, len(keys)),
        text_indices,
    )
