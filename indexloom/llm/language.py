"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's reference text, using a
suffix automaton that takes one step per byte. The phrase count times the bits needed to encode a phrase
estimates the cross entropy. The language that needs the fewest bits is predicted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns
from indexloom.llm.pieces import flatten_strings, offsets_to_row_indices
from indexloom.llm.rows import settle, sanitize_text, expand_struct_fields
from indexloom.llm.workers import make_arrow_udf

UNDETERMINED = "und"

# Size limits for the training sample. An automaton uses about 300 bytes per byte of reference text.
REFERENCE_BYTES = 64 << 10
TOTAL_REFERENCE_BYTES = 512 << 10

_PASSAGE_BYTES = 128
_PHRASE_LENGTH_BITS = 8

# Parsing is vectorized across fixed-size segments, so one long text is as fast as many short ones.
# Phrases end at segment boundaries, which penalizes all languages equally.
_SEGMENT_BYTES = 512
_PADDING = 0
_LETTERS_AND_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes, with one space around and between words, and the per-text offsets."""
    data, offsets = flatten_strings(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    data = np.frombuffer(data.translate(_LETTERS_AND_SPACES), np.uint8)
    is_extra_space = data == ord(" ")
    is_extra_space[1:] &= data[:-1] == ord(" ")
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton for the substrings of ``reference`` (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


class PhraseCounter:
    """Counts phrases using the flat transition table of a suffix automaton. A mismatch starts a new phrase.

    Each entry is twice the offset of the next state's row, plus 1 if the byte starts a phrase.
    """

    def __init__(self, reference: bytes):
        transitions = _build_suffix_automaton(reference)
        alphabet = sorted(set(reference))
        # Column 0 is for padding, and column 1 is for bytes not in the reference.
        columns = {_PADDING: 0} | {
            byte: column for column, byte in enumerate(alphabet, 2)
        }
        self._columns = np.array(
            [columns.get(byte, 1) for byte in range(256)], np.int32
        )
        width = len(alphabet) + 2
        # The last row is a sentinel state with no transitions, used at the start and after an unknown byte.
        self._start = len(transitions) * width
        restart_offsets = [
            self._start,
            self._start,
            *(transitions[0][byte] * width for byte in alphabet),
        ]
        self._table = np.tile(
            2 * np.array(restart_offsets, np.int32) + (np.arange(width) > 0),
            len(transitions) + 1,
        )
        indices = [
            state * width + columns[byte]
            for state, edges in enumerate(transitions)
            for byte in edges
        ]
        self._table[indices] = [
            2 * width * target for edges in transitions for target in edges.values()
        ]

    def count(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix whose columns are zero-padded at the end."""
        states = np.full(segments.shape[1], self._start, np.int32)
        phrase_counts = np.zeros(segments.shape[1], np.int32)
        for byte_row in segments:
            entries = self._table.take(states + self._columns.take(byte_row))
            phrase_counts += entries & 1
            states = entries >> 1
        return phrase_counts


def _build_segment_matrix(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one padded segment per column, and the source text index of each column."""
    lengths = np.diff(offsets)
    segment_offsets = np.append(0, np.cumsum(-(-lengths // _SEGMENT_BYTES)))
    text_ids = offsets_to_row_indices(segment_offsets)
    remaining = lengths[text_ids] - _SEGMENT_BYTES * (
        np.arange(len(text_ids)) - segment_offsets[text_ids]
    )
    matrix = np.full((len(text_ids), _SEGMENT_BYTES), _PADDING, np.uint8)
    matrix[np.arange(_SEGMENT_BYTES) < remaining[:, None]] = data
    return np.ascontiguousarray(matrix.T), text_ids


class LanguageModel:
    """Holds one reference text per language, from which workers lazily build the automata."""

    def __init__(self, references: Mapping[str, str]):
        self.languages = sorted(references)
        self._references = [
            _normalize_texts(pa.array([references[lang]]))[0].tobytes()
            for lang in self.languages
        ]

    @cached_property
    def _counters(self) -> list[PhraseCounter]:
        return [PhraseCounter(reference) for reference in self._references]

    def _best(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments, text_ids = _build_segment_matrix(*_normalize_texts(texts))
        counts = np.stack(
            [
                np.bincount(text_ids, counter.count(segments), len(texts))
                for counter in self._counters
            ]
        )
        # A longer reference matches longer phrases by chance, but each phrase takes more bits to encode.
        phrase_bits = np.array(
            [
                math.log2(len(reference)) + _PHRASE_LENGTH_BITS
                for reference in self._references
            ]
        )
        costs = counts * (phrase_bits / phrase_bits.mean())[:, None]
        return costs.argmin(axis=0), 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)

    def predict(self, texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
        )
        if self.languages and has_letters.any():
            label_indices[has_letters], scores[has_letters] = self._best(
                texts.filter(has_letters)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_model(
    labelled: DataFrame,
    reference_bytes: int = REFERENCE_BYTES,
    total_reference_bytes: int = TOTAL_REFERENCE_BYTES,
) -> LanguageModel:
    """Sample a reference for each ``lang`` from its ``text`` values, ignoring null labels and texts without letters.

    Passages are sampled round-robin from any position in as many distinct texts as possible, until the language
    reaches ``reference_bytes`` or its share of ``total_reference_bytes``. Sampling is based on text hashes, so it
    does not depend on ids, row order or partitioning, and no single task has to collect all rows of a language.
    """
    valid_df = (
        labelled.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
        .selectExpr(
            "lang",
            "shiftrightunsigned(xxhash64(text), 1) AS draw",
            "CAST(text AS BINARY) AS bytes",
        )
    )
    counts_df = settle(
        valid_df.groupBy("lang").agg(
            *alias_columns(texts="approx_count_distinct(draw)")
        )
    )
    max_passages = max(
        1,
        min(reference_bytes, total_reference_bytes // max(counts_df.count(), 1))
        // _PASSAGE_BYTES,
    )

    # Oversample passages by about 2x, because short texts contribute less than their quota.
    starts_sql = f"transform(sequence(1, length(bytes), {_PASSAGE_BYTES}), start -> struct(xxhash64(draw, start), start))"
    sample_sql = f"slice(sort_array({starts_sql}), 1, int(2 * ceil({max_passages} / texts))).start"
    sampled_df = (
        valid_df.join(F.broadcast(counts_df), "lang")
        .filter(f"draw / pow(2, 63) * texts <= {max_passages}")
        .selectExpr(
            "lang",
            "draw",
            f"posexplode(transform({sample_sql}, it -> substr(bytes, it, {_PASSAGE_BYTES})))",
        )
        .select("lang", "pos", "draw", "col")
        .distinct()
    )
    passages_by_lang = defaultdict(list)
    for lang, _, _, passage in sorted(sampled_df.collect()):
        passages_by_lang[lang].append(passage.decode(errors="ignore"))
    return LanguageModel(
        {
            lang: " ".join(passages[:max_passages])
            for lang, passages in passages_by_lang.items()
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1 to every row, based only on its full ``text``.

    The score is the predicted language's softmax probability, where each additional phrase makes a language e
    times less likely. Ties are broken alphabetically. Texts that are null, empty or have no letters get 'und'
    with score 0, as do all texts if the model has no languages. Duplicate rows each get their own result.
    """
    predict_udf = make_arrow_udf(
        docs.sparkSession, model.predict, "lang_pred STRING, score DOUBLE"
    )
    return expand_struct_fields(
        docs, predict_udf(sanitize_text()), ["lang_pred", "score"]
    )
