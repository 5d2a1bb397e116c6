"""Vectorized pre-tokenization and dictionary encoding of text batches, avoiding Python loops over raw text."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pre-tokenization pattern for byte-level BPE. A match never crosses a piece boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A piece known to be a single SPLIT_PATTERN match: Latin letters with an optional leading space.
PLAIN_WORD = " ?[A-Za-zÀ-ÖØ-öø-ɏ]+"

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CACHE_BYTES = 32 << 20

# Byte classes. A byte of class _ALPHANUMERIC or higher always starts a non-whitespace character.
_SPACE, _BREAK, _UNKNOWN, _TRAIL, _ALPHANUMERIC, _PUNCTUATION, _LATIN_LEAD, _WIDE = (
    range(8)
)
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# All characters with these UTF-8 lead bytes are letters, except the multiplication and division signs.
_LATIN_LEADS = b"\xc3\xc4\xc5"
_TRAILS_OF_SIGNS = b"\x97\xb7"

_MAX_TRAILING_PUNCTUATION = 4


def _classify_byte(byte: int) -> int:
    if byte in _LATIN_LEADS:
        return _LATIN_LEAD
    if byte >= 0xC0:
        return _UNKNOWN if byte in _UNICODE_SPACE_LEAD_BYTES else _WIDE
    if byte >= 0x80:
        return _UNKNOWN if byte in _TRAILS_OF_SIGNS else _TRAIL
    if chr(byte) in string.whitespace:
        return _SPACE if chr(byte) == " " else _BREAK
    if chr(byte) in string.punctuation:
        return _PUNCTUATION
    return _ALPHANUMERIC if bytes([byte]).isalnum() else _UNKNOWN


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def flatten_strings(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a numeric list array."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into a single array."""
    lengths = stops - starts
    return np.arange(lengths.sum()) + np.repeat(stops - np.cumsum(lengths), lengths)


def _digests(strings: pa.Array) -> np.ndarray:
    """Hash each string by its length and its first and last eight bytes, which fully cover most words."""
    data, offsets = flatten_strings(strings)
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = np.diff(offsets).astype(np.uint64)
    masks = ~np.uint64(0) >> (64 - 8 * lengths.clip(max=8))
    prefixes = uint64_view[offsets[:-1]] & masks
    suffixes = uint64_view[np.maximum(offsets[1:] - 8, offsets[:-1])] & masks
    mixed = (prefixes + lengths) * HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * HASH_MULTIPLIER + suffixes


class StringIndex:
    """Sorted hash index of distinct strings for batch lookups. Lookup cost grows slowly with index size."""

    def __init__(self, strings: pa.Array):
        self.strings = strings
        digests = _digests(strings)
        self._places = np.argsort(digests).astype(np.int32)
        self._digests = digests[self._places]

    def extend(self, strings: pa.Array) -> None:
        new_index = StringIndex(strings)
        slots = np.searchsorted(self._digests, new_index._digests)
        self._digests = np.insert(self._digests, slots, new_index._digests)
        self._places = np.insert(
            self._places, slots, len(self.strings) + new_index._places
        )
        self.strings = pa.concat_arrays([self.strings, strings])

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found. ``keys`` must be distinct."""
        positions = np.full(len(keys), -1, np.int32)
        if not len(self.strings) or not len(keys):
            return positions
        key_index = StringIndex(keys)
        slots = np.searchsorted(self._digests, key_index._digests).clip(
            max=len(self.strings) - 1
        )
        hash_matches = self._digests[slots] == key_index._digests
        positions[key_index._places[hash_matches]] = self._places[slots[hash_matches]]
        is_collision = pc.not_equal(
            self.strings.take(pa.array(positions, mask=positions < 0)), keys
        )
        if len(collisions := pc.indices_nonzero(is_collision).to_numpy()):
            matches = pc.index_in(self.strings, value_set=keys.take(collisions))
            positions[collisions] = -1
            positions[collisions[matches.drop_null().to_numpy()]] = pc.indices_nonzero(
                matches.is_valid()
            ).to_numpy()
        return positions


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded text pieces. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def expand(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct piece, concatenate the lists for each text's pieces in order."""
        gathered = lists.take(self.codes)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )

    def refine(self, parts: pa.ListArray) -> Pieces:
        """Replace each distinct piece with its list of ``parts``."""
        encoded = parts.values.dictionary_encode()
        codes = self.expand(pa.ListArray.from_arrays(parts.offsets, encoded.indices))
        return Pieces(encoded.dictionary, *flatten_lists(codes))


def split_into_pieces(texts: pa.Array) -> Pieces:
    """Split texts before a word's leading space, around line breaks, and before trailing punctuation.

    All bytes are preserved, and runs of letters or digits are never split.
    """
    data, offsets = flatten_strings(texts)
    classes = np.frombuffer(data.translate(_BYTE_CLASSES) + bytes([_UNKNOWN]), np.uint8)
    is_space = classes <= _BREAK
    starts_non_space = classes >= _ALPHANUMERIC
    starts_non_space[offsets] = False
    is_boundary = np.zeros(len(classes), bool)
    is_boundary[:-1] = is_space[:-1] & starts_non_space[1:]
    is_boundary[1:] |= (classes[:-1] == _BREAK) & starts_non_space[1:]
    ends_alnum = classes == _ALPHANUMERIC
    is_punct = classes == _PUNCTUATION
    is_trailing_punct = np.zeros(len(classes), bool)
    ends_alnum[1:] |= (classes[:-1] == _LATIN_LEAD) & (classes[1:] == _TRAIL)
    for _ in range(_MAX_TRAILING_PUNCTUATION):
        is_trailing_punct[:-1] = is_punct[:-1] & (is_space | is_trailing_punct)[1:]
    is_boundary[1:] |= ends_alnum[:-1] & is_trailing_punct[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    encoded = pieces.dictionary_encode()
    return Pieces(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


class ArrowLruCache:
    """Arrow-backed LRU cache for a function applied to batches of distinct strings."""

    _STRINGS_PER_CALL = 1024

    def __init__(
        self, function: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._keys = StringIndex(pa.array([], pa.string()))
        self._results = function([])
        self._idle_calls = np.zeros(0, np.int32)

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        positions = self._keys.find(distinct_keys)
        misses = distinct_keys.filter(positions < 0)
        positions[positions < 0] = len(self._results) + np.arange(len(misses))
        strings = misses.to_numpy(zero_copy_only=False).tolist()
        batch_size = self._STRINGS_PER_CALL
        computed = [
            self._function(strings[start : start + batch_size])
            for start in range(0, len(misses), batch_size)
        ]
        self._keys.extend(misses)
        self._results = pa.concat_arrays([self._results, *computed])
        self._idle_calls = np.pad(self._idle_calls + 1, (0, len(misses)))
        self._idle_calls[positions] = 0
        results = self._results.take(positions)
        self._forget_excess()
        return results

    def _forget_excess(self) -> None:
        size_bytes = self._keys.strings.nbytes + self._results.nbytes
        if size_bytes > self._max_bytes:
            num_to_keep = int(0.75 * len(self._results) * self._max_bytes / size_bytes)
            recent = np.sort(np.argsort(self._idle_calls, kind="stable")[:num_to_keep])
            self._keys, self._results = StringIndex(
                self._keys.strings.take(recent)
            ), self._results.take(recent)
            self._idle_calls = self._idle_calls[recent]
