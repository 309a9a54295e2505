"""Vectorized text utilities: code point conversion, rolling hashes and word tokenization."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import lengths_to_offsets

HASH_BASE = 0x9E3779B97F4A7C15

# Inclusive code point ranges for kana and CJK ideographs. These use no spaces, so each character counts as a word.
UNSPACED_SCRIPTS = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values so that any subset of bits is usable as a hash."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin rolling hash that hashes any slice of an unsigned integer sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.full(len(values) + 1, HASH_BASE, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values + 1, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unit = np.uint64(pow(HASH_BASE, -len(values), 2**64))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the position-independent hash of each `values[start:end]`."""
        return (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unit
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of each sliding window of `length` values, in order."""
        return self.between(
            slice(0, max(0, len(self._sums) - length)), slice(length, None)
        )


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def build_alphabet(codes: np.ndarray) -> np.ndarray:
    """Return all characters up to the maximum of `codes`, for building a lookup table indexed by code point."""
    return np.arange(codes.max(initial=0) + 1, dtype=np.uint32).view("U1")


class WordBatch(NamedTuple):
    """Flattened words for a batch of texts. The words of text `i` are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray
    letters: RollingHash

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.StringArray, digits: bool = True) -> WordBatch:
    """Tokenize texts into lowercase alphanumeric words, or alphabetic words if `digits` is false."""
    codes = code_points("\n".join([*pc.utf8_lower(texts).to_pylist(), ""]))
    alphabet = build_alphabet(codes)
    class_lookup = (np.strings.isalnum if digits else np.strings.isalpha)(
        alphabet
    ).astype(np.uint8)
    for first, last in UNSPACED_SCRIPTS:
        class_lookup[first : last + 1] *= 2
    char_classes = class_lookup[codes]
    is_word_char = char_classes > 0
    is_joinable = char_classes == 1
    is_continuation = is_joinable & np.roll(is_joinable, 1)
    starts = np.flatnonzero(is_word_char & ~is_continuation)
    ends = np.flatnonzero(is_word_char & ~np.roll(is_continuation, -1)) + 1
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    rolling_hash = RollingHash(codes)
    hashes = splitmix64(rolling_hash.between(starts, ends))
    return WordBatch(
        hashes,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
        text_starts,
        rolling_hash,
    )
