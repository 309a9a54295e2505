"""Greedy string tiling between a benchmark item and a document (Wise, 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from tillwise.llm.batches import lengths_to_offsets
from tillwise.llm.words import RollingHash


class Tile(NamedTuple):
    """A matching run of tokens, with its start offsets in the item and the document."""

    in_item: int
    in_document: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are marked as covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.hashes = RollingHash(tokens)
        self.marked = np.zeros(len(tokens), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of all fully unmarked windows of `length` tokens."""
        prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
        return starts, self.hashes.between(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked. Earlier tiles are at least as long, so checking both ends is enough."""
        return not (self.marked[start] or self.marked[start + length - 1])

    def first_match(self, starts: deque[int], run: np.ndarray) -> int | None:
        """Return the first offset in `starts` with an unmarked match for `run`, popping leading marked windows."""
        while starts and not self.is_free(starts[0], len(run)):
            starts.popleft()
        unmarked = (start for start in starts if self.is_free(start, len(run)))
        return next(
            (
                start
                for start in unmarked
                if np.array_equal(self.tokens[start : start + len(run)], run)
            ),
            None,
        )


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_length: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked tokens, down to `min_length`.

    Tiles never overlap and can appear in any order, so reordered passages still match. Ties are broken by the
    earliest position in the item, then in the document. Hash matches are verified token by token before marking
    to rule out collisions.
    """
    sequences = (_TokenSequence(item), _TokenSequence(document))
    tiles = []
    max_length = min(len(item), len(document))
    while (
        length := _longest_match_length(*sequences, min_length, max_length)
    ) >= min_length:
        tiles += _mark_matches(*sequences, length)
        max_length = length - 1
    return tiles


def _longest_match_length(
    item: _TokenSequence, document: _TokenSequence, low: int, high: int
) -> int:
    """Binary search the range for the longest unmarked match length. Return a value below `low` if there is none."""
    high = min(high, int((~item.marked).sum()))
    while low <= high:
        length = (low + high) // 2
        if set(item.free_windows(length)[1].tolist()).isdisjoint(
            document.free_windows(length)[1].tolist()
        ):
            high = length - 1
        else:
            low = length + 1
    return high


def _mark_matches(
    item: _TokenSequence, document: _TokenSequence, length: int
) -> list[Tile]:
    starts_by_hash, tiles = defaultdict(deque), []
    for doc_start, window_hash in zip(
        *(values.tolist() for values in document.free_windows(length))
    ):
        starts_by_hash[window_hash].append(doc_start)
    for item_start, window_hash in zip(
        *(values.tolist() for values in item.free_windows(length))
    ):
        if window_hash in starts_by_hash and item.is_free(item_start, length):
            doc_start = document.first_match(
                starts_by_hash[window_hash],
                item.tokens[item_start : item_start + length],
            )
            if doc_start is not None:
                item.marked[item_start : item_start + length] = document.marked[
                    doc_start : doc_start + length
                ] = True
                tiles.append(Tile(item_start, doc_start, length))
    return tiles
