"""Batched SentencePiece segmentation using a vectorized Viterbi search in NumPy.

For a unigram model, the best path maximizes the sum of piece scores. A BPE model is defined by its merge
order instead, but its output is the only path on which no two adjacent pieces would merge across their
boundary. With all other transitions masked out, the same search finds exactly that path.
"""

from collections.abc import Iterator, Mapping

import numpy as np

from tillwise.llm.batches import lengths_to_offsets, concat_ranges
from tillwise.llm.words import RollingHash, code_points, splitmix64

NO_PIECE = -1
# Unknown characters get the minimum piece score minus this penalty, matching SentencePiece.
UNKNOWN_PENALTY = 10.0
DIRECTORY_BITS = 18
PAIR_BITS = 20
# Number of characters per lattice block.
BLOCK_CHARACTERS = 1 << 16


class Segmenter:
    """Viterbi segmenter for a vocabulary that maps piece text to piece ID."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        is_bpe: bool,
    ):
        self.unknown = unknown_id
        lengths = np.array([len(piece) for piece in vocab])
        self.longest = int(lengths.max())
        # Append a sentinel so that indexing with NO_PIECE gives -inf.
        self.scores = np.append(scores, -np.inf).astype(np.float32)
        self.scores[unknown_id] = scores.min() - UNKNOWN_PENALTY

        codes = code_points("".join(vocab))
        offsets = lengths_to_offsets(lengths)
        keys = splitmix64(RollingHash(codes).between(offsets[:-1], offsets[1:]))
        order = keys.argsort()
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._ids = np.append(np.array(list(vocab.values()))[order], NO_PIECE).astype(
            np.int32
        )
        leading_bits = np.arange(1 << DIRECTORY_BITS, dtype=np.uint64) << (
            64 - DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, leading_bits).astype(np.int32)

        self._inner_pairs = np.zeros(1 << PAIR_BITS, bool)
        self._inner_pairs[np.delete(_hash_char_pairs(codes), offsets[1:-1] - 1)] = True
        self._merges = _MergeOrder(vocab, self.scores, self.longest) if is_bpe else None
        if self._merges:
            self.scores = np.where(self._merges.can_build, 0, -np.inf)

    def word_starts(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of characters that follow a boundary no piece spans, such as a space after a letter.

        Every path splits at these boundaries, so the words between them can be segmented independently.
        """
        is_start = np.ones(len(codes), bool)
        is_start[1:] = ~self._inner_pairs[_hash_char_pairs(codes)]
        return is_start

    def segment(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the ID of the piece ending at each character on the best path, or NO_PIECE.

        Words must be concatenated longest first. They advance in lockstep, one character per step, and drop
        out of the batch when finished. Each word has a start node and one node after each character.
        """
        start_nodes = lengths_to_offsets(lengths + 1)[:-1]
        lattice = self._lattice(
            np.insert(codes, lengths_to_offsets(lengths)[:-1], 0),
            concat_ranges(0, lengths + 1),
        )
        best = np.zeros(len(lattice))
        last_piece = np.full(len(lattice), NO_PIECE, np.int32)
        backpointers = np.zeros(len(lattice), np.intp)
        for step in range(1, lengths[0] + 1):
            nodes = start_nodes[: np.searchsorted(-lengths, -step, "right")] + step
            sizes = np.arange(min(step, self.longest), 0, -1)
            pieces = lattice[nodes, sizes[0] : 0 : -1]
            sources = nodes[:, None] - sizes
            totals = best[sources] + self.scores[pieces]
            if self._merges:
                # Exactly one transition is valid. The single-character piece loses every tie, so it needs no check.
                candidates = np.flatnonzero(
                    (pieces != NO_PIECE) & (sizes < step) & (sizes > 1)
                )
                boundaries = sources.ravel()[candidates]
                invalid = self._merges.would_fuse(
                    last_piece[boundaries],
                    pieces.ravel()[candidates],
                    boundaries,
                    lattice,
                )
                totals.put(candidates[invalid], -np.inf)
            best_idx = np.arange(len(nodes)), totals.argmax(axis=1)
            best[nodes], last_piece[nodes], backpointers[nodes] = (
                totals[best_idx],
                pieces[best_idx],
                sources[best_idx],
            )

        path = np.full(len(lattice), NO_PIECE, np.int32)
        nodes = start_nodes + lengths
        while len(nodes := nodes[last_piece[nodes] != NO_PIECE]):
            path[nodes] = last_piece[nodes]
            nodes = backpointers[nodes]
        return np.delete(path, start_nodes)

    def segment_alone(self, codes: np.ndarray) -> np.ndarray:
        """Segment a single word of any length, where there is no batch to amortize the per-step overhead.

        Uses the same lattice as `segment`, but builds it in blocks and processes its edges one at a time.
        """
        best = memoryview(np.append(0, np.full(len(codes), -np.inf)))
        last_piece, backpointers, path = map(
            memoryview, np.full((3, len(best)), NO_PIECE, np.int32)
        )
        for start in range(0, len(codes), BLOCK_CHARACTERS):
            # Overlap the previous block enough to cover this block's first pieces and their predecessors.
            offset = max(0, start - 2 * self.longest)
            block = np.insert(codes[offset : start + BLOCK_CHARACTERS], 0, 0)
            lattice = self._lattice(block, np.arange(len(block)))
            merge_cache = {}
            for source, node, piece, score in self._edges(
                lattice[start - offset + 1 :], start + 1
            ):
                if best[source] + score <= best[node]:
                    continue
                if self._merges and 0 < source < node - 1:
                    if (pair := (last_piece[source], piece)) not in merge_cache:
                        [merge_cache[pair]] = self._merges.would_fuse(
                            *np.array([*pair, source - offset])[:, None], lattice
                        )
                    if merge_cache[pair]:
                        continue
                best[node], last_piece[node], backpointers[node] = (
                    best[source] + score,
                    piece,
                    source,
                )

        node = len(codes)
        while node:
            path[node] = last_piece[node]
            node = backpointers[node]
        return np.asarray(path[1:])

    def _edges(
        self, lattice: np.ndarray, first_node: int
    ) -> Iterator[tuple[int, int, int, float]]:
        """Return (source, node, piece ID, score) edges of a lattice slice, ordered by node, then longest first."""
        rows, columns = np.nonzero(lattice[:, self.longest : 0 : -1] != NO_PIECE)
        nodes = first_node + rows
        sizes = self.longest - columns
        pieces = lattice[rows, sizes]
        return zip(
            *(
                values.tolist()
                for values in (nodes - sizes, nodes, pieces, self.scores[pieces])
            )
        )

    def _lattice(self, codes: np.ndarray, word_positions: np.ndarray) -> np.ndarray:
        """Build a table of piece IDs by end node and length. The last column is a sentinel for longer spans."""
        lattice = np.full((len(codes), self.longest + 2), NO_PIECE, np.int32)
        hashes = RollingHash(codes)
        nodes = np.arange(len(codes))
        for size in range(1, self.longest + 1):
            nodes = nodes[word_positions[nodes] >= size]
            lattice[nodes, size] = self._probe(
                splitmix64(hashes.between(nodes + 1 - size, nodes + 1))
            )
        lattice[lattice[:, 1] == NO_PIECE, 1] = self.unknown
        return lattice

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Look up piece IDs by hash, using the leading bits to start a short linear probe of the sorted keys."""
        indices = self._directory[
            (keys >> (64 - DIRECTORY_BITS)).view(np.int64)
        ].astype(np.intp)
        pending = np.flatnonzero(self._keys[indices] < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._keys[indices[pending]] < keys[pending]]
        return np.where(self._keys[indices] == keys, self._ids[indices], NO_PIECE)


class _MergeOrder:
    """BPE merge states for each piece: the next merge's score and the lengths of the first and last symbols."""

    def __init__(self, vocab: Mapping[str, int], scores: np.ndarray, max_length: int):
        self._scores, self._stride = scores, max_length
        self.can_build = np.isfinite(scores)
        self._next = np.full(len(scores) * max_length, -np.inf, np.float32)
        self._head, self._tail = np.ones((2, len(scores) * max_length), np.int16)
        piece_scores = dict(zip(vocab, scores[list(vocab.values())].tolist()))
        for piece, piece_id in vocab.items():
            symbols, state = list(piece), piece_id * max_length
            while len(symbols) > 1:
                merge_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                if (best_score := max(merge_scores)) == -np.inf:
                    self.can_build[piece_id] = False
                    break
                idx = merge_scores.index(best_score)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
                self._next[state] = best_score
                state += 1
                self._head[state], self._tail[state] = len(symbols[0]), len(symbols[-1])

    def would_fuse(
        self,
        left: np.ndarray,
        right: np.ndarray,
        boundaries: np.ndarray,
        lattice: np.ndarray,
    ) -> np.ndarray:
        """Return whether BPE would merge across the boundary at any step of building each pair of adjacent pieces."""
        merged, pairs = np.zeros(len(boundaries), bool), np.arange(len(boundaries))
        left, right = (
            left.astype(np.intp) * self._stride,
            right.astype(np.intp) * self._stride,
        )
        width = lattice.shape[1]
        while len(pairs):
            head = self._head[right]
            left_score = self._next[left]
            right_score = self._next[right]
            spanning = lattice.take(
                (boundaries + head) * width
                + np.minimum(self._tail[left] + head, width - 1)
            )
            cross_score = self._scores.take(spanning)
            # Break ties in favour of the leftmost merge.
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            merged[pairs[merges_across]] = True
            step_left = left_score >= right_score
            active = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            )
            pairs, boundaries, left, right = (
                x[active]
                for x in (pairs, boundaries, left + step_left, right + ~step_left)
            )
        return merged


def _hash_char_pairs(codes: np.ndarray) -> np.ndarray:
    """Hash each character bigram to PAIR_BITS bits. A collision only causes a missed split point."""
    return (codes[:-1] * np.uint32(0x01000193) + codes[1:]) * np.uint32(0x9E3779B1) >> (
        32 - PAIR_BITS
    )
