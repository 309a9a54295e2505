"""A linear-chain conditional random field (CRF) for word-level language identification (Lafferty et al., 2001)."""

from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

from tillwise.llm.batches import lengths_to_offsets, concat_ranges
from tillwise.llm.words import HASH_BASE, WordBatch

AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (1, 2, 3)
# Affixes and n-grams are hashed into 2 ** HASH_BITS weight rows; each lexicon word has a dedicated row.
HASH_BITS = 17
LEXICON_MIN_COUNT = 3

# Transition potentials are clipped to at least e ** -30 times the maximum, preventing underflow between rescalings.
TRANSITION_RANGE = 30.0
RESCALE_INTERVAL = 8

CHAIN_WORDS = 32
BATCH_WORDS = 64 * CHAIN_WORDS
EPOCHS = 2
MIN_STEPS = 60
LEARNING_RATE = 0.05
TRANSITION_LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.05


class Features(NamedTuple):
    """Word-level and character-level feature indices into the weight matrix for a batch of words."""

    of_words: np.ndarray
    of_letters: np.ndarray
    lengths: np.ndarray

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Compute the emission potentials per word and language, scaled so that each word's maximum is 1."""
        char_scores = sum(weights.take(indices, axis=0) for indices in self.of_letters)
        scores = (
            np.add.reduceat(char_scores, lengths_to_offsets(self.lengths)[:-1])
            / np.sqrt(self.lengths)[:, None]
        )
        scores += sum(weights.take(indices, axis=0) for indices in self.of_words)
        return np.exp(scores - scores.max(axis=1, keepdims=True))

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and their gradients, accumulated from the per-word score `errors`."""
        char_errors = np.repeat(
            errors / np.sqrt(self.lengths)[:, None], self.lengths, axis=0
        )
        contributions = np.concatenate(
            [errors] * len(self.of_words) + [char_errors] * len(self.of_letters)
        )
        feature_indices, inverse = np.unique(
            np.concatenate([*self.of_words, *self.of_letters]), return_inverse=True
        )
        return feature_indices, np.stack(
            [np.bincount(inverse, column) for column in contributions.T], axis=1
        )


def extract_features(
    words: WordBatch, word_indices: np.ndarray, lexicon: np.ndarray
) -> Features:
    """Extract prefix, suffix, character n-gram and lexicon features for the words at `word_indices`."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    hashes = words.hashes[word_indices]
    char_positions = concat_ranges(starts, ends - starts)
    word_ends = np.repeat(ends, ends - starts)
    spans = [
        *((starts, np.minimum(starts + length, ends)) for length in AFFIX_LENGTHS),
        *((np.maximum(ends - length, starts), ends) for length in AFFIX_LENGTHS),
        *(
            (char_positions, np.minimum(char_positions + length, word_ends))
            for length in NGRAM_LENGTHS
        ),
    ]
    buckets = [
        (
            (words.letters.between(*span) + template) * np.uint64(HASH_BASE)
            >> (64 - HASH_BITS)
        ).view(np.int64)
        for template, span in enumerate(spans)
    ]
    lexicon_ids = np.searchsorted(lexicon, hashes)
    lexicon_ids[np.append(lexicon, np.uint64(0))[lexicon_ids] != hashes] = len(lexicon)
    num_affixes = 2 * len(AFFIX_LENGTHS)
    return Features(
        np.stack([*buckets[:num_affixes], lexicon_ids + 2**HASH_BITS]),
        np.stack(buckets[num_affixes:]),
        ends - starts,
    )


class ChainBatch:
    """Batched forward-backward inference over chains of words, exact for any chain length.

    Words are packed in time-major order, longest chain first, so each time step is one matrix multiplication.
    """

    def __init__(
        self, potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ):
        self._moves = np.exp(
            np.maximum(transitions - transitions.max(), -TRANSITION_RANGE)
        )
        self._steps = concat_ranges(0, lengths)
        step_offsets = lengths_to_offsets(np.bincount(self._steps))
        self._places = step_offsets[self._steps] + np.repeat(
            np.argsort(-lengths).argsort(), lengths
        )
        word_indices = np.empty_like(self._places)
        word_indices[self._places] = np.arange(len(word_indices))
        self._own = emissions = potentials.take(word_indices, axis=0)
        self._forward, self._backward = forward, backward = (
            emissions.copy(),
            np.ones_like(emissions),
        )

        step_offsets = step_offsets.tolist()
        reverse_transitions = self._moves.T.copy()
        for step in range(1, len(step_offsets) - 1):
            prev_start, start, end = step_offsets[step - 1 : step + 2]
            messages = forward[start:end]
            messages *= forward[prev_start : prev_start + end - start].dot(self._moves)
            if step % RESCALE_INTERVAL == 0:
                messages /= messages.sum(axis=1, keepdims=True)
        for step in range(len(step_offsets) - 2, 0, -1):
            prev_start, start, end = step_offsets[step - 1 : step + 2]
            messages = (backward[start:end] * emissions[start:end]).dot(
                reverse_transitions, backward[prev_start : prev_start + end - start]
            )
            if step % RESCALE_INTERVAL == 0:
                messages /= messages.sum(axis=1, keepdims=True)

    def marginals(self) -> np.ndarray:
        """Return each word's marginal language probabilities, conditioned on its entire chain."""
        joint = (self._forward * self._backward).take(self._places, axis=0)
        joint /= joint.dot(np.ones(joint.shape[1]))[:, None]
        return joint

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of languages, summed over all chains."""
        non_initial = np.flatnonzero(self._steps)
        alpha = self._forward[self._places[non_initial - 1]]
        weighted_beta = (self._own * self._backward)[self._places[non_initial]]
        return self._moves * (
            alpha.T
            @ (
                weighted_beta
                / (alpha @ self._moves * weighted_beta).sum(axis=1, keepdims=True)
            )
        )


class CRFModel(NamedTuple):
    """Trained CRF parameters: sorted lexicon hashes, one weight row per feature, and the transition matrix."""

    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def train_crf(
    words: WordBatch, order: np.ndarray, labels: np.ndarray, num_languages: int
) -> CRFModel:
    """Maximize the likelihood of `labels` with AdaGrad, splitting the words in the given `order` into short chains."""
    unique_hashes, counts = np.unique(words.hashes, return_counts=True)
    lexicon = unique_hashes[counts >= LEXICON_MIN_COUNT]
    weights = np.zeros((2**HASH_BITS + len(lexicon) + 1, num_languages), np.float32)
    transitions = np.zeros((num_languages, num_languages))
    weight_accumulator = np.full_like(weights, 0.1)
    transition_accumulator = np.full_like(transitions, 0.1)
    batches = [
        order[start : start + BATCH_WORDS]
        for start in range(0, len(order), BATCH_WORDS)
    ]
    for batch in islice(cycle(batches), max(MIN_STEPS, EPOCHS * len(batches))):
        features = extract_features(words, batch, lexicon)
        targets = labels[batch]
        positions = np.arange(len(batch))
        chains = ChainBatch(
            features.potentials(weights),
            transitions,
            np.bincount(positions // CHAIN_WORDS),
        )

        errors = chains.marginals()
        errors[positions, targets] -= 1
        feature_indices, gradient = features.gradient(errors)
        gradient += WEIGHT_DECAY * weights[feature_indices]
        weight_accumulator[feature_indices] += gradient**2
        weights[feature_indices] -= (
            LEARNING_RATE * gradient / np.sqrt(weight_accumulator[feature_indices])
        )

        gradient = chains.expected_transitions()
        non_initial = np.flatnonzero(positions % CHAIN_WORDS)
        np.subtract.at(gradient, (targets[non_initial - 1], targets[non_initial]), 1)
        transition_accumulator += gradient**2
        transitions -= (
            TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
        )
    return CRFModel(lexicon, weights, transitions)
