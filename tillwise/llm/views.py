"""Two disjoint feature views of a document, and a logistic regression classifier that works on either.

A view is a struct of `figures`, a fixed-length dense feature vector, and `tags`, a set of hashed sparse features.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import named, numeric_columns, present
from tillwise.llm.batches import (
    list_array,
    map_text_batches,
    lengths_to_offsets,
    struct_array,
)
from tillwise.llm.words import build_alphabet, code_points, split_words

TAG_BITS = 14
VIEW_SCHEMA = "figures array<float>, tags array<smallint>"
PUNCTUATION = list(".,;:?'\"()-")

# Clip standardized features at this z-score so a single outlier cannot dominate a score.
MAX_Z_SCORE = 5.0
TRAINING_STEPS = 80
LEARNING_RATE = 0.5
MOMENTUM = 0.9
L2_PENALTY = 1.0


def content_view(text: Column) -> Column:
    """Build content features: hashed words, repetition statistics and character class ratios."""
    return map_text_batches(text, _extract_content_features, VIEW_SCHEMA)


def metadata_view(docs: DataFrame, text: Column, columns: Sequence[str]) -> Column:
    """Build metadata features from the text layout and from `columns` such as source or size."""
    numeric_cols = [name for name in columns if name in numeric_columns(docs)]
    line_sizes = F.transform(F.split(text, "\n"), lambda line: F.octet_length(line))
    n_bytes = F.octet_length(text)
    n_lines, n_words = (
        n_bytes - F.octet_length(F.replace(text, F.lit(separator))) + 1
        for separator in "\n "
    )
    features = [
        n_lines,
        n_bytes / n_lines,
        F.array_max(line_sizes),
        n_bytes / n_words,
        n_words / n_lines,
    ]
    features += [
        F.coalesce(present(docs, name).cast("double"), F.lit(0.0))
        for name in numeric_cols
    ]
    categoricals = {
        name: present(docs, name).isNull() if name in numeric_cols else named(name)
        for name in columns
    }
    tags = [
        F.pmod(F.xxhash64(F.lit(name), value), 2**TAG_BITS)
        for name, value in categoricals.items()
    ]
    return F.struct(F.array(*map(F.asinh, features)), F.array(*tags)).cast(
        f"struct<{VIEW_SCHEMA}>"
    )


def _extract_content_features(texts: pa.StringArray) -> pa.StructArray:
    n_docs = len(texts)
    lengths = pc.utf8_length(texts).to_numpy()
    codes = code_points("".join(texts.to_pylist()))
    alphabet = build_alphabet(codes)
    predicates = [
        np.strings.isspace,
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
    ]
    classes = np.select(
        [
            *(predicate(alphabet) for predicate in predicates),
            np.isin(alphabet, PUNCTUATION),
        ],
        range(5),
        5,
    )
    class_counts = np.bincount(
        np.repeat(6 * np.arange(n_docs), lengths) + classes[codes], minlength=6 * n_docs
    ).reshape(n_docs, 6)
    class_ratios = (
        class_counts[:, 1:] / np.maximum(lengths - class_counts[:, 0], 1)[:, None]
    )

    words = split_words(texts)
    doc_indices = words.owners()
    n_words = np.maximum(np.diff(words.offsets), 1)
    keys, frequencies = np.unique(
        doc_indices << 32 | (words.hashes >> 32).view(np.int64), return_counts=True
    )
    max_frequency = np.zeros(n_docs, np.int64)
    np.maximum.at(max_frequency, keys >> 32, frequencies)
    diversity = np.log1p(np.bincount(keys >> 32, minlength=n_docs)) / np.log1p(n_words)
    short_word_ratio = (
        np.bincount(doc_indices, words.ends - words.starts <= 3, n_docs) / n_words
    )
    features = np.column_stack(
        [class_ratios, diversity, max_frequency / n_words, short_word_ratio]
    ).astype(np.float32)

    tags = keys >> (32 - TAG_BITS)
    tags = tags[np.diff(tags, prepend=-1) > 0]
    return struct_array(
        figures=list_array(np.arange(n_docs + 1) * features.shape[1], features.ravel()),
        tags=list_array(
            np.searchsorted(tags >> TAG_BITS, np.arange(n_docs + 1)),
            (tags % 2**TAG_BITS).astype(np.int16),
        ),
    )


class FeatureBatch(NamedTuple):
    """One view's features for a batch of documents, as NumPy arrays."""

    figures: np.ndarray
    tags: np.ndarray
    tag_counts: np.ndarray

    def tag_sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum each document's tag weights, normalizing for length by the square root of its tag count."""
        sums = np.add.reduceat(
            np.append(weights[self.tags], 0), lengths_to_offsets(self.tag_counts)[:-1]
        )
        return np.where(self.tag_counts > 0, sums, 0) / np.sqrt(
            np.maximum(self.tag_counts, 1)
        )

    def tag_gradient(self, errors: np.ndarray) -> np.ndarray:
        """Compute the gradient for each tag weight from the per-document `errors`."""
        scaled_errors = errors / np.sqrt(np.maximum(self.tag_counts, 1))
        return np.bincount(
            self.tags, np.repeat(scaled_errors, self.tag_counts), 2**TAG_BITS
        )


def to_feature_batch(view: pa.StructArray) -> FeatureBatch:
    """Convert an Arrow array of view structs to a `FeatureBatch`."""
    features, tags = view.flatten()
    matrix = features.flatten().to_numpy().reshape(len(view), -1).astype(np.float64)
    return FeatureBatch(
        matrix,
        tags.flatten().to_numpy().astype(np.intp),
        tags.value_lengths().to_numpy(),
    )


class Classifier(NamedTuple):
    """Logistic regression on tags and standardized dense features, with separate weights above and below the mean."""

    centre: np.ndarray
    spread: np.ndarray
    figure_weights: np.ndarray
    tag_weights: np.ndarray

    def margins(self, examples: FeatureBatch) -> np.ndarray:
        """Return each document's uncalibrated log odds for the positive class."""
        inputs = _build_design_matrix(examples.figures, self.centre, self.spread)
        return (inputs * self.figure_weights).sum(axis=1) + examples.tag_sums(
            self.tag_weights
        )


def fit_classifier(examples: FeatureBatch, labels: np.ndarray) -> Classifier:
    """Minimize the L2-regularized log loss by gradient descent with momentum."""
    mean = examples.figures.mean(axis=0)
    std = np.maximum(examples.figures.std(axis=0), 1e-3)
    inputs = _build_design_matrix(examples.figures, mean, std)
    weights, velocity = np.zeros((2, inputs.shape[1] + 2**TAG_BITS))
    dense_weights, tag_weights = np.split(weights, [inputs.shape[1]])
    for _ in range(TRAINING_STEPS):
        errors = (
            sigmoid(inputs @ dense_weights + examples.tag_sums(tag_weights)) - labels
        )
        gradient = (
            np.concatenate([errors @ inputs, examples.tag_gradient(errors)])
            + L2_PENALTY * weights
        )
        velocity = MOMENTUM * velocity - LEARNING_RATE * gradient / len(labels)
        weights += velocity
    return Classifier(mean, std, dense_weights, tag_weights)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: one weight per column of `margins`, plus an intercept, that give calibrated log odds.

    With few labels, regularization keeps the result close to the unweighted mean of the columns.
    """
    inputs = np.column_stack([margins, np.ones(len(labels))])
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    prior = np.append(np.full(margins.shape[1], 1 / margins.shape[1]), 0)
    # A fixed upper bound on the Hessian ensures every step reduces the loss, even if the classes are separable.
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + L2_PENALTY * np.eye(len(prior)))
    weights = prior
    for _ in range(10 * TRAINING_STEPS):
        weights = weights - inv_hessian @ (
            (sigmoid(inputs @ weights) - targets) @ inputs
            + L2_PENALTY * (weights - prior)
        )
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    z_scores = (features - mean) / std
    return np.column_stack(
        [
            z_scores.clip(0, MAX_Z_SCORE),
            z_scores.clip(-MAX_Z_SCORE, 0),
            np.ones(len(features)),
        ]
    )
