"""Centroid initialization with k-means|| (Bahmani et al. 2012), sharing the sampling rounds across all starts.

Each round scans all points and samples some by their weighted squared distance to the current candidates.
A final pass weights each candidate by the number of rows nearest to it. Each start then selects its
centroids from the candidates.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillwise.operators.blocks import sum_batches, to_matrix
from tillwise.operators.clustering.points import (
    TIE_TOLERANCE,
    Points,
    squared_distances,
    unpack_points,
)

SAMPLING_ROUNDS = 5
# Each round samples this many points per centroid of the largest k, plus one per start.
OVERSAMPLING_FACTOR = 4


@dataclass(frozen=True)
class CentroidCandidates:
    """Distinct candidate centroids (`points`) and the number of rows each represents (`weights`)."""

    points: np.ndarray
    weights: np.ndarray

    def pick(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Select up to k centroids with greedy k-means++.

        Each is the best of a few candidates sampled by weighted squared distance.
        """
        selected = [rng.choice(len(self.points), p=self.weights / self.weights.sum())]
        min_dists = self._distances[selected[0]]
        while (
            len(selected) < k
            and (
                costs := np.where(
                    min_dists > TIE_TOLERANCE, min_dists * self.weights, 0
                )
            ).any()
        ):
            trials = rng.choice(
                len(self.points), 2 + int(math.log(k)), p=costs / costs.sum()
            )
            trial_min_dists = np.minimum(min_dists, self._distances[trials])
            best_trial = np.argmin(trial_min_dists @ self.weights)
            selected.append(trials[best_trial])
            min_dists = trial_min_dists[best_trial]
        return self.points[selected]

    def refill(self, centroids: np.ndarray, k: int) -> np.ndarray:
        """Replace empty clusters by appending the candidates farthest from `centroids`, up to k in total."""
        while (
            len(centroids) < k
            and (dists := _min_squared_distances(self.points, centroids)).max()
            > TIE_TOLERANCE
        ):
            centroids = np.vstack([centroids, self.points[dists.argmax()]])
        return centroids

    @cached_property
    def _distances(self) -> np.ndarray:
        return np.array(
            [np.square(self.points - point).sum(axis=1) for point in self.points]
        )


def sample_candidates(
    points: Points, max_k: int, num_starts: int, seed: int
) -> CentroidCandidates:
    """Sample at least `max_k` candidates, provided there are that many points. `points` must not be empty."""
    width = points.width
    candidates = np.zeros((0, width))
    for i in count():
        sampled = _sample_new_points(
            points,
            candidates,
            OVERSAMPLING_FACTOR * max_k + num_starts if i else 1,
            [seed, i],
        )
        candidates = np.vstack([candidates, sampled])
        if (
            not len(sampled)
            or len(candidates) == points.count
            or (i >= SAMPLING_ROUNDS and len(candidates) >= max_k)
        ):
            break

    def compute_candidate_weights(batch: pa.RecordBatch) -> np.ndarray:
        block, weights = unpack_points(batch, width)
        return np.bincount(
            squared_distances(block, candidates).argmin(axis=1),
            weights,
            len(candidates),
        )

    return CentroidCandidates(
        candidates, sum_batches(points.rows, compute_candidate_weights)
    )


def _sample_new_points(
    points: Points, candidates: np.ndarray, size: int, seed: list[int]
) -> np.ndarray:
    """Draw a weighted sample of up to `size` new points without replacement, using hash-based exponential keys."""
    width = points.width

    @F.arrow_udf("double")
    def min_distance_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(_min_squared_distances(to_matrix(vectors, width), candidates))

    exponential_key = -F.log(
        (F.pmod(F.xxhash64(F.lit(seed), "point"), F.lit(2**52)) + 0.5) / 2**52
    )
    distances_df = points.rows.withColumn(
        "gap", min_distance_udf("point") if len(candidates) else F.lit(1.0)
    )
    sampled = (
        distances_df.orderBy((F.col("weight") * F.col("gap") / exponential_key).desc())
        .limit(size)
        .toArrow()
    )
    return to_matrix(sampled["point"], width)[
        np.asarray(sampled["gap"]) > TIE_TOLERANCE
    ]


def _min_squared_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest centroid, which is exactly 0 for a centroid itself."""
    return np.square(
        block - centroids[squared_distances(block, centroids).argmin(axis=1)]
    ).sum(axis=1)
