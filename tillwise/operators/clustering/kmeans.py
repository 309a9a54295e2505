"""k-means that shares each pass over the data across multiple initializations and values of k.

An elbow curve needs 700 fits. Run sequentially, as in MLlib, each fit would scan the data dozens of
times. Here Lloyd's iterations run over all points, and one pass updates every run that has not converged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.blocks import sum_batches, to_matrix
from tillwise.operators.clustering.points import (
    TIE_TOLERANCE,
    Points,
    sum_by_cluster,
    unpack_points,
    build_weighted_points,
)
from tillwise.operators.clustering.seeding import sample_candidates


@dataclass(frozen=True)
class Clustering:
    """A k-means result. `anchors` are the centroids used to assign points, and `centres` are the updated means.

    The two are equal at convergence. `wss` is the within-cluster sum of squares: the total squared
    distance from each point to its cluster mean.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    wss: float

    def label(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Add each training row's 1-based `cluster` and its `squared_distance` to the cluster mean."""
        return _assign_clusters(df, vector_col, self.anchors, self.centres)


def assign_nearest(df: DataFrame, vector_col: str, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's 1-based index as `cluster` (lowest on ties) and the `squared_distance` to it."""
    return _assign_clusters(df, vector_col, centres, centres)


def fit_kmeans(
    points: Points,
    k_values: Sequence[int],
    starts: int = 50,
    max_iterations: int = 100,
    seed: int = 0,
) -> dict[int, Clustering]:
    """Return the best clustering of `starts` initializations for each k, with the largest cluster first.

    Each run stops at convergence or after `max_iterations`. Empty clusters are reseeded, so a result
    has fewer than k clusters only if there are fewer than k points.
    """
    if min(*k_values, starts, max_iterations) < 1:
        raise ValueError("cluster counts, starts and iterations must be at least 1")
    if not points.count:
        empty = np.zeros((0, points.width))
        return dict.fromkeys(k_values, Clustering(empty, empty, np.zeros(0, int), 0.0))

    candidates = sample_candidates(points, max(k_values), starts, seed)
    runs = [(k, start) for k in k_values for start in range(starts if k > 1 else 1)]
    active_runs = {
        (k, start): candidates.pick(k, np.random.default_rng([seed, k, start]))
        for k, start in runs
    }
    results = {}
    for _ in range(max_iterations):
        latest = dict(
            zip(active_runs, _run_lloyd_iteration(points, list(active_runs.values())))
        )
        active_runs = {}
        for (k, start), current in latest.items():
            anchors = candidates.refill(
                current.centres[np.argsort(-current.sizes, kind="stable")], k
            )
            previous = results.get((k, start))
            if not np.array_equal(anchors, current.anchors) and (
                previous is None or current.wss < previous.wss
            ):
                active_runs[k, start] = anchors
        results.update(latest)
        if not active_runs:
            break
    return {
        k: min(
            (results[run] for run in runs if run[0] == k),
            key=lambda r: (-len(r.sizes), r.wss),
        )
        for k in k_values
    }


def _run_lloyd_iteration(
    points: Points, anchor_sets: list[np.ndarray]
) -> list[Clustering]:
    """Run one Lloyd iteration for every set of anchors in a single scan."""
    width = points.width
    stacked = [np.stack(list(sets)) for _, sets in groupby(anchor_sets, len)]
    broadcast_anchors = points.rows.sparkSession.sparkContext.broadcast(stacked)

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        matrix, weights = unpack_points(batch, width)
        weighted = build_weighted_points(matrix, weights)
        cluster_sums = [
            sum_by_cluster(matrix, weighted, sets) for sets in broadcast_anchors.value
        ]
        sum_squares = np.full((1, width + 1), np.vdot(weighted[:, 1:], matrix))
        return np.concatenate([*cluster_sums, sum_squares])

    length = (sum(map(len, anchor_sets)) + 1) * (width + 1)
    total = sum_batches(points.rows, compute_batch_sums, length=length).reshape(
        -1, width + 1
    )
    broadcast_anchors.destroy()
    *run_sums, sum_squares = np.split(
        total, np.cumsum([len(anchors) for anchors in anchor_sets])
    )
    return [
        _build_clustering(anchors, sums, sum_squares[0, 0])
        for anchors, sums in zip(anchor_sets, run_sums)
    ]


def _build_clustering(
    anchors: np.ndarray, cluster_sums: np.ndarray, sum_squares: float
) -> Clustering:
    """Build a `Clustering` from one row of `cluster_sums` per anchor and the sum of all squared coordinates."""
    non_empty = cluster_sums[:, 0] > 0
    sizes = cluster_sums[non_empty, 0]
    totals = cluster_sums[non_empty, 1:]
    centres = totals / sizes[:, None]
    wss = max(float(sum_squares - np.vdot(totals, centres)), 0.0)
    return Clustering(anchors[non_empty], centres, sizes.astype(int), wss)


def _assign_clusters(
    df: DataFrame, vector_col: str, anchors: np.ndarray, centres: np.ndarray
) -> DataFrame:
    """Assign clusters using row-wise sums, not a matrix product, so equal vectors get bitwise-identical distances."""

    @F.arrow_udf("cluster int, squared_distance double")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, anchors.shape[1])
        distances = np.array(
            [np.square(matrix - anchor).sum(axis=1) for anchor in anchors]
        )
        cluster = np.argmax(
            distances <= distances.min(axis=0) + TIE_TOLERANCE, axis=0
        ).astype(np.int32)
        columns = [cluster + 1, np.square(matrix - centres[cluster]).sum(axis=1)]
        return pa.StructArray.from_arrays(columns, ["cluster", "squared_distance"])

    return (
        df.withColumn("_nearest", find_nearest(vector_col))
        .select("*", "_nearest.*")
        .drop("_nearest")
    )
