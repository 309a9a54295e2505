"""Weighted points: the shared input for clustering, mapping and distance counting."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.blocks import to_matrix
from tillwise.runtime import checkpoint, get_task_slots

# Squared distances within this tolerance are tied. Ties go to the lowest cluster index.
TIE_TOLERANCE = 1e-9

# Number of points compared with all centroid sets at once, sized so the distances fit in the CPU cache.
POINTS_PER_BLOCK = 256


@dataclass(frozen=True)
class Points:
    """`count` distinct vectors of length `width`, stored as `point` with their row counts as `weight`.

    Vectors are deduplicated, so each is processed once no matter how many rows share it.
    """

    rows: DataFrame
    width: int
    count: int

    @classmethod
    def of(cls, df: DataFrame, vector_col: str, width: int) -> "Points":
        """Deduplicate an array column and checkpoint the points in balanced partitions for later passes."""
        points_df = checkpoint(
            df.groupBy(F.col(vector_col).alias("point")).agg(
                F.count("*").alias("weight")
            )
        )
        # Round up to a multiple of the task slots: one extra task would leave most cores idle for half of each pass.
        num_partitions = max(1, points_df.rdd.getNumPartitions())
        if idle_slots := -num_partitions % get_task_slots(df.sparkSession):
            points_df = checkpoint(points_df.repartition(num_partitions + idle_slots))
        return cls(points_df, width, points_df.count())


def unpack_points(
    batch: pa.RecordBatch | pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow batch to a matrix of points and an array of their weights."""
    return to_matrix(batch["point"], width), np.asarray(batch["weight"])


def build_weighted_points(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return one row of [weight, weight * point] per point, ready to be summed by cluster."""
    return np.column_stack([weights, block * weights[:, None]])


def squared_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return (
        np.square(block).sum(axis=1)[:, None]
        + np.square(centroids).sum(axis=1)
        - 2 * block @ centroids.T
    )


def build_membership_matrix(block: np.ndarray, centroid_sets: np.ndarray) -> np.ndarray:
    """Return a centroid-by-point 0/1 matrix marking each point's nearest centroid in each equally sized set."""
    num_sets, k, width = centroid_sets.shape
    centroids = centroid_sets.reshape(num_sets * k, width)
    distances = -2 * centroids @ block.T
    distances += np.einsum("ij,ij->i", centroids, centroids)[:, None]
    distances_by_set = distances.reshape(num_sets, k, len(block))
    membership = (
        distances_by_set <= distances_by_set.min(axis=1, keepdims=True) + TIE_TOLERANCE
    )
    is_assigned = np.zeros((num_sets, len(block)), bool)
    for cluster_mask in membership.transpose(1, 0, 2):
        cluster_mask &= ~is_assigned
        is_assigned |= cluster_mask
    return membership.reshape(distances.shape).astype(np.float64)


def sum_by_cluster(
    block: np.ndarray, values: np.ndarray, centroid_sets: np.ndarray
) -> np.ndarray:
    """Return one row per centroid, summing `values` over the points `build_membership_matrix` assigns to it.

    A point is assigned using float32 distances if, in every set, one centroid is nearest by more than the
    rounding error bound. The few ambiguous points are recomputed in float64.
    """
    num_sets, k, width = centroid_sets.shape
    centroids = centroid_sets.transpose(1, 0, 2).reshape(k * num_sets, width)
    squared_norms = np.einsum("ij,ij->i", centroids, centroids)
    magnitudes = np.einsum("ij,ij->i", block, block) + 2 * squared_norms.max()
    in_range = magnitudes < np.finfo(np.float32).max / 4
    # Zero out values that would overflow float32. This ties all centroids and triggers the float64 fallback.
    centroids_f32 = (
        np.column_stack([-2 * centroids, squared_norms]) * in_range.any()
    ).astype(np.float32)
    points_f32 = (
        np.column_stack([block, np.ones(len(block))]) * in_range[:, None]
    ).astype(np.float32)
    margins = (
        2 * TIE_TOLERANCE
        + (width + 8) * np.finfo(np.float32).eps * magnitudes * in_range
    ).astype(np.float32)

    totals = np.zeros((k * num_sets, values.shape[1]))
    is_assigned = np.empty(len(block), bool)
    for start in range(0, len(block), POINTS_PER_BLOCK):
        idx = slice(start, start + POINTS_PER_BLOCK)
        distances = (centroids_f32 @ points_f32[idx].T).reshape(k, num_sets, -1)
        is_close = distances <= distances.min(axis=0) + margins[idx]
        is_assigned[idx] = (
            is_close.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(k)) == 1
        ).all(axis=0)
        totals += is_close.reshape(k * num_sets, -1).astype(np.float64) @ (
            values[idx] * is_assigned[idx, None]
        )
    totals = totals.reshape(k, num_sets, -1).transpose(1, 0, 2).reshape(totals.shape)
    ambiguous_indices = np.flatnonzero(~is_assigned)
    for start in range(0, len(ambiguous_indices), POINTS_PER_BLOCK):
        idx = ambiguous_indices[start : start + POINTS_PER_BLOCK]
        totals += build_membership_matrix(block[idx], centroid_sets) @ values[idx]
    return totals
