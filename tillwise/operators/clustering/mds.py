"""Classical multidimensional scaling (MDS) without materializing the distance matrix.

For Euclidean distances, MDS is equivalent to projecting onto the principal axes (Gower 1966). The axes are
computed from the scatter matrix, whose size depends on the vector dimension rather than the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import dot
from tillwise.functions.columns import array_literal
from tillwise.operators.blocks import sum_batches
from tillwise.operators.clustering.points import Points, unpack_points

AXES = ("x", "y", "z")

# At this dimension, the scatter matrix uses 32 MB per task.
MAX_DIMENSIONS = 2048

# Eigenvalues below this fraction of the sum of squared vector norms are treated as floating-point error.
EIGENVALUE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class PrincipalAxes:
    """The `mean` vector, the `eigenvalues` in descending order, and their unit eigenvectors as rows of `directions`."""

    mean: np.ndarray
    eigenvalues: np.ndarray
    directions: np.ndarray

    def project(
        self, df: DataFrame, vector_col: str, axes: Sequence[str] = AXES
    ) -> DataFrame:
        """Add one coordinate column per name in `axes`. Zero-variance axes are set to 0."""
        coordinates = dict.fromkeys(axes, F.lit(0.0))
        for name, direction in zip(axes, self.directions):
            coordinates[name] = dot(
                F.col(vector_col), array_literal(direction)
            ) - float(direction @ self.mean)
        return df.withColumns(coordinates)


def fit_principal_axes(
    points: Points, max_dimensions: int = MAX_DIMENSIONS
) -> PrincipalAxes:
    """Fit the axes with nonzero variance in one scan, orienting each so its largest-magnitude element is positive."""
    width = points.width
    if width > max_dimensions:
        raise ValueError(
            f"vectors of {width} entries are too wide to map; the limit is {max_dimensions}"
        )

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        matrix, weights = unpack_points(batch, width)
        augmented = np.column_stack([np.ones(len(matrix)), matrix])
        return (augmented.T * weights) @ augmented

    moments = sum_batches(points.rows, compute_moments)
    if moments is None or not width:
        return PrincipalAxes(np.zeros(width), np.zeros(0), np.zeros((0, width)))
    moments = moments.reshape(width + 1, width + 1)
    sums = moments[0, 1:]
    mean = moments[0, 1:] / moments[0, 0]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(sums, mean))
    nonzero_idx = np.flatnonzero(
        eigenvalues > EIGENVALUE_TOLERANCE * np.trace(moments[1:, 1:])
    )[::-1]
    directions = eigenvectors.T[nonzero_idx]
    magnitudes = np.abs(eigenvectors.T[nonzero_idx])
    max_abs_idx = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-10, axis=1
    )
    signs = np.sign(directions[np.arange(len(nonzero_idx)), max_abs_idx])
    return PrincipalAxes(mean, eigenvalues[nonzero_idx], directions * signs[:, None])


def compute_group_ellipsoids(
    points_df: DataFrame, by: Sequence[str], axes: Sequence[str] = AXES
) -> DataFrame:
    """Compute each group's row count (`members`), mean coordinates, and sample variances and covariances."""
    return points_df.groupBy(*by).agg(
        F.count("*").alias("members"),
        *(F.avg(axis).alias(f"mean_{axis}") for axis in axes),
        *(F.var_samp(axis).alias(f"var_{axis}") for axis in axes),
        *(F.covar_samp(a, b).alias(f"cov_{a}{b}") for a, b in combinations(axes, 2)),
    )
