"""Conversion between Arrow batches and NumPy matrices, and distributed summation of per-task arrays."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial sums are sent in chunks of CHUNK_SIZE elements. A task merges up to FAN_IN partials per chunk. The driver
# collects at most MAX_COLLECTED_PARTIALS full partials, and more than one only if they fit in MAX_COLLECTED_BYTES.
CHUNK_SIZE = 16_384
FAN_IN = 256
MAX_COLLECTED_PARTIALS = 16
MAX_COLLECTED_BYTES = 2**22
CHUNK_SCHEMA = "start long, piece binary, part long"


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Convert an array column to a matrix. Every row must have exactly `width` elements, none of them null."""
    values = pc.list_flatten(vectors)
    lengths = pc.list_value_length(vectors)
    if (
        vectors.null_count
        or values.null_count
        or pc.any(pc.not_equal(lengths, width)).as_py()
    ):
        raise ValueError(f"expected vectors of {width} present values")
    return np.asarray(values, dtype=dtype).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    """Convert the rows of a matrix to an array column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def sum_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    dtype=np.float64,
    length: int = 1,
) -> np.ndarray | None:
    """Return the flattened sum of `batch_fn(batch)` over all batches of `df`, or None if it is empty.

    Each task sums its own batches, so the result is bitwise reproducible for the same partitions. If the
    result `length` is large, the per-task sums are also merged on the executors.
    """

    def sum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        total = None
        for batch in batches:
            total = batch_fn(batch) if total is None else total + batch_fn(batch)
        if total is not None:
            yield TaskContext.get().partitionId(), total

    return merge_partial_sums(
        sum_partials(
            df, sum_partition, df.rdd.getNumPartitions(), dtype, length
        ).toArrow(),
        dtype,
    )


def sum_partials(
    df: DataFrame,
    partition_fn: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]
    ],
    num_partials: int,
    dtype=np.float64,
    length: int = 1,
) -> DataFrame:
    """Reduce up to `num_partials` (ID, array) pairs from `partition_fn` to a few rows for `merge_partial_sums`.

    If there are many partials or their `length` is large, they are summed per chunk by tree aggregation.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partial_id, values in partition_fn(batches):
            flat = np.asarray(values, dtype).ravel()
            starts = range(0, len(flat), CHUNK_SIZE)
            chunks = [flat[start : start + CHUNK_SIZE].tobytes() for start in starts]
            yield pa.record_batch(
                {"start": starts, "piece": chunks, "part": [partial_id] * len(chunks)}
            )

    def sum_group(group: pa.Table) -> pa.Table:
        chunk = merge_partial_sums(group, dtype).tobytes()
        return pa.table(
            {"start": group["start"][:1], "piece": [chunk], "part": group["parent"][:1]}
        )

    sums_df = df.mapInArrow(split_into_chunks, CHUNK_SCHEMA)
    collect_limit = min(
        MAX_COLLECTED_PARTIALS,
        max(1, MAX_COLLECTED_BYTES // (length * np.dtype(dtype).itemsize)),
    )
    while num_partials > collect_limit:
        grouped = sums_df.withColumn("parent", F.floor(F.col("part") / FAN_IN)).groupBy(
            "parent", "start"
        )
        sums_df = grouped.applyInArrow(sum_group, CHUNK_SCHEMA)
        num_partials = math.ceil(num_partials / FAN_IN)
    return sums_df


def merge_partial_sums(chunks: pa.Table, dtype=np.float64) -> np.ndarray | None:
    """Sum the output of `sum_partials` into a flat array in partial ID order, or return None if it is empty."""
    totals = {}
    for row in pc.sort_indices(
        chunks, [("start", "ascending"), ("part", "ascending")]
    ).to_pylist():
        start = chunks["start"][row].as_py()
        totals[start] = totals.get(start, 0) + np.frombuffer(
            chunks["piece"][row].as_buffer(), dtype
        )
    return np.concatenate(list(totals.values())) if totals else None
