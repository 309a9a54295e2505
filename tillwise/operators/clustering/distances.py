"""Tiled computation of Euclidean distance matrices.

Points are hash-partitioned into blocks of bounded size, and each task processes one pair of blocks at a
time. No task holds all points, and nothing is broadcast.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.columns import present
from tillwise.operators.blocks import to_matrix
from tillwise.operators.clustering.points import Points, unpack_points
from tillwise.runtime import checkpoint, get_shuffle_partitions, get_task_slots
from tillwise.sources.tables import create_local_dataframe

MATRIX_BLOCK = 512
HISTOGRAM_BLOCK = 32_768
CHUNK_SIZE = 256
DENSE_BINS = 4096
# Binary vectors with at most this many ones are counted by enumerating subsets of their nonzero indices.
MAX_ONES = 10


def pairwise_distances(
    df: DataFrame, key: str, columns: Sequence[str], block_size: int = MATRIX_BLOCK
) -> DataFrame:
    """Compute pairwise distances for a summary table with a unique `key`, such as one row per town.

    Returns one row per pair with `<key>_a` < `<key>_b`. `used` counts the coordinates present in both rows,
    and their sum of squared differences is scaled up to all `columns`. Output size is quadratic in the input,
    so use `distance_histogram` or the principal axes for individual-level data.
    """
    width = len(columns)
    vector = F.array(
        *(F.coalesce(present(df, name), F.lit(math.nan)) for name in columns)
    )
    points_df = checkpoint(df.select(F.col(key).alias("key"), vector.alias("point")))
    key_type = df.schema[key].dataType.simpleString()
    schema = f"a {key_type}, b {key_type}, used int, squares double"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = (
            np.triu_indices(len(left), 1)
            if left is right
            else map(np.ravel, np.indices((len(left), len(right))))
        )
        num_present = np.zeros(len(a), np.int32)
        sum_squares = np.zeros(len(a))
        for left_col, right_col in zip(
            to_matrix(left["point"], width).T, to_matrix(right["point"], width).T
        ):
            diffs = left_col[a] - right_col[b]
            num_present += ~np.isnan(diffs)
            sum_squares += np.nan_to_num(diffs) ** 2
        return pa.table(
            [left["key"].take(a), right["key"].take(b), num_present, sum_squares],
            schema=arrow_schema,
        )

    num_blocks = _block_count(points_df, points_df.count(), block_size)
    return _map_tiles(
        points_df,
        F.pmod(F.xxhash64("key"), num_blocks),
        num_blocks,
        0,
        compute_tile,
        schema,
    ).select(
        F.least("a", "b").alias(f"{key}_a"),
        F.greatest("a", "b").alias(f"{key}_b"),
        "used",
        F.sqrt(F.try_divide(width * F.col("squares"), "used")).alias("distance"),
    )


def distance_histogram(points: Points, block_size: int = HISTOGRAM_BLOCK) -> DataFrame:
    """Count the exact number of row `pairs` at each `squared` distance, for integer-valued vectors.

    Pairs are never materialized as rows, and duplicate vectors are processed once with a weight. Pairs of sparse
    binary vectors, such as individual questionnaires, are derived from grouped counts in linear time. The other
    pairs are computed in tiles that emit partial histograms, at a cost of O(non-sparse vectors * all vectors).
    """
    width = points.width

    def to_chunks(block: pa.Table) -> list[tuple[np.ndarray, ...]]:
        """Split a block into cache-sized chunks by ascending norm, so that outliers end up in the last chunk."""
        vectors, weights = unpack_points(block, width)
        norms = np.einsum("ij,ij->i", vectors, vectors)
        order = np.argsort(norms)
        chunk_indices = (
            order[start : start + CHUNK_SIZE]
            for start in range(0, len(order), CHUNK_SIZE)
        )
        return [(vectors[rows], norms[rows], weights[rows]) for rows in chunk_indices]

    def count_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        chunks = to_chunks(left)
        chunk_pairs = (
            combinations_with_replacement(chunks, 2)
            if left is right
            else product(chunks, to_chunks(right))
        )
        bins = [np.arange(DENSE_BINS)]
        counts = [np.zeros(DENSE_BINS, np.int64)]
        for (a, a_norms, a_weights), (b, b_norms, b_weights) in chunk_pairs:
            squared = (
                (a_norms[:, None] + b_norms - 2 * a @ b.T).astype(np.int64).ravel()
            )
            weights = np.outer(a_weights, b_weights)
            if a is b:
                weights = np.triu(weights, 1) + np.diag(
                    a_weights * (a_weights - 1) // 2
                )
            if squared.max() < DENSE_BINS:
                np.add.at(counts[0], squared, weights.ravel())
            else:
                distinct, bin_indices = np.unique(squared, return_inverse=True)
                bins.append(distinct)
                counts.append(np.zeros(len(distinct), np.int64))
                np.add.at(counts[-1], bin_indices, weights.ravel())
        histogram = pa.table(
            {"squared": np.concatenate(bins), "pairs": np.concatenate(counts)}
        )
        return histogram.filter(pc.greater(histogram["pairs"], 0))

    nonzero = F.array_remove(F.col("point").cast("array<double>"), 0.0)
    is_sparse = (F.size(nonzero) <= MAX_ONES) & F.forall(nonzero, lambda x: x == 1)
    sparse_df = points.rows.where(is_sparse)
    sparse_count = sparse_df.count()
    num_active = _block_count(sparse_df, points.count - sparse_count, block_size)
    num_passive = max(1, math.ceil(sparse_count / block_size))
    point_hash = F.xxhash64("point")
    block_id = F.when(
        is_sparse, num_active + F.pmod(point_hash, num_passive)
    ).otherwise(F.pmod(point_hash, num_active))
    schema = "squared long, pairs long"
    tile_counts_df = _map_tiles(
        points.rows, block_id, num_active, num_passive, count_pairs, schema
    )
    sparse_counts_df = create_local_dataframe(
        sparse_df.sparkSession, _sparse_histogram(sparse_df).items(), schema
    )
    totals_df = (
        tile_counts_df.union(sparse_counts_df)
        .groupBy("squared")
        .agg(F.sum("pairs").alias("pairs"))
    )
    return totals_df.select("squared", F.sqrt("squared").alias("distance"), "pairs")


def _sparse_histogram(points_df: DataFrame) -> dict[int, int]:
    """Count pairs of weighted binary vectors by squared distance, using inclusion-exclusion.

    Vectors with a and b ones, c of them shared, have squared distance a + b - 2c. Grouping by every subset of s
    ones counts each ordered pair C(c, s) times, and binomial inversion of those sums gives the count for each c.
    """
    nonzero_indices = F.array_compact(
        F.transform("point", lambda x, i: F.when(x == 1, i))
    )
    indices_df = points_df.select("weight", nonzero_indices.alias("ones")).withColumn(
        "a", F.size("ones")
    )
    bitmasks_df = indices_df.withColumn(
        "choice", F.explode(F.expr("sequence(0, shiftleft(1, a) - 1)"))
    )
    subset = F.filter("ones", lambda _, i: F.getbit("choice", i) == 1).alias("subset")
    counts_df = bitmasks_df.groupBy(subset, "a").agg(
        F.sum("weight").cast("decimal(19)").alias("rows")
    )
    # The collected list is bounded: a subset has at most one entry per nonzero count.
    subsets_df = counts_df.groupBy("subset").agg(
        F.collect_list(F.struct("a", "rows")).alias("kinds")
    )
    pairs_df = subsets_df.withColumn("one", F.explode("kinds")).withColumn(
        "other", F.explode("kinds")
    )
    total_ones = F.col("one.a") + F.col("other.a")
    pair_count = F.sum(F.col("one.rows") * F.col("other.rows"))

    ordered_pairs = Counter({0: -(points_df.agg(F.sum("weight")).first()[0] or 0)})
    for size, num_ones, count in (
        pairs_df.groupBy(F.size("subset"), total_ones).agg(pair_count).collect()
    ):
        for overlap in range(size + 1):
            ordered_pairs[num_ones - 2 * overlap] += (
                (-1) ** (size - overlap) * math.comb(size, overlap) * int(count)
            )
    return {squared: pairs // 2 for squared, pairs in ordered_pairs.items() if pairs}


def _block_count(points_df: DataFrame, num_points: int, block_size: int) -> int:
    """Return the number of blocks needed to hold `num_points` points and produce enough tiles to use every core."""
    return max(
        math.ceil(num_points / block_size),
        math.isqrt(4 * get_task_slots(points_df.sparkSession)),
    )


def _map_tiles(
    points_df: DataFrame,
    block_id: Column,
    num_active: int,
    num_passive: int,
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_fn` to each tile of the upper triangle. On the diagonal, both arguments are the same object.

    The first `num_active` blocks pair with every block. The remaining `num_passive` pair only with active blocks.
    """
    spark = points_df.sparkSession

    def process_tile(tile: pa.Table) -> pa.Table:
        block_ids = sorted({tile["block"][0].as_py(), tile["partner"][0].as_py()})
        blocks = [tile.filter(pc.equal(tile["block"], i)) for i in block_ids]
        return tile_fn(blocks[0], blocks[-1])

    # Tiles are few and expensive, so assign them round-robin by ID; hash partitioning would cause skew.
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    num_blocks = num_active + num_passive
    num_partitions = min(
        num_active * (num_active + 1) // 2 + num_active * num_passive,
        max(2 * get_task_slots(spark), get_shuffle_partitions(spark)),
    )
    num_partners = F.when(F.col("block") < num_active, num_blocks).otherwise(num_active)
    return (
        points_df.withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumn("tile", (low * num_blocks - low * (low + 1) / 2 + high).cast("int"))
        .repartitionById(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )
