"""Sorting, row numbering and running sums, including over groups too large for one task."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import all_of, array_literal, present
from tillwise.runtime import checkpoint, get_shuffle_partitions, get_task_slots

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 32

# `monotonically_increasing_id` stores the position within the partition in its lowest 33 bits.
POSITION_BITS = 33


def sort_rows(
    df: DataFrame, keys: Sequence[str], descending: Iterable[str] = ()
) -> DataFrame:
    """Sort by `keys`, ascending unless listed in `descending`. Missing values always sort last."""
    descending_keys = set(descending)
    sort_funcs = {
        key: F.desc_nulls_last if key in descending_keys else F.asc_nulls_last
        for key in keys
    }
    return df.orderBy(*(sort_funcs[key](present(df, key)) for key in keys))


def add_row_numbers(sorted_df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers to a sorted DataFrame, preserving its partitioning and order.

    An unpartitioned window would move every row to one task. Instead, each partition numbers its own
    rows, offset by the sizes of the preceding partitions. The checkpoint fixes the sort's sampled
    partition boundaries, so sizes and rows stay consistent even when tasks are rerun.
    """
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", POSITION_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [start]
        + [
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ]
    )
    position = F.col("_place").bitwiseAND(2**POSITION_BITS - 1)
    return indexed_df.withColumn(
        name, F.get(array_literal(offsets), partition_id) + position
    ).drop("_place")


def get_rows_at_positions(
    df: DataFrame, key: str, positions: Sequence[int]
) -> DataFrame:
    """Return the rows at the zero-based `positions` when ordered by a unique `key`, with the position as `place`.

    Each task keeps only its smallest keys up to the last position, avoiding a full sort; for large positions,
    use `add_row_numbers`. The selected keys are applied as a filter, which lets the scan skip files.
    """
    smallest_keys_df = df.select(key).orderBy(key).limit(max(positions, default=-1) + 1)
    ranked_keys_df = smallest_keys_df.withColumn(
        "place", F.row_number().over(Window.orderBy(key)) - 1
    )
    position_by_key = dict(
        ranked_keys_df.filter(F.col("place").isin(*positions)).collect()
    )
    position_expr = F.coalesce(
        *(
            F.when(F.col(key) == value, position)
            for value, position in position_by_key.items()
        ),
        F.lit(None),
    )
    return df.filter(F.col(key).isin(*position_by_key)).withColumn(
        "place", position_expr.cast("long")
    )


def running_sum(value: str, keys: Sequence[str], order_by: str) -> Column:
    """Return a running sum over series of bounded length, such as months. Use `add_running_totals` for long series."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def period_index(keys: Sequence[str], order_by: str) -> Column:
    """Return the one-based index of each period within its series."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))


def estimate_range_boundaries(df: DataFrame, column: str) -> list:
    """Estimate boundaries that split a scan's numeric or string column into balanced ranges, a few per shuffle partition.

    Each task assigns its rows to a few random buckets and samples one value from each. The sample size is bounded
    by the number of ranges and tasks, whereas every task would send a full quantile sketch at this precision.
    """
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    buckets_per_partition = math.ceil(
        SAMPLES_PER_RANGE * num_ranges / max(1, df.rdd.getNumPartitions())
    )
    bucketed_df = df.select(
        F.col(column).alias("value"),
        ((F.spark_partition_id() + F.rand(0)) * buckets_per_partition).alias("draw"),
    )
    agg_exprs = F.min_by("value", "draw").alias("value"), F.count("*").alias("rows")
    sample = (
        bucketed_df.groupBy(F.floor("draw"))
        .agg(*agg_exprs)
        .toArrow()
        .drop_null()
        .sort_by("value")
    )
    if not len(sample):
        return []
    cumulative_counts = np.cumsum(sample["rows"])
    return (
        sample["value"]
        .take(
            np.searchsorted(
                cumulative_counts,
                np.arange(1, num_ranges) / num_ranges * cumulative_counts[-1],
            )
        )
        .to_pylist()
    )


def approximate_quantiles(
    df: DataFrame, column: str, probabilities: Iterable[float], relative_error: float
) -> list[float]:
    """Return a column's quantiles at `probabilities`, within `relative_error` in rank; empty if it has no values.

    A single task merges all the sketches, so the input is coalesced to one sketch per core instead of one per split.
    """
    return (
        df.select(column)
        .coalesce(get_task_slots(df.sparkSession))
        .approxQuantile(column, list(probabilities), relative_error)
    )


def add_range_bucket(
    df: DataFrame, column: str, edges: Iterable[float], name: str
) -> DataFrame:
    """Add bucket index `name`: the number of distinct `edges` at or below the value, which must not be missing."""
    finite_edges = sorted({edge for edge in edges if math.isfinite(edge)})
    if not finite_edges:
        return df.withColumn(name, F.lit(0))
    bucketed_df = Bucketizer(
        splits=[-math.inf, *finite_edges, math.inf], inputCol=column, outputCol=name
    ).transform(df)
    return bucketed_df.withColumn(name, F.col(name).cast("int"))


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_cols: Sequence[str],
    edges: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add `<column>_running` and `<column>_total` per group for each of `value_cols`, for groups of any size.

    `order_by` must be numeric, non-missing and unique within a group. `edges`, usually from
    `estimate_range_boundaries`, split each group into range buckets that are summed in parallel; only one
    subtotal per bucket is shuffled to a single task. The edges affect parallelism, never the result.
    """
    sort_func = F.desc if descending else F.asc
    bucket_keys = [*keys, "_range"]
    bucketed_df = add_range_bucket(df, order_by, edges, "_range")
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(sort_func(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = Window.partitionBy(*keys)
    running_df = bucketed_df.withColumns(
        {
            f"{column}_running": F.sum(column).over(running_window)
            for column in value_cols
        }
    )
    total_exprs = [
        F.sum(column).over(group_window).alias(f"{column}_total")
        for column in value_cols
    ]
    if not edges:
        return running_df.select("*", *total_exprs).drop("_range")

    preceding_window = group_window.orderBy(sort_func("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = bucketed_df.groupBy(*bucket_keys).agg(
        *(F.sum(column).alias(column) for column in value_cols)
    )
    offsets_df = subtotals_df.select(
        *(F.col(name).alias(f"_at_{name}") for name in bucket_keys),
        *(
            F.coalesce(F.sum(column).over(preceding_window), F.lit(0)).alias(
                f"_before_{column}"
            )
            for column in value_cols
        ),
        *total_exprs,
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_at_{name}")) for name in bucket_keys
    )
    return running_df.join(offsets_df, join_condition).select(
        *df.columns,
        *(
            (F.col(f"_before_{column}") + F.col(f"{column}_running")).alias(
                f"{column}_running"
            )
            for column in value_cols
        ),
        *(f"{column}_total" for column in value_cols),
    )
