"""Null-propagating aggregates and column statistics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import sorted_quantile
from tillwise.functions.columns import (
    named,
    present,
    assemble_nullable_vector,
    string_array_literal,
)
from tillwise.operators.joins import join_lookup, broadcast_if_small
from tillwise.operators.ordering import estimate_range_boundaries, add_running_totals
from tillwise.runtime import checkpoint

# Row count above which a group's quantile computation is distributed across multiple tasks.
LARGE_GROUP_ROWS = 100_000

Expression = Callable[[Column], Column]


@dataclass(frozen=True)
class Quantile:
    """An exact quantile at probability `share` in [0, 1], linearly interpolated between adjacent values."""

    share: float

    def __post_init__(self):
        if not 0 <= self.share <= 1:
            raise ValueError(f"a quantile lies from 0 to 1, not at {self.share}")


@dataclass(frozen=True)
class TwoPhaseAggregate:
    """A user-defined aggregate: `partial` aggregates any subset of a group and `merge` combines the results.

    Either phase may be a pandas or Arrow aggregate UDF, and a partial result may be an array.
    """

    partial: Expression
    merge: Expression


Aggregate = Expression | Quantile | TwoPhaseAggregate
MEDIAN = Quantile(0.5)


def null_if_any_null(value: Column, result: Column) -> Column:
    """Return the aggregate `result`, or null if any `value` in the group is null."""
    return F.when(F.bool_and(value.isNotNull()), result)


def strict_aggregates(
    df: DataFrame, aggregates: Mapping[str, Expression]
) -> list[Column]:
    """Build one aggregate per column, aliased to the column name, that is null if any input is missing."""
    values = {name: present(df, name) for name in aggregates}
    return [
        null_if_any_null(value, aggregates[name](value)).alias(name)
        for name, value in values.items()
    ]


def group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    large_group_rows: int = LARGE_GROUP_ROWS,
    leading: Sequence[Column] = (),
) -> DataFrame:
    """Compute the `leading` expressions per group, then each column's aggregate (null if any input is missing).

    Built-in aggregates, `Quantile` and `TwoPhaseAggregate` all distribute large groups across tasks, and
    Spark's built-in median is rewritten as a `Quantile`. A plain pandas UDF also works at any group size,
    but must process each group in a single task.
    """
    aggregates = {
        name: MEDIAN if _is_median(agg) else agg for name, agg in aggregates.items()
    }
    quantiles = {
        name: agg.share for name, agg in aggregates.items() if isinstance(agg, Quantile)
    }
    # Spark cannot mix Python aggregate UDFs with other aggregate types in one aggregation.
    udf_cols = [
        name
        for name, agg in aggregates.items()
        if isinstance(agg, TwoPhaseAggregate) or hasattr(agg, "evalType")
    ]
    if not quantiles and not udf_cols:
        return df.groupBy(*keys).agg(*leading, *strict_aggregates(df, aggregates))

    # Wrap the keys in a struct to make the joins null-safe.
    keyed_df = df.withColumn("_group", F.struct(*keys))
    large_df = (
        keyed_df.groupBy("_group")
        .agg((F.count("*") > large_group_rows).alias("_large"))
        .where("_large")
    )
    any_large = not large_df.isEmpty()
    keyed_df = join_lookup(
        keyed_df,
        broadcast_if_small(large_df) if any_large else large_df.limit(0),
        ["_group"],
        salt=False,
    )

    # Quantile and UDF columns start with a placeholder that is null if and only if an input is missing.
    placeholders = dict.fromkeys(quantiles, _sorted_values_if_small) | dict.fromkeys(
        udf_cols, F.count
    )
    agg_df = keyed_df.groupBy("_group").agg(
        *leading, *strict_aggregates(keyed_df, {**aggregates, **placeholders})
    )
    output_cols = agg_df.columns[1:]

    results = {
        name: sorted_quantile(named(name), prob) for name, prob in quantiles.items()
    }
    if any_large and quantiles:
        agg_df = agg_df.join(
            _quantiles_by_rank(keyed_df.where("_large"), quantiles), "_group", "left"
        )
        results = {
            name: F.coalesce(results[name], F.try_element_at("_quantiles", F.lit(name)))
            for name in quantiles
        }
    for agg in dict.fromkeys(aggregates[name] for name in udf_cols):
        names = [name for name in udf_cols if aggregates[name] == agg]
        agg_df = agg_df.join(_aggregate_in_two_phases(keyed_df, names, agg), "_group")
        results |= {name: named(f"_own_{name}") for name in names}

    strict_results = {
        name: F.when(named(name).isNotNull(), result)
        for name, result in results.items()
    }
    return agg_df.withColumns(strict_results).select(
        "_group.*", *map(named, output_cols)
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each non-missing `value` with its count `n`, `n_running` and `n_total`, per group and column `name`."""
    numeric_df = df.select(
        *keys, *(present(df, name).cast("double").alias(name) for name in columns)
    )
    long_df = numeric_df.unpivot(list(keys), None, "name", "value").where(
        F.col("value").isNotNull()
    )
    counts_df = checkpoint(
        long_df.groupBy(*keys, "name", "value").agg(F.count("*").alias("n"))
    )
    return add_running_totals(
        counts_df,
        [*keys, "name"],
        "value",
        ["n"],
        estimate_range_boundaries(counts_df, "value"),
    )


def _is_median(aggregate: Aggregate) -> bool:
    """Detect a median by its generated expression, so that wrappers around `F.median` also match."""
    probe = F.col("value")
    return callable(aggregate) and str(aggregate(probe)) in (
        str(F.median(probe)),
        str(F.percentile(probe, 0.5)),
    )


def _sorted_values_if_small(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(F.col("_large").isNull(), value)))


def _quantiles_by_rank(df: DataFrame, probs: Mapping[str, float]) -> DataFrame:
    """Compute a `_quantiles` map of column name to quantile for each `_group`, using cumulative value counts."""
    prob = F.map_from_arrays(
        string_array_literal(probs), F.lit([float(prob) for prob in probs.values()])
    )[F.col("name")]
    rank = (F.col("n_total") - 1) * prob
    running_count = F.col("n_running")
    fraction = F.max(rank % 1)
    return (
        cumulative_value_counts(df, ["_group"], list(probs))
        .where(
            (running_count > F.floor(rank))
            & (running_count - F.col("n") <= F.ceil(rank))
        )
        .groupBy("_group", "name")
        .agg(
            ((1 - fraction) * F.min("value") + fraction * F.max("value")).alias(
                "quantile"
            )
        )
        .groupBy("_group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("name", "quantile"))).alias(
                "_quantiles"
            )
        )
    )


def _aggregate_in_two_phases(
    df: DataFrame, columns: Sequence[str], aggregate: Expression | TwoPhaseAggregate
) -> DataFrame:
    """Compute `_own_<column>` per `_group`. A `TwoPhaseAggregate` pre-aggregates large groups by input partition."""
    if isinstance(aggregate, TwoPhaseAggregate):
        grouped = df.withColumn(
            "_part", F.when(F.col("_large"), F.spark_partition_id())
        ).groupBy("_group", "_part")
        df = grouped.agg(
            *(aggregate.partial(named(name)).alias(name) for name in columns)
        )
        aggregate = aggregate.merge
    return df.groupBy("_group").agg(
        *(aggregate(named(name)).alias(f"_own_{name}") for name in columns)
    )


def merge_entity_records(
    df: DataFrame,
    keys: Sequence[str],
    ended: str,
    attributes: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Merge each entity's history records into a single row.

    `ended` is the latest end value, or null if any record is still open. All `attributes` come from
    the first record in ascending `order_by` order, nulls first.
    """
    sort_cols = [*order_by, *(name for name in attributes if name not in order_by)]
    end_col = F.col(ended)
    agg_df = df.groupBy(*keys).agg(
        null_if_any_null(end_col, F.max(end_col)).alias(ended),
        F.min(F.struct(*sort_cols)).alias("_lowest"),
    )
    return agg_df.select(
        *keys, ended, *(F.col("_lowest")[name].alias(name) for name in attributes)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Uses an aggregate to reduce skewed keys before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def exact_mean(value: Column) -> Column:
    """Compute the mean, returning a constant input exactly to avoid floating-point summation error."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def elementwise_statistics(
    df: DataFrame, vector: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per group and array index (`place`) in a single scan, ignoring nulls.

    Returns `n_present`, `least`, `greatest`, `mean`, and the sample `variance` and standard `deviation`.
    The last two are exactly 0 for constant input.
    """
    value = F.col("value")
    is_constant = (F.min(value) == F.max(value)) & (F.count(value) > 1)
    variance = F.when(is_constant, 0.0).otherwise(F.var_samp(value))
    exploded_df = df.select(
        *by, F.posexplode(vector.cast("array<double>")).alias("place", "value")
    )
    return exploded_df.groupBy(*by, "place").agg(
        F.count(value).alias("n_present"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        exact_mean(value).alias("mean"),
        variance.alias("variance"),
        F.sqrt(variance).alias("deviation"),
    )


def column_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `elementwise_statistics` for each `column_name`, ignoring missing values."""
    stats_df = elementwise_statistics(df, assemble_nullable_vector(df, columns), by)
    named_df = stats_df.withColumn(
        "place", F.get(string_array_literal(columns), "place")
    )
    return named_df.withColumnRenamed("place", "column_name")


def missing_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the missing values across `columns` in each row."""
    missing_flags = F.array(*(present(df, name).isNull() for name in columns)).cast(
        "array<boolean>"
    )
    return F.size(F.array_remove(missing_flags, False))


def missing_share(df: DataFrame) -> DataFrame:
    """Return one row with `n_rows`, `missing_cells` and `missing_share`, the fraction of cells that are missing."""
    missing_count = F.coalesce(F.sum(missing_cells(df, df.columns)), F.lit(0))
    return df.agg(
        F.count("*").alias("n_rows"),
        missing_count.alias("missing_cells"),
        F.try_divide(missing_count, F.count("*") * len(df.columns)).alias(
            "missing_share"
        ),
    )
