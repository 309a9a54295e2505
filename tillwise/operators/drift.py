"""Per-column data drift from a baseline, measured by the population stability index (PSI)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import count_below
from tillwise.functions.columns import (
    array_literal,
    named,
    numeric_columns,
    present,
    string_array_literal,
)
from tillwise.operators.aggregates import cumulative_value_counts
from tillwise.operators.joins import join_lookup
from tillwise.sources.tables import create_local_dataframe

OVERALL_PERIOD = "all"
NUM_BINS = 10
# Lower bound on a bin's fraction of the rows, to avoid log(0) for empty bins.
MIN_BIN_FRACTION = 1e-4


def compute_psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Return the row count `n` and `psi` for each `column_name` and `period`, including the overall period 'all'.

    Numeric columns are binned at the baseline's exact deciles. Each category gets a bin, as do missing values.
    `psi` is the sum of (p - q) ln(p / q), where p and q are a bin's fractions of the period and the baseline.
    It is null if either has no rows. A PSI above 0.25 is commonly taken to mean the model needs retraining.
    """
    edges = _edges(
        baseline_df, [name for name in columns if name in numeric_columns(baseline_df)]
    )
    periods = F.array_compact(
        F.array(named(period_col).cast("string"), F.lit(OVERALL_PERIOD))
    )
    by_period_df = current_df.withColumn("period", F.explode(periods))
    expected_df = _count_by_bin(baseline_df, columns, edges).withColumn(
        "q", F.try_divide("count", F.lit(baseline_df.count()))
    )
    expected_df = expected_df.drop("count")

    # Start each period from the PSI it would have if all bins were empty, then correct for its populated bins.
    empty_bin_term = _psi_term(F.lit(0.0), F.col("q"))
    initial_psi_df = expected_df.groupBy("column_name").agg(
        F.sum(empty_bin_term).alias("start")
    )
    totals_df = by_period_df.groupBy("period").agg(F.count("*").alias("n"))
    actual_df = join_lookup(
        _count_by_bin(by_period_df, columns, edges, "period"),
        totals_df,
        ["period"],
        salt=False,
    )
    correction = F.sum(
        _psi_term(F.col("count") / F.col("n"), F.col("q")) - empty_bin_term
    ).alias("correction")
    joined_df = actual_df.join(expected_df, ["column_name", "bin"], "left")
    corrections_df = joined_df.groupBy("column_name", "period", "n").agg(correction)

    overall_keys = [(name, OVERALL_PERIOD) for name in columns]
    overall_df = create_local_dataframe(
        current_df.sparkSession, overall_keys, "column_name string, period string"
    )
    result_df = corrections_df.join(overall_df, ["column_name", "period"], "full").join(
        initial_psi_df, "column_name", "left"
    )
    psi = F.abs(F.col("start") + F.col("correction"))
    return result_df.select(
        "column_name", "period", F.coalesce("n", F.lit(0)).alias("n"), psi.alias("psi")
    )


def _psi_term(p: Column, q: Column) -> Column:
    p = F.greatest(p, F.lit(MIN_BIN_FRACTION))
    q = F.greatest(q, F.lit(MIN_BIN_FRACTION))
    return (p - q) * F.log(p / q)


def _edges(baseline_df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Return each column's bin edges: the smallest values whose cumulative fraction reaches 10%, 20%, ..., 90%."""
    edges = {name: [] for name in columns}
    if columns:
        decile, prev_decile = (
            F.expr(f"{NUM_BINS} * ({rank}) div n_total")
            for rank in ("n_running", "n_running - n")
        )
        deciles_df = cumulative_value_counts(baseline_df, [], columns).filter(
            F.least(decile, F.lit(NUM_BINS - 1)) > prev_decile
        )
        for name, value in sorted(deciles_df.select("name", "value").collect()):
            edges[name].append(value)
    return edges


def _count_by_bin(
    df: DataFrame, columns: Sequence[str], edges: dict[str, list[float]], *by: str
) -> DataFrame:
    def assign_bin(name: str) -> Column:
        value = present(df, name)
        if name in edges:
            value = F.when(
                value.isNotNull(),
                count_below(array_literal(np.array(edges[name], float)), value),
            )
        return value.cast("string")

    exploded_df = df.select(*by, F.posexplode(F.array(*map(assign_bin, columns))))
    # Wrap the bin in a struct so that the null bin for missing values still matches as a join key.
    column_name = F.get(string_array_literal(columns), "pos")
    bin_key = F.struct("col")
    return exploded_df.groupBy(
        *by, column_name.alias("column_name"), bin_key.alias("bin")
    ).count()
