"""Missing value imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import named, numeric_columns, present, filter_by_prefix
from tillwise.operators.aggregates import exact_mean
from tillwise.operators.joins import join_lookup, broadcast_if_small


def fill_constant(
    df: DataFrame, prefixes: Sequence[str] | None = None, value: float = 0
) -> DataFrame:
    """Replace null and NaN with `value` in all numeric columns, or only in those matching `prefixes`."""
    target_cols = filter_by_prefix(numeric_columns(df), prefixes)
    return df.withColumns(
        {name: F.coalesce(present(df, name), F.lit(value)) for name in target_cols}
    )


def impute_group_mean(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], fallback: float = 0.0
) -> DataFrame:
    """Impute missing values with the group mean, or with `fallback` if all values in the group are missing."""
    if not columns:
        return df
    values = {name: present(df, name) for name in columns}
    keyed_df = df.withColumn("_group", F.struct(*by))
    means_df = keyed_df.groupBy("_group").agg(
        *(exact_mean(value).alias(f"_mean_{c}") for c, value in values.items())
    )
    imputed_cols = {
        c: F.coalesce(value, named(f"_mean_{c}"), F.lit(fallback))
        for c, value in values.items()
    }
    joined_df = join_lookup(
        keyed_df, broadcast_if_small(means_df), ["_group"], salt=False
    )
    return joined_df.withColumns(imputed_cols).drop(*means_df.columns)
