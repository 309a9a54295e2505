"""Join, union and upsert helpers. As in standard SQL, null join keys never match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import unique_column_name
from tillwise.runtime import get_shuffle_partitions

MAX_BROADCAST_CELLS = 1_000_000

# A key is hot if it makes up more than HOT_KEY_FRACTION of a sample drawn at SKEW_SAMPLE_FRACTION.
HOT_KEY_FRACTION = 0.02
SKEW_SAMPLE_FRACTION = 0.005


def broadcast_if_small(
    df: DataFrame, max_cells: int = MAX_BROADCAST_CELLS
) -> DataFrame:
    """Mark `df` for broadcast if it has at most `max_cells` cells; otherwise return it unchanged.

    Intended for tables of numbers and short keys. Spark estimates an aggregate to be as large as its input,
    so it would otherwise shuffle the other side of a join before finding that it could have broadcast.
    """
    max_rows = max_cells // len(df.columns)
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table that grows with the data is not broadcast based on its compressed size."""
    return df.hint("merge")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    salt: bool = True,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key, using a left, inner or left semi join.

    With `salt`, hot keys are detected from a sample. Their rows are salted by input partition, and the
    matching lookup rows are replicated for each salt value. Sampling affects only the partitioning, never
    the result. It costs an extra scan of the keys, so disable it if `df` is expensive to compute.

    With or without salting, each side gets its own shuffle, even a lookup that was just aggregated by the
    same keys. Adaptive query execution needs this to split any remaining skewed partitions.
    """
    if how not in ("left", "inner", "left_semi"):
        raise ValueError(f"cannot attach with a {how!r} join")
    common_key_schema = df.select(*join_keys).union(lookup_df.select(*join_keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_key_schema)
    )
    num_salts = (
        min(df.rdd.getNumPartitions(), 4 * get_shuffle_partitions(df.sparkSession))
        if salt
        else 1
    )
    row_salt = key_hash
    lookup_salt = key_hash
    if num_salts > 1 and (hot_keys := _find_hot_keys(df, key_hash)):
        is_hot = key_hash.isin(hot_keys)
        # Unlike a random salt, the partition ID is stable across task retries.
        row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(
            key_hash
        )
        lookup_salt = F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(num_salts - 1))).otherwise(
                F.array(key_hash)
            )
        )
    salt_col = unique_column_name(df, "place")
    salted_df = df.withColumn(salt_col, row_salt)
    salted_lookup_df = lookup_df.withColumn(salt_col, lookup_salt)
    return salted_df.join(salted_lookup_df, [*join_keys, salt_col], how).drop(salt_col)


def _find_hot_keys(df: DataFrame, key_expr: Column) -> list:
    sample_df = df.select(key_expr.alias("value")).sample(SKEW_SAMPLE_FRACTION, seed=0)
    # The rollup's grand total row sorts first.
    counts = (
        sample_df.rollup("value")
        .count()
        .orderBy(F.desc("count"), "value")
        .take(1 + int(1 / HOT_KEY_FRACTION))
    )
    return [
        key
        for key, count in counts[1:]
        if count > max(1, HOT_KEY_FRACTION * counts[0]["count"])
    ]


def natural_join(
    left_df: DataFrame, right_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on all shared column names. If there are none, raise ValueError rather than cross join."""
    join_keys = [name for name in left_df.columns if name in right_df.columns]
    if not join_keys:
        raise ValueError("the tables share no column to join on")
    return left_df.join(right_df, join_keys, how)


def full_join_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine summary tables with natural full outer joins, coalescing the join keys so that none is lost."""
    return reduce(lambda acc, df: natural_join(acc, df, "full"), dfs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert_by_key(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `updates_df`, plus the rows of `existing_df` whose key has no update."""
    return existing_df.join(
        updates_df.select(*keys).distinct(), list(keys), "left_anti"
    ).unionByName(updates_df)
