"""Reshaping between long and wide formats: category levels as vectors or columns, crosstabs and zero-filled series."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import named, present, string_array_literal
from tillwise.functions.labels import MISSING_LABEL, label_or_missing
from tillwise.operators.aggregates import LARGE_GROUP_ROWS, Aggregate, group_aggregate
from tillwise.runtime import checkpoint

# Each level adds an element to every row. A column with higher cardinality is likely an ID or free text.
MAX_LEVELS = 10_000


class CategoryLevel(NamedTuple):
    """A distinct value of a categorical column."""

    column: str
    value: str

    @property
    def name(self) -> str:
        """The feature name for this level."""
        return f"{self.column}_{self.value}"


def unpivot_non_null(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot from wide to long format, dropping missing values."""
    long_df = df.unpivot(
        list(id_cols), [named(column) for column in columns], variable_col, value_col
    )
    return long_df.filter(present(long_df, value_col).isNotNull())


def collect_levels(
    df: DataFrame,
    columns: Sequence[str],
    keep_missing: bool = False,
    max_levels: int = MAX_LEVELS,
) -> list[CategoryLevel]:
    """Collect the distinct values of each column as strings, ordered by column and then by code point.

    With `keep_missing`, null becomes the level 'NA'. Raises `ValueError` if the total exceeds `max_levels`.
    """
    if not columns:
        return []
    string_exprs = [
        label_or_missing(named(c)) if keep_missing else named(c).cast("string")
        for c in columns
    ]
    distinct_df = df.select(F.posexplode(F.array(*string_exprs))).dropna().distinct()
    level_rows = distinct_df.orderBy(*distinct_df.columns).take(max_levels + 1)
    if len(level_rows) > max_levels:
        raise ValueError(
            f"{', '.join(columns)} have more than {max_levels} levels; are they categories?"
        )
    return [CategoryLevel(columns[index], value) for index, value in level_rows]


def level_counts(levels: Sequence[CategoryLevel]) -> Column:
    """Build the aggregate `counts`, an array of row counts per level, with the levels stored in its metadata."""
    string_exprs = {
        name: named(name).cast("string") for name in {level.column for level in levels}
    }
    counts = F.array(
        *(F.count_if(string_exprs[level.column] == level.value) for level in levels)
    )
    metadata = {
        "columns": [level.column for level in levels],
        "levels": [level.value for level in levels],
    }
    return counts.cast("array<bigint>").alias("counts", metadata=metadata)


def build_entity_profile(
    df: DataFrame,
    key: str,
    levels: Sequence[CategoryLevel],
    aggregates: Mapping[str, Aggregate] | None = None,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Return one row per `key` with `n_rows`, the per-level `counts` and the aggregates from `group_aggregate`.

    With built-in aggregates this is a single aggregation, regardless of the number of categorical and numeric columns.
    """
    count_exprs = [F.count("*").alias("n_rows"), level_counts(levels)]
    return group_aggregate(
        df, [key], aggregates or {}, large_group_rows, leading=count_exprs
    )


def make_level_column_names(
    levels: Sequence[CategoryLevel], reserved_names: Sequence[str] = ()
) -> list[str]:
    """Return a unique column name per level. Spark names are case-insensitive, so collisions get `_2`, `_3`, ..."""
    used_names = {name.casefold() for name in reserved_names}
    base_names = {level.name.casefold() for level in levels}
    columns = []
    for level in levels:
        name = level.name
        suffix = 1
        while name.casefold() in used_names or (
            suffix > 1 and name.casefold() in base_names
        ):
            suffix += 1
            name = f"{level.name}_{suffix}"
        used_names.add(name.casefold())
        columns.append(name)
    return columns


def pivot_level_counts(
    df: DataFrame, key: str, levels: Sequence[CategoryLevel]
) -> DataFrame:
    """Pivot to one row per `key` and one count column per level."""
    columns = make_level_column_names(levels, [key])
    count_exprs = (
        F.col("counts")[index].alias(name) for index, name in enumerate(columns)
    )
    return build_entity_profile(df, key, levels).select(key, *count_exprs)


def level_indicator(level: CategoryLevel) -> Column:
    """Return 1 for rows matching `level` and 0 otherwise, treating null as 'NA'."""
    return (label_or_missing(named(level.column)) == level.value).cast("int")


def one_hot_encode(df: DataFrame, levels: Sequence[CategoryLevel]) -> DataFrame:
    """Drop the categorical columns and append a 0/1 indicator per level; unseen values encode as all zeros."""
    categorical_cols = {level.column for level in levels}
    passthrough_cols = [name for name in df.columns if name not in categorical_cols]
    indicators = (
        level_indicator(level).alias(name)
        for level, name in zip(
            levels, make_level_column_names(levels, passthrough_cols)
        )
    )
    return df.select(*map(named, passthrough_cols), *indicators)


def crosstab(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    pivot_values: Mapping[str, object] | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Cross-tabulate `group_cols` against `pivot_col`; the counts sum to the number of input rows.

    By default each distinct value gets a column, ordered by code point with null last, named by
    `make_level_column_names` and with the exact value in its metadata. Alternatively, `pivot_values` maps each
    output column to its value, which may be None; an unlisted value in the data raises an error.
    """
    if pivot_values is not None:
        value = named(pivot_col)
        count_exprs = {
            name: F.count_if(value.eqNullSafe(pivot_value))
            for name, pivot_value in pivot_values.items()
        }
        coverage_check = F.assert_true(
            sum(count_exprs.values()) == F.count("*"),
            f"{pivot_col} has a value that no cell lists",
        )
        return df.groupBy(*group_cols).agg(
            *(
                F.when(coverage_check.isNull(), n).alias(name)
                for name, n in count_exprs.items()
            )
        )

    counts_df = checkpoint(
        df.groupBy(*group_cols, named(pivot_col).cast("string").alias("_value")).agg(
            F.count("*").alias("_n")
        )
    )
    levels = collect_levels(
        counts_df.select(F.col("_value").alias(pivot_col)),
        [pivot_col],
        max_levels=max_levels,
    )
    values = [level.value for level in levels]
    values += [] if counts_df.filter(F.col("_value").isNull()).isEmpty() else [None]
    names = make_level_column_names(
        [
            CategoryLevel(pivot_col, MISSING_LABEL if value is None else value)
            for value in values
        ],
        group_cols,
    )
    position = F.coalesce(
        F.array_position(string_array_literal(values), F.col("_value")),
        F.lit(len(values)),
    )
    count_map_df = counts_df.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(position, "_n"))).alias("_cells")
    )
    count_exprs = (
        F.coalesce(F.col("_cells")[index], F.lit(0))
        for index in range(1, len(values) + 1)
    )
    return count_map_df.select(
        *group_cols,
        *(
            n.alias(name, metadata={"value": v})
            for n, name, v in zip(count_exprs, names, values)
        ),
    )


def unpivot_crosstab(crosstab_df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot a `crosstab` with inferred columns to one row per cell: the value as `value_col`, `column_no` and `n`."""
    pivot_values = {
        field.name: field.metadata["value"]
        for field in crosstab_df.schema
        if "value" in field.metadata
    }
    group_cols = [
        named(column) for column in crosstab_df.columns if column not in pivot_values
    ]
    long_df = crosstab_df.select(
        *group_cols,
        F.posexplode(F.array(*map(named, pivot_values)).cast("array<bigint>")).alias(
            "_place", "n"
        ),
    )
    value = F.get(string_array_literal(pivot_values.values()), "_place")
    return long_df.select(
        *group_cols,
        value.alias(value_col),
        (F.col("_place") + 1).alias("column_no"),
        "n",
    )


def expand_grid(df: DataFrame, **dimensions: Column) -> DataFrame:
    """Explode each row over the Cartesian product of the given short arrays, without a join."""
    for name, values in dimensions.items():
        df = df.withColumn(name, F.explode(values))
    return df


def zero_fill_series(
    totals_df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    steps: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a row for each of `steps` missing from a series, with 0 in `value_cols`; rows at other steps are kept.

    `totals_df` has one row per key and step, and the steps form a calendar or a fixed grid, so each series
    fits in a small map. This avoids both a join and a second pass. `steps` may depend on the keys.
    """
    series_map = F.map_from_entries(
        F.collect_list(F.struct(step_col, F.struct(*value_cols)))
    )
    step_values = F.try_element_at("_series", F.col(step_col))
    return (
        totals_df.groupBy(*keys)
        .agg(series_map.alias("_series"))
        .withColumn(step_col, F.explode(F.array_union(steps, F.map_keys("_series"))))
        .select(
            *keys,
            step_col,
            *(
                F.coalesce(step_values[column], F.lit(0)).alias(column)
                for column in value_cols
            ),
        )
    )
