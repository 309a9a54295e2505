"""Helpers for column names, missing values (null or NaN), conditions and array literals."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def filter_by_prefix(names: Iterable[str], prefixes: Sequence[str] | None) -> list[str]:
    """Return the names starting with any literal prefix (case-insensitive), or all names if `prefixes` is None."""
    if prefixes is None:
        return list(names)
    lowercase_prefixes = tuple(prefix.lower() for prefix in prefixes)
    return [name for name in names if name.lower().startswith(lowercase_prefixes)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def present(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, so aggregates and comparisons treat both as missing."""
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return F.nanvl(named(name), F.lit(None))
    return named(name)


def assemble_nullable_vector(df: DataFrame, names: Sequence[str]) -> Column:
    """Assemble numeric columns into an array of doubles, with null for each missing value."""
    return F.array(*(present(df, name) for name in names)).cast("array<double>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def if_else(condition: Column, then: Column, otherwise: Column) -> Column:
    """Choose between two values. Unlike `when(...).otherwise(...)`, a null condition returns null."""
    return F.when(condition, then).when(~condition, otherwise)


def array_literal(values: np.ndarray) -> Column:
    """Build an array literal with the same nesting as `values`, sent to the JVM in one call. Values must be finite."""
    suffix, element_type = (
        ("L", "bigint") if values.dtype.kind in "iu" else ("D", "double")
    )

    def to_sql(value) -> str:
        return (
            f"array({','.join(map(to_sql, value))})"
            if isinstance(value, list)
            else f"{value!r}{suffix}"
        )

    return F.expr(to_sql(values.tolist())).cast(
        "array<" * values.ndim + element_type + ">" * values.ndim
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal typed as `array<string>`, even when empty."""
    return F.lit(list(values)).cast("array<string>")
