"""Column selection and row filtering by name, prefix, position or period."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import all_of, named, present, filter_by_prefix

log = logging.getLogger(__name__)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order. Missing columns only log a warning, as schemas vary between data deliveries."""
    if missing_cols := [name for name in columns if name not in df.columns]:
        log.warning("unknown columns left out: %s", ", ".join(missing_cols))
    return df.select(*(named(name) for name in columns if name not in missing_cols))


def drop_columns(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Drop columns by name or zero-based index."""
    return df.drop(
        *(
            df.columns[column] if isinstance(column, int) else column
            for column in columns
        )
    )


def map_columns(
    df: DataFrame,
    func: Callable[[Column], Column],
    prefixes: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `func` to all columns, or to those matching `prefixes`, in a single projection.

    NaN is converted to null before `func` is applied.
    """
    selected_cols = filter_by_prefix(df.columns, prefixes)
    return df.withColumns({name: func(present(df, name)) for name in selected_cols})


def derive_columns(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in order; unlike in `withColumns`, each expression can reference earlier results."""
    for name, expression in expressions.items():
        df = df.withColumn(name, expression)
    return df


def is_complete(df: DataFrame, prefixes: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true for rows with no missing values in the columns matching `prefixes`."""
    return all_of(
        present(df, name).isNotNull() for name in filter_by_prefix(df.columns, prefixes)
    )


def drop_incomplete(df: DataFrame, prefixes: Sequence[str] | None = None) -> DataFrame:
    """Keep only the rows that satisfy `is_complete`."""
    return df.filter(is_complete(df, prefixes))


def drop_latest_period(df: DataFrame, period_col: str) -> DataFrame:
    """Drop the rows in the table's latest period, which is usually incomplete."""
    return df.filter(F.col(period_col) < df.select(F.max(period_col)).scalar())
