"""Test helpers for comparing Spark results with DuckDB, inspecting query plans and draining streams."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from tillwise.sources.tables import SCHEMAS, get_table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(path := get_table_path(data_dir, name)).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB result of `sql`."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows_equal(df, result.fetchall())


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def drain_streams(*streams: StreamingQuery) -> None:
    """Block until the streams process all input. Wait twice, as the first wait may return on a stale file listing."""
    for stream in streams:
        stream.processAllAvailable()
        stream.processAllAvailable()


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact-valued columns first, so floating-point error does not reorder rows."""
    return tuple(
        _value_sort_key(value) for value in row if not _is_inexact(value)
    ), _value_sort_key(row)


def _is_inexact(value) -> bool:
    return value is None or isinstance(value, (float, list))


def _value_sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return "list", tuple(map(_value_sort_key, value))
    if isinstance(value, float):
        return ("nan", 0) if math.isnan(value) else ("number", float(f"{value:.8g}"))
    return ("number" if isinstance(value, int) else type(value).__name__), (
        0 if value is None else value
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
