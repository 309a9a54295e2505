"""The bank's analyses, with one package per analysis.

In each package, `queries` defines the predefined reports as functions of a SparkSession and a directory of Parquet
tables, and `sql` provides the equivalent DuckDB SQL for the tests. The other modules operate on DataFrames.
"""
