"""Read and write CSV files with a header row, minimal quoting and `NA` as the null value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillwise.functions.columns import named
from tillwise.functions.labels import MISSING_LABEL, trim_whitespace

# Quotes inside a quoted field are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": MISSING_LABEL,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Candidate types for schema inference, in priority order, with the pattern every value must match. Casts alone
# are too permissive: they accept '2017' as a date and '1d' as a number.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TYPE_INFERENCE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "decimal(38,0)": r"[+-]?\d+",
    "double": r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan",
    "boolean": r"(?i)true|false",
    "date": _DATE_PATTERN,
    "timestamp": rf"{_DATE_PATTERN}([T ]\d\d:.*)?",
}


def read_csv_typed(
    spark: SparkSession,
    path: str,
    types: Sequence[DataType],
    separator: str = ";",
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file with column names from the header and types by position, preserving leading zeros in codes.

    `multiline` allows line breaks in quoted fields, but prevents Spark from splitting a file across tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS, sep=separator, multiLine=multiline)
    columns = reader.csv(path).columns
    if len(columns) != len(types):
        raise ValueError(
            f"{path} has {len(columns)} columns, but {len(types)} types were declared"
        )
    return reader.schema(
        StructType([StructField(*field) for field in zip(columns, types)])
    ).csv(path)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    known: str | None = None,
    multiline: bool = False,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a comma-separated file with schema inference. Values are trimmed; empty strings and `NA` become null.

    Inference treats all-null columns as strings and codes like '007' as numbers. To override it, pass a DDL
    schema as `known`. Columns that match it (case-insensitively, after `renames`) use its names and types,
    and only the remaining columns need an inference pass. Integers may be written as `1.0`. A value that
    cannot be cast to its declared type raises an error reporting the value instead of becoming null.
    """
    raw_df = (
        spark.read.options(**CSV_OPTIONS, multiLine=multiline)
        .csv(path)
        .withColumnsRenamed(dict(renames or {}))
    )
    declared_fields = (
        {field.name.lower(): field for field in StructType.fromDDL(known)}
        if known
        else {}
    )
    trimmed_df = raw_df.select(
        *(trim_whitespace(named(name)).alias(name) for name in raw_df.columns)
    )
    cleaned_df = trimmed_df.select(
        *(
            F.when(~named(n).isin("", MISSING_LABEL), named(n)).alias(n)
            for n in raw_df.columns
        )
    )
    inferred_fields = _infer_fields(
        cleaned_df,
        [name for name in raw_df.columns if name.lower() not in declared_fields],
    )
    return cleaned_df.select(
        *(
            _cast_to_field_type(
                named(name), (declared_fields | inferred_fields)[name.lower()]
            )
            for name in raw_df.columns
        )
    )


def _infer_fields(df: DataFrame, columns: Sequence[str]) -> dict[str, StructField]:
    """Infer the first type matching each column's non-null values; use string if none matches or all are null."""
    if not columns:
        return {}

    def infer_type(column: Column) -> Column:
        type_checks = (
            column.rlike(f"^({pattern})$") & column.try_cast(data_type).isNotNull()
            for data_type, pattern in TYPE_INFERENCE_PATTERNS.items()
        )
        candidates = (
            F.when(F.bool_and(F.when(column.isNotNull(), check)), data_type)
            for data_type, check in zip(TYPE_INFERENCE_PATTERNS, type_checks)
        )
        return F.coalesce(*candidates, F.lit("string"))

    inferred_types = df.agg(*(infer_type(named(name)) for name in columns)).first()
    return {
        name.lower(): StructField(name, DataType.fromDDL(data_type))
        for name, data_type in zip(columns, inferred_types)
    }


def _cast_to_field_type(column: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return column.alias(field.name)
    candidates = (
        [column, F.regexp_replace(column, r"\.0*$", "")]
        if isinstance(field.dataType, IntegralType)
        else [column]
    )
    error_message = F.concat(
        F.lit(f"{field.name} must be {field.dataType.simpleString()}, but holds "),
        column,
    )
    cast_error = F.when(column.isNotNull(), F.raise_error(error_message))
    return F.coalesce(
        *(candidate.try_cast(field.dataType) for candidate in candidates), cast_error
    ).alias(field.name)


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write `df` to a new directory of part files, each with a header. Sorted rows stay in file-name order."""
    df.write.options(**CSV_OPTIONS, sep=separator).csv(path)
