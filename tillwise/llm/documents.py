"""Corpus table schemas, document identity, and helpers for joining results back to documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.columns import named, unique_column_name
from tillwise.operators.joins import join_lookup
from tillwise.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Test items that must not leak into training data.
    "benchmark": "item_id bigint, text string",
    # Human-annotated labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `data_dir`.

    Corpora come from many tools, so columns are cast to the declared schema and a missing column fails only if used.
    """
    raw_df = spark.read.parquet(get_table_path(data_dir, name))
    present_fields = (
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name in raw_df.columns
    )
    return raw_df.select(
        *(F.col(field.name).cast(field.dataType) for field in present_fields)
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def document_identity(key: str, text: str) -> Column:
    """Build a composite key that identifies documents and sorts them by key (nulls last), then by text hash.

    Rows with the same key but different text are distinct documents; rows that share both are the same document.
    Unlike a generated row number, this is deterministic across scans and recomputation after executor loss.
    """
    return F.struct(
        named(key).isNull().alias("unnamed"),
        named(key).alias("key"),
        F.xxhash64(named(text)).alias("digest"),
    )


def select_identity_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select only `doc` (the identity) and sanitized `text` to avoid name collisions with an operator's columns."""
    return docs.select(
        document_identity(key, text).alias("doc"), sanitize_text(text).alias("text")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_results(docs: DataFrame, results: DataFrame, key: str, text: str) -> DataFrame:
    """Left join `results`, which must have at most one row per `doc`, to `docs`; unmatched rows get nulls."""
    identity_col = unique_column_name(docs, "doc")
    result_col = unique_column_name(docs, "found")
    lookup = results.select(
        F.col("doc").alias(identity_col),
        F.struct(*results.drop("doc").columns).alias(result_col),
    )
    joined = join_lookup(
        docs.withColumn(identity_col, document_identity(key, text)),
        lookup,
        [identity_col],
        salt=False,
    )
    return with_struct_fields(joined, F.col(result_col)).drop(identity_col, result_col)


def stratified_sample(df: DataFrame, counts: dict, quotas: dict) -> DataFrame:
    """Sample about `quotas[label]` of the `counts[label]` rows per `label`, capped at the sum of the quotas.

    Sampling uses the 64-bit hash in `draw`, so it is independent of row order. Rows are deduplicated on label and draw.
    """
    rates = {
        label: quota / counts[label]
        for label, quota in quotas.items()
        if quota and counts.get(label)
    }
    if not rates:
        return df.limit(0)
    rate = F.create_map(*(F.lit(value) for pair in rates.items() for value in pair))[
        F.col("label")
    ]
    sample_key = F.shiftrightunsigned("draw", 11) / 2**53 / rate
    return (
        df.filter(sample_key < 1)
        .dropDuplicates(["label", "draw"])
        .orderBy(sample_key, "label")
        .limit(sum(quotas.values()))
    )
