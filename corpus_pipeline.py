"""Five-stage pipeline that turns raw documents into training tokens.

    spark-submit corpus_pipeline.py <corpus tables directory> <output directory>

Each stage takes the Spark session, the previous stage's output, and the tables directory. All stages except
the last return the `documents` schema and drop any extra columns, regardless of name. Every stage returns an
empty DataFrame for empty input and processes texts of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.documents import load_corpus_table
from tillwise.llm.language import filter_by_language_score, train_language_model
from tillwise.llm.line_dedup import drop_duplicate_lines
from tillwise.llm.queries import encode_and_verify
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.runtime import build_session, make_scratch_path, spread

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their words in one language, using a model trained on `lang`.

    Texts that are null or contain no letters are dropped. Nulls in other columns and duplicate rows are allowed.
    If `lang` is null in every row, all texts that contain a letter are kept.
    """
    docs = docs.select(COLUMNS)
    return filter_by_language_score(spread(docs), train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first by `doc_id` (nulls last), and recompute `n_chars`.

    No rows are dropped. Null texts stay null, identical rows get identical results, and a fully duplicated
    text becomes empty. The next stage deduplicates all empty texts together.
    """
    deduplicated_df = drop_duplicate_lines(spread(docs.select(COLUMNS)))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster (nulls last, ties broken by content).

    Null, empty and whitespace-only texts form a single cluster. Identical rows also share a cluster.
    """
    return drop_near_duplicates(spread(docs.select(COLUMNS)))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the `benchmark` table.

    Null and empty texts are kept. Rows with a null or duplicate `doc_id` are evaluated independently.
    """
    return drop_contaminated(
        spread(docs.select(COLUMNS)), load_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text with SentencePiece and return `doc_id`, `ids`, `n_tokens` and `round_trip`.

    `round_trip` indicates whether the token IDs decode back to the original text.
    Null and empty texts have no token IDs. Rows with a null or duplicate `doc_id` are all encoded.
    """
    return encode_and_verify(spread(docs.select("doc_id", "text")))


STAGES = [
    ("language_id", filter_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each result is written as Parquet to `<output>/<stage>` and read back, so losing an executor recomputes at
    most one stage. `output` defaults to a new path in the shared scratch directory; nothing is overwritten.
    """
    output = output or make_scratch_path(spark, "corpus")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "sf_dir",
        metavar="tables",
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    run(build_session(), **vars(parser.parse_args())).show()
