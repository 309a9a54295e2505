"""Predefined queries over a directory of corpus tables, each returning one row per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.credentials import STRONG_RULES, find_credentials
from tillwise.llm.decontamination import flag_contamination
from tillwise.llm.documents import load_corpus_table, sanitize_text, get_tokenizer_path
from tillwise.llm.language import identify_language, train_language_model
from tillwise.llm.line_dedup import drop_duplicate_lines
from tillwise.llm.personal_data import find_personal_data
from tillwise.llm.pieces import encode_pieces
from tillwise.llm.quality import score_documents
from tillwise.llm.simhash import find_near_duplicate_groups
from tillwise.llm.token_counts import count_tokens
from tillwise.runtime import spread

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
# PII kinds detected by pattern alone, without a context keyword or scheme.
PATTERN_BASED_PII_KINDS = ("email", "ip", "card", "phone")


def leaked_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for kinds that need no paired match."""
    matches_df = find_credentials(load_corpus_table(spark, sf_dir, "documents"))
    return matches_df.select(
        "doc_id", *_summarize_spans("credentials", [rule.kind for rule in STRONG_RULES])
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the pattern-based kinds."""
    matches_df = find_personal_data(_load_documents(spark, sf_dir))
    return matches_df.select(
        "doc_id", *_summarize_spans("personal_data", PATTERN_BASED_PII_KINDS)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the item with the highest coverage."""
    flagged = flag_contamination(
        _load_documents(spark, sf_dir), load_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    return encode_and_verify(_load_documents(spark, sf_dir))


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens` and `round_trip` for each row, treating null text as empty."""
    encoded = encode_pieces(docs, get_tokenizer_path(SENTENCEPIECE_MODEL), verify=True)
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` quarter of the corpus."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(
        load_corpus_table(spark, sf_dir, "documents").filter(~held_out)
    )
    predictions = identify_language(_load_documents(spark, sf_dir), model)
    n_spans = F.size("lang_spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without duplicate runs of lines, with counts of the runs and lines removed."""
    n_lines = F.aggregate(
        "removed", F.lit(0), lambda acc, run: acc + run["last"] - run["first"] + 1
    )
    cleaned = drop_duplicate_lines(_load_documents(spark, sf_dir))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed").alias("n_runs_removed"),
        n_lines.alias("n_lines_removed"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined quality scores as probabilities."""
    return score_documents(
        _load_documents(spark, sf_dir), load_corpus_table(spark, sf_dir, "labels")
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = _load_documents(spark, sf_dir).withColumn(
        "n_bytes", F.octet_length(sanitize_text("text")).cast("long")
    )
    counts_df = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(load_corpus_table(spark, sf_dir, "documents"))


def _summarize_spans(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    """Build columns with a count for each of `kinds`, a SHA-256 of their spans, and all spans as `kind:start:end,...`."""

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*span_kinds))

    def serialize(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *counts,
        F.sha2(serialize(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize(F.col(spans_col)).alias("spans"),
    ]
