"""Count tokens per document without encoding the full text.

A tokenizer encodes each pre-token (roughly a word) independently. Piece counts are therefore computed once per
distinct pre-token in the corpus, joined to the per-document frequencies, and summed.

Word frequencies are heavily skewed, so the join is split in two. Common pre-tokens use a bounded broadcast
lookup table. Only rare pre-tokens, which don't create hot keys, go through a shuffle join.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import iter_bounded_slices, map_each_text
from tillwise.llm.documents import select_identity_and_text, join_results
from tillwise.llm.pre_tokens import PreTokenizer, read_pre_tokenizer
from tillwise.runtime import checkpoint

# Limits for the broadcast lookup table: number of pre-tokens and bytes per pre-token.
MAX_COMMON_PRE_TOKENS = 1 << 20
MAX_COMMON_PRE_TOKEN_BYTES = 64
# Fraction of documents sampled to find common pre-tokens. Affects only the join strategy, never the counts.
SAMPLE_FRACTION = 0.1
COUNT_BATCH_BYTES = 1 << 22

FREQUENCY_SCHEMA = "common_tokens long, rare array<string>, uses array<int>"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    max_common: int = MAX_COMMON_PRE_TOKENS,
) -> DataFrame:
    """Add `n_tokens`, the text's token count using the tokenizer in a `.json` or `.model` file.

    No BOS, EOS or padding tokens are added, and text is never truncated. Special tokens in the text are counted
    according to the tokenizer library's defaults.

    Null and empty texts have 0 tokens. All rows are kept, including those with null or duplicate keys, and each
    gets the count for its own text. Empty input returns no rows, and an existing `n_tokens` column is replaced.
    """
    tokenizer = read_pre_tokenizer(tokenizer_file)
    texts = select_identity_and_text(docs, key, text)
    split = tokenizer.split
    common_counts = docs.sparkSession.sparkContext.broadcast(
        _collect_common_piece_counts(texts, tokenizer, max_common)
    )

    def count_frequencies(doc_text: str) -> tuple[int, list[str], list[int]]:
        get_piece_count = common_counts.value.get
        common_tokens = 0
        rare_counts = {}
        for word, frequency in Counter(split(doc_text)).items():
            if n_pieces := get_piece_count(word):
                common_tokens += n_pieces * frequency
            else:
                rare_counts[word] = frequency
        return common_tokens, list(rare_counts), list(rare_counts.values())

    counts_df = texts.select(
        "doc",
        map_each_text(F.col("text"), count_frequencies, FREQUENCY_SCHEMA).alias(
            "tally"
        ),
    )
    counts_df = checkpoint(counts_df.select("doc", "tally.*"))
    rare_df = counts_df.select(
        "doc", F.inline(F.arrays_zip("rare", "uses")).alias("word", "uses")
    )
    joined = rare_df.join(
        _with_piece_counts(rare_df.select("word").distinct(), tokenizer), "word", "left"
    )
    subtotals = joined.select(
        "doc",
        (F.col("pieces") * F.col("uses")).alias("tokens"),
        F.lit(0).alias("copies"),
    )
    subtotals = subtotals.union(counts_df.select("doc", "common_tokens", F.lit(1)))
    return join_results(
        docs,
        subtotals.groupBy("doc").agg(F.expr("sum(tokens) div sum(copies) AS n_tokens")),
        key,
        text,
    )


def _with_piece_counts(words: DataFrame, tokenizer: PreTokenizer) -> DataFrame:
    return words.select(
        "word", map_each_text(F.col("word"), tokenizer.count, "long").alias("pieces")
    )


def _collect_common_piece_counts(
    texts: DataFrame, tokenizer: PreTokenizer, max_common: int
) -> dict[str, int]:
    """Collect piece counts for up to `max_common` of the most frequent pre-tokens in a sample."""
    split = tokenizer.split

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), COUNT_BATCH_BYTES
            ):
                frequencies = Counter()
                for doc_text in batch["text"][row_slice].to_pylist():
                    frequencies.update(split(doc_text))
                columns = [
                    pa.array(frequencies.keys(), pa.string()),
                    pa.array(frequencies.values(), pa.int64()),
                ]
                yield pa.record_batch(columns, ["word", "uses"])

    counts_df = (
        texts.select("text")
        .sample(SAMPLE_FRACTION, seed=0)
        .mapInArrow(count_pre_tokens, "word string, uses long")
    )
    eligible_df = counts_df.filter(F.octet_length("word") <= MAX_COMMON_PRE_TOKEN_BYTES)
    words = checkpoint(
        eligible_df.groupBy("word").agg(F.floor(F.log2(F.sum("uses"))).alias("band"))
    )
    bands, remaining_capacity = [], max_common
    for band, size in sorted(words.groupBy("band").count().collect(), reverse=True):
        if (remaining_capacity := remaining_capacity - size) >= 0:
            bands.append(band)
    piece_counts = _with_piece_counts(
        words.filter(F.col("band").isin(bands)), tokenizer
    ).toArrow()
    return dict(
        zip(piece_counts["word"].to_pylist(), piece_counts["pieces"].to_pylist())
    )
