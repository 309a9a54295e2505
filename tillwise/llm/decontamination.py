"""Detection of documents contaminated with benchmark test items, including partial or reordered copies.

A *seed* is a token n-gram of the minimum tile length. The corpus is scanned once against a Bloom filter of
the benchmark's seeds, keeping only the spans that pass. A join on seeds generates candidate document-item
pairs that could reach the threshold, and greedy string tiling computes their coverage.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import unique_column_name
from tillwise.llm.batches import list_array, map_rows, map_text_batches, struct_array
from tillwise.llm.documents import (
    select_identity_and_text,
    document_identity,
    join_results,
)
from tillwise.llm.tiling import greedy_tiles
from tillwise.llm.words import RollingHash, WordBatch, splitmix64, split_words
from tillwise.operators.joins import join_lookup
from tillwise.runtime import checkpoint

MIN_TILE = 5
THRESHOLD = 0.5

# Cap the Bloom filter at 64 MB of 64-bit cells. A larger benchmark only sends more false positives to the join.
MAX_FILTER_CELLS = 1 << 23
# Each seed sets four bits in one cell, selected by the 6-bit fields at these offsets in its hash.
FILTER_SHIFTS = (40, 46, 52, 58)

ITEM = "tokens array<long>, seeds array<long>"
EXCERPT = "array<struct<seeds array<long>, tokens array<long>, starts array<int>, ends array<int>>>"
TILES = "array<struct<start long, end long, tokens long>>"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_tile: int = MIN_TILE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the matches that `flag_contamination` is based on, one row per document and leaked item.

    The columns are `key`, `item_id`, `coverage` and `tiles`, which holds the `start`, `end` and number of `tokens`
    of each matching span. Positions are zero-based code point offsets into the document, and `end` is exclusive.
    """
    matches = _find_contaminated_pairs(docs, benchmark, key, text, min_tile, threshold)
    return matches.select(
        F.col("doc.key").alias(key),
        F.col("item.key").alias("item_id"),
        "coverage",
        "tiles",
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_tile: int = MIN_TILE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a `contaminated` flag, the matched item count `n_items`, and the best match's `item_id` and `coverage`.

    A `benchmark` item (`item_id`, `text`) matches if the fraction covered by tiles of at least `min_tile` tokens
    reaches `threshold`. Tokens are runs of letters and digits; case and punctuation are ignored.

    Null and empty texts are clean, with coverage 0, and long texts are never truncated. Items shorter than
    `min_tile` tokens never match, duplicate items count once, and coverage ties go to the lowest `item_id`.
    All rows are preserved, including those with null or duplicate keys, and each is evaluated on its own text.
    Empty input yields empty output, an empty benchmark flags nothing, and existing output columns are overwritten.
    """
    best_item_id = F.min(F.struct(-F.col("coverage"), "item"))["item"]["key"]
    matches_by_doc = _find_contaminated_pairs(
        docs, benchmark, key, text, min_tile, threshold
    ).groupBy("doc")
    results = matches_by_doc.agg(
        F.count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    zero_filled = {name: F.coalesce(name, F.lit(0)) for name in ("n_items", "coverage")}
    return join_results(docs, results, key, text).withColumns(
        {"contaminated": F.isnotnull("n_items"), **zero_filled}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_tile: int = MIN_TILE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving clean duplicates and the input columns."""
    identity_col = unique_column_name(docs, "doc")
    contaminated = _find_contaminated_pairs(
        docs, benchmark, key, text, min_tile, threshold
    ).select(F.col("doc").alias(identity_col))
    return (
        docs.withColumn(identity_col, document_identity(key, text))
        .join(contaminated, identity_col, "left_anti")
        .drop(identity_col)
    )


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str,
    text: str,
    min_tile: int,
    threshold: float,
) -> DataFrame:
    """Return `doc`, `item`, `tiles` and `coverage` for each document-item pair that reaches the threshold."""
    if min_tile < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_tile must be at least 1, and threshold above 0 and at most 1"
        )
    tokenized = map_text_batches(
        F.col("text"), partial(_tokenize_items, length=min_tile), ITEM
    )
    items = (
        select_identity_and_text(benchmark, "item_id", "text")
        .distinct()
        .select("doc", tokenized.alias("parts"))
    )
    items = checkpoint(items.select(F.col("doc").alias("item"), "parts.*"))

    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    excerpt = map_text_batches(
        F.col("text"),
        lambda texts: _extract_candidate_excerpts(texts, bloom_filter.value, min_tile),
        EXCERPT,
    )
    excerpts = checkpoint(
        select_identity_and_text(docs, key, text)
        .select("doc", F.inline(excerpt))
        .dropDuplicates(["doc"])
    )

    doc_seeds = excerpts.select("doc", F.explode("seeds").alias("seed"))
    shared_seeds = join_lookup(
        doc_seeds,
        _select_discriminative_seeds(items, min_tile, threshold),
        ["seed"],
        "inner",
    )
    # Upper bound on coverage: each shared seed contributes at most `min_tile` tokens.
    max_coverage = (F.max("granted") + min_tile * F.count("*")) / F.max("length")
    pairs = (
        shared_seeds.groupBy("doc", "item")
        .agg(max_coverage.alias("reachable"))
        .filter(F.col("reachable") >= threshold)
    )
    item_tokens = items.select("item", F.col("tokens").alias("item_tokens"))
    pairs_with_tokens = join_lookup(
        checkpoint(pairs.select("doc", "item")), item_tokens, ["item"]
    ).join(excerpts, "doc")

    tiling_inputs = [
        F.col(name) for name in ("item_tokens", "tokens", "starts", "ends")
    ]
    tiles = map_rows(
        tiling_inputs, partial(_find_tile_spans, min_tile=min_tile), TILES
    ).alias("tiles")
    tiled_pairs = checkpoint(
        pairs_with_tokens.select(
            "doc", "item", F.size("item_tokens").alias("length"), tiles
        )
    )
    covered_tokens = F.aggregate(
        "tiles.tokens", F.lit(0).cast("long"), lambda acc, tokens: acc + tokens
    )
    scored_pairs = tiled_pairs.select(
        "doc", "item", "tiles", (covered_tokens / F.col("length")).alias("coverage")
    )
    return scored_pairs.filter(F.col("coverage") >= threshold)


def _select_discriminative_seeds(
    items: DataFrame, min_tile: int, threshold: float
) -> DataFrame:
    """Return each item's join seeds, its `length`, and `granted`, the number of tokens assumed to match.

    Many items share boilerplate, such as "which of the following", that would join each of them to every
    document containing it. An item's most frequent seeds are pruned as long as their combined coverage stays
    below the threshold, so any document that reaches it must also contain one of the remaining seeds.
    """
    item_seeds = items.select("item", F.posexplode("seeds").alias("place", "seed"))
    seeds_with_counts = join_lookup(
        item_seeds, item_seeds.groupBy("seed").agg(F.count("*").alias("uses")), ["seed"]
    )
    seeds_by_item = seeds_with_counts.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("place", "seed", "uses"))).alias("seeds")
    )
    length = F.size("seeds") + min_tile - 1
    token_frequencies = F.transform(
        F.sequence(F.lit(1), length),
        lambda position: F.array_max(
            F.slice(
                "seeds",
                F.greatest(position - min_tile + 1, F.lit(1)),
                F.least(position, F.lit(min_tile)),
            )["uses"]
        ),
    )
    ranked = seeds_by_item.select(
        "item",
        "seeds",
        length.alias("length"),
        F.sort_array(token_frequencies, asc=False).alias("by_use"),
    )
    frequency_cutoff = F.filter(
        "by_use", lambda _, rank: (rank + 1) / F.col("length") >= threshold
    )[0]
    with_cutoff = ranked.withColumn("most_uses", frequency_cutoff)
    with_assumed_matches = with_cutoff.withColumn(
        "granted", F.array_position("by_use", F.col("most_uses")) - 1
    )
    discriminative_seeds = F.filter(
        "seeds", lambda seed: seed["uses"] <= F.col("most_uses")
    )["seed"]
    return with_assumed_matches.select(
        "item", "length", "granted", F.explode(discriminative_seeds).alias("seed")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all seeds on the executors; the driver collects at most one row per cell."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    cells = np.zeros(min(MAX_FILTER_CELLS, 4 << seeds.count().bit_length()), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in FILTER_SHIFTS
    )
    cell_index = F.col("seed").bitwiseAND(len(cells) - 1).alias("cell")
    nonzero_cells = (
        seeds.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    bitmasks = reduce(
        np.bitwise_or,
        (np.uint64(1) << (seeds >> shift & 63) for shift in FILTER_SHIFTS),
    )
    return (
        bloom_filter[seeds.view(np.int64) & (len(bloom_filter) - 1)] & bitmasks
        == bitmasks
    )


def _hash_ngrams(words: WordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram of `length` words that does not cross a text boundary."""
    hashes = splitmix64(RollingHash(words.hashes).windows(length))
    text_indices = words.owners()
    ngram_starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[length - 1 :]
    )
    return ngram_starts, hashes[ngram_starts]


def _tokenize_items(texts: pa.StringArray, length: int) -> pa.StructArray:
    words = split_words(texts)
    ngram_starts, seeds = _hash_ngrams(words, length)
    return struct_array(
        tokens=list_array(words.offsets, words.hashes.view(np.int64)),
        seeds=list_array(
            np.searchsorted(ngram_starts, words.offsets), seeds.view(np.int64)
        ),
    )


def _extract_candidate_excerpts(
    texts: pa.StringArray, bloom_filter: np.ndarray, length: int
) -> list[list[dict]]:
    """Return at most one excerpt per text: the tokens of seeds that pass the Bloom filter, with 0 marking each gap."""
    words = split_words(texts)
    ngram_starts, seeds = _hash_ngrams(words, length)
    is_candidate = _might_contain(bloom_filter, seeds)
    ngram_starts = ngram_starts[is_candidate]
    seeds = seeds[is_candidate].view(np.int64)
    seed_offsets = np.searchsorted(ngram_starts, words.offsets)
    excerpts = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(seed_offsets)):
        seed_slice = slice(seed_offsets[row], seed_offsets[row + 1])
        token_indices = np.unique(ngram_starts[seed_slice, None] + np.arange(length))
        gaps = np.flatnonzero(np.diff(token_indices) > 1) + 1
        columns = {
            "tokens": words.hashes[token_indices].view(np.int64),
            "starts": (words.starts[token_indices] - words.text_starts[row]).astype(
                np.int32
            ),
            "ends": (words.ends[token_indices] - words.text_starts[row]).astype(
                np.int32
            ),
        }
        with_gap_markers = {
            name: np.insert(values, gaps, 0) for name, values in columns.items()
        }
        excerpts[row].append(
            {"seeds": np.unique(seeds[seed_slice]), **with_gap_markers}
        )
    return excerpts


def _find_tile_spans(
    item: list[int],
    tokens: list[int],
    starts: list[int],
    ends: list[int],
    min_tile: int,
) -> list:
    tiles = greedy_tiles(
        *(np.array(sequence, np.int64).view(np.uint64) for sequence in (item, tokens)),
        min_tile,
    )
    return sorted(
        (starts[position], ends[position + length - 1], length)
        for _, position, length in tiles
    )
