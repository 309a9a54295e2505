"""Near-duplicate detection with SimHash: similar texts get 64-bit fingerprints with a small Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import unique_column_name
from tillwise.llm.batches import map_each_text
from tillwise.llm.components import connected_components
from tillwise.llm.documents import select_identity_and_text, document_identity
from tillwise.llm.gray_index import find_hamming_edges
from tillwise.operators.joins import join_lookup
from tillwise.runtime import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Matches the seed of Spark's `xxhash64`, so fingerprints can be reproduced in SQL.
HASH_SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint with the bits set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are weighted by frequency.
    Text with fewer than `shingle_words` words forms a single shingle, and text with no words returns 0.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `key`, `fingerprint` and `component_id` (the smallest key in the group) for each row.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`; the search is exact.

    Null, empty and blank texts get fingerprint 0, which is matched like any other. Long texts are not truncated.
    Rows with null or duplicate keys are grouped by their own text and all returned; `component_id` is null only
    if every key in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_group_representatives(
        docs, key, text, shingle_words, max_distance
    )
    return grouped.select(
        F.col("doc.key").alias(key),
        "fingerprint",
        F.col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns regardless of name.

    The row with the smallest key is kept, with nulls last. Ties, including duplicate rows, are broken by a
    content hash and never by row order. All texts with no words form one group.
    """
    grouped = _assign_group_representatives(
        docs, key, text, shingle_words, max_distance
    )
    doc_col = unique_column_name(docs, "doc")
    rank_col = unique_column_name(docs, "turn")
    representatives = grouped.select(F.col("leader").alias(doc_col)).distinct()
    tiebreaker = F.xxhash64(F.struct("*").dropFields(f"`{text}`").cast("string"))
    keyed_df = docs.select(
        "*", document_identity(key, text).alias(doc_col), tiebreaker.alias(rank_col)
    )
    deduped_df = keyed_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(doc_col).orderBy(rank_col))
    ).filter(F.col(rank_col) == 1)
    return deduped_df.join(representatives, doc_col, "left_semi").drop(
        doc_col, rank_col
    )


def _assign_group_representatives(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `doc`, `fingerprint` and `leader` (the smallest `doc` in the group) for each row.

    Fingerprints are deduplicated before the search, and the results are mapped back to all rows with salted joins.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = map_each_text(
        F.col("text"), partial(simhash, shingle_words=shingle_words), "long"
    )
    hashed_df = checkpoint(
        select_identity_and_text(docs, key, text).select(
            "doc", fingerprint.alias("fingerprint")
        )
    )
    nodes = checkpoint(hashed_df.groupBy("fingerprint").agg(F.min("doc").alias("doc")))
    roots = connected_components(
        find_hamming_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = nodes.join(roots, "fingerprint", "left")
    components = checkpoint(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = join_lookup(
        components.drop("doc"),
        components.groupBy("root").agg(F.min("doc").alias("leader")),
        ["root"],
    )
    return join_lookup(hashed_df, representatives.drop("root"), ["fingerprint"])
