"""Order MinHash: locality-sensitive fingerprints for edit distance.

Plain MinHash treats a text as a set, so it cannot distinguish a shuffled or padded copy from the original. Order
MinHash tags each k-mer with its occurrence number, and each fingerprint component hashes the few lowest-ranked
k-mers in the order they appear in the text (Marçais et al., 2019).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_each_text
from tillwise.llm.documents import sanitize_text
from tillwise.llm.words import RollingHash, code_points, splitmix64

# Hash values per block, sized to fit the CPU cache. Exceeded only when a single text has more k-mers than this.
BLOCK_CELLS = 1 << 16


def with_order_minhash(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    kmer_size: int = 8,
    tuple_size: int = 2,
    components: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Add an `output` column of `components` integers, each a hash of `tuple_size` k-mers of `kmer_size` characters.

    The fingerprint depends only on the text, so duplicate texts and rows get identical fingerprints. Null text is
    treated as empty, a text shorter than `kmer_size` is a single k-mer, and long texts are not truncated. Nulls
    elsewhere have no effect. Empty input returns empty output. An existing `output` column is overwritten.
    """
    if min(kmer_size, tuple_size, components) < 1:
        raise ValueError("kmer, tuple_size and components must be at least 1")
    multipliers = (
        splitmix64(np.arange(1, components + 1, dtype=np.uint64) + (seed << 32)).astype(
            np.uint32
        )
        | 1
    )

    def compute_fingerprint(doc_text: str) -> np.ndarray:
        kmer_hashes, positions, occurrence_hashes = _hash_kmer_occurrences(
            doc_text, kmer_size
        )
        min_indices = _lowest(
            occurrence_hashes, multipliers, min(tuple_size, len(occurrence_hashes))
        )
        in_text_order = np.take_along_axis(
            min_indices, positions[min_indices].argsort(axis=0), axis=0
        )
        hashes = multipliers.astype(np.uint64)
        for selected_hashes in kmer_hashes[in_text_order]:
            hashes = splitmix64(hashes + selected_hashes)
        return hashes.astype(np.int32)

    return docs.withColumn(
        output, map_each_text(sanitize_text(text), compute_fingerprint, "array<int>")
    )


def minhash_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching components between two fingerprints, from 0 to 1."""
    matches = F.filter(
        F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per component."""
    digits = F.transform(
        fingerprint,
        lambda component: F.substring(F.hex(component + F.lit(2**33)), -8, 8),
    )
    return F.lower(F.array_join(digits, ""))


def _hash_kmer_occurrences(
    text: str, kmer_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each k-mer's hash, its position, and a hash of the (k-mer, occurrence number) pair."""
    hashes = RollingHash(code_points(text)).windows(min(kmer_size, len(text)))
    indices = np.arange(len(hashes), dtype=np.uint64)
    sorted_keys = np.sort(hashes >> 32 << 32 | indices)
    kmer_hashes = sorted_keys >> 32
    group_starts = indices.copy()
    group_starts[1:][kmer_hashes[1:] == kmer_hashes[:-1]] = 0
    occurrences = indices - np.maximum.accumulate(group_starts)
    return (
        kmer_hashes,
        sorted_keys.astype(np.uint32),
        splitmix64(occurrences << 32 | kmer_hashes).astype(np.uint32),
    )


def _lowest(values: np.ndarray, multipliers: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` lowest `values` under each permutation, one column per multiplier."""
    min_indices = np.empty((count, len(multipliers)), np.intp)
    block_size = max(1, BLOCK_CELLS // len(values))
    for start in range(0, len(multipliers), block_size):
        ranks = multipliers[start : start + block_size, None] * values
        for row in min_indices:
            row[start : start + block_size] = argmins = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), argmins] = 2**32 - 1
    return min_indices
