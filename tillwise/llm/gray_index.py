"""Link 64-bit fingerprints within a small Hamming distance using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order differ in few bits. Each index node covers a range of consecutive
fingerprints and stores their common bits as a mask and a pattern. The search accumulates the Hamming distance
between patterns as it descends and prunes a subtree once it exceeds the threshold (Tang et al., 2015).

To distribute the work, the bits are split into blocks. Similar fingerprints match exactly on some combination
of blocks (a blocking mask), so one index is built per mask, sorted by the masked bits first. Each index is split
into bounded-size pages, and a task processes at most two pages at a time, however skewed the fingerprints are.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import array_literal
from tillwise.llm.components import EDGE_SCHEMA, UnionFind
from tillwise.runtime import checkpoint

PAGE_SIZE = 8192
FAN_OUT = 4
# Maximum number of node pairs expanded per search step.
MAX_FRONTIER_SIZE = 8192
# Target fingerprints per bucket. The block count grows until this is met or the mask limit would be exceeded.
BUCKET_SIZE = 256
MAX_BLOCKING_MASKS = 128

PAGE_SCHEMA = "choice long, head long, buckets array<long>, mask long, pattern long, members binary"


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`high`, `low`) between the distinct values of `fingerprint`.

    The edges give the same connected components as all pairs within Hamming distance `max_distance`. Only a
    spanning forest is emitted per page pair, which avoids listing every pair in a cluster of near-duplicates.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    blocking_masks = array_literal(
        build_blocking_masks(fingerprints.count(), max_distance)
    )
    ranked = fingerprints.select("fingerprint", F.col("fingerprint").alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    sort_keys = ["choice", F.col("fingerprint").bitwiseAND(F.col("choice")), "rank"]
    entries = (
        ranked.withColumn("choice", F.explode(blocking_masks))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    pages = checkpoint(
        entries.drop("rank").mapInArrow(
            partial(_build_pages, page_size=page_size), PAGE_SCHEMA
        )
    )

    def select_members(side: str) -> DataFrame:
        return pages.select(
            "choice",
            F.col("head").alias(side),
            F.col("members").alias(f"{side}_members"),
        )

    page_pairs = _find_candidate_page_pairs(pages, max_distance)
    pairs_with_members = page_pairs.join(
        select_members("left"), ["choice", "left"]
    ).join(select_members("right"), ["choice", "right"])
    return pairs_with_members.mapInArrow(
        partial(_search_pages, max_distance=max_distance), EDGE_SCHEMA
    )


def build_blocking_masks(num_fingerprints: int, max_distance: int) -> np.ndarray:
    """Return bit masks such that any two values within `max_distance` bits are equal under at least one mask.

    `num_fingerprints` determines how selective the masks are, which affects performance but not which values link.
    """
    masks = []
    for num_blocks in range(max_distance + 1, 65):
        blocks = [
            sum(1 << bit for bit in range(first_bit, 64, num_blocks))
            for first_bit in range(num_blocks)
        ]
        candidate_masks = [
            sum(subset) for subset in combinations(blocks, num_blocks - max_distance)
        ]
        if len(candidate_masks) > MAX_BLOCKING_MASKS:
            break
        masks = candidate_masks
        if num_fingerprints <= BUCKET_SIZE << min(mask.bit_count() for mask in masks):
            break
    return np.array(masks, np.uint64).view(np.int64)


def _build_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted entries into pages, each keyed by its first fingerprint and summarized by its root node."""
    for batch in batches:
        blocking_masks = batch["choice"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        boundaries = {
            *range(0, len(batch), page_size),
            *(np.flatnonzero(np.diff(blocking_masks)) + 1),
            len(batch),
        }
        for start, end in pairwise(sorted(boundaries)):
            members = fingerprints[start:end]
            masks, patterns = _build_tree_levels(members, _tree_depth(len(members)))[0]
            page = {
                "choice": [blocking_masks[start]],
                "head": members[:1],
                "buckets": [members[[0, -1]] & blocking_masks[start]],
            }
            yield pa.record_batch(
                {
                    **page,
                    "mask": masks,
                    "pattern": patterns,
                    "members": [members.tobytes()],
                }
            )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Self-join pages on their first and last buckets, keeping self-pairs and pairs with roots within `max_distance`."""

    def select_roots(side: str) -> DataFrame:
        bucket = F.explode(F.array_distinct("buckets")).alias("bucket")
        return pages.select(
            "choice", bucket, F.struct("head", "mask", "pattern").alias(side)
        )

    root_distance = F.expr(
        "bit_count((one.pattern ^ other.pattern) & one.mask & other.mask)"
    )
    is_candidate = (F.col("one.head") <= F.col("other.head")) & (
        root_distance <= max_distance
    )
    candidates = (
        select_roots("one")
        .join(select_roots("other"), ["choice", "bucket"])
        .filter(is_candidate)
    )
    return candidates.select(
        "choice", F.col("one.head").alias("left"), F.col("other.head").alias("right")
    ).distinct()


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocking_mask, *pages in zip(
            batch["choice"].to_pylist(), batch["left_members"], batch["right_members"]
        ):
            left, right = (np.frombuffer(page.as_py(), np.int64) for page in pages)
            forest = UnionFind(np.concatenate([left, right]))
            for left_idx, right_idx in _find_pairs_within_distance(
                left, right, blocking_mask, max_distance
            ):
                forest.join(left_idx, len(left) + right_idx)
            yield forest.links()


def _tree_depth(size: int) -> int:
    return next(depth for depth in range(1, 64) if FAN_OUT**depth >= size)


def _build_tree_levels(
    fingerprints: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the node masks and patterns for each level, from the root down to the leaf fingerprints."""
    levels = []
    and_bits = fingerprints
    or_bits = fingerprints
    for _ in range(depth + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        group_starts = np.arange(0, len(and_bits), FAN_OUT)
        and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
        or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
    return levels[::-1]


def _find_pairs_within_distance(
    left: np.ndarray, right: np.ndarray, blocking_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs that match under `blocking_mask` and are within `max_distance`.

    The trees of both pages are traversed together. Each node pair tracks the bits compared so far and the
    Hamming distance over them; its children add only the distance over newly comparable bits.
    """
    depth = _tree_depth(max(len(left), len(right)))
    left_levels = _build_tree_levels(left, depth)
    right_levels = _build_tree_levels(right, depth)
    same_page = left[0] == right[0]
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(1, np.zeros((4, 1), np.int64))]
    while stack:
        level, parents = stack.pop()
        left_idx, right_idx, compared_bits, distance = parents[:, :, None]
        left_idx = left_idx * FAN_OUT + left_child
        right_idx = right_idx * FAN_OUT + right_child
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_levels[level],
            right_levels[level],
        )
        common_mask = left_masks.take(left_idx, mode="clip") & right_masks.take(
            right_idx, mode="clip"
        )
        new_diff_bits = (
            (
                left_patterns.take(left_idx, mode="clip")
                ^ right_patterns.take(right_idx, mode="clip")
            )
            & common_mask
            & ~compared_bits
        )
        distance = distance + np.bitwise_count(new_diff_bits.view(np.uint64))
        is_candidate = (
            (distance <= max_distance)
            & (new_diff_bits & blocking_mask == 0)
            & (left_idx < len(left_masks))
            & (right_idx < len(right_masks))
        )
        if same_page:
            is_candidate &= left_idx <= right_idx
        children = np.stack(
            [
                left_idx[is_candidate],
                right_idx[is_candidate],
                common_mask[is_candidate],
                distance[is_candidate],
            ]
        )
        if level == depth:
            yield children[0], children[1]
        else:
            stack += [
                (level + 1, children[:, start : start + MAX_FRONTIER_SIZE])
                for start in range(0, children.shape[1], MAX_FRONTIER_SIZE)
            ]
