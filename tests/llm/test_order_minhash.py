"""Tests for Order MinHash fingerprints."""

import random
from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal
from tillwise.llm.order_minhash import (
    fingerprint_to_hex,
    minhash_similarity,
    with_order_minhash,
)


def compute_similarities(
    table, original: str, variants: list[str], **options
) -> list[float]:
    pairs = table(
        "one string, other string", *((original, variant) for variant in variants)
    )
    pairs = with_order_minhash(
        with_order_minhash(pairs, "one", "a", **options), "other", "b", **options
    )
    return [value for (value,) in pairs.select(minhash_similarity("a", "b")).collect()]


def collision_probability(left: str, right: str, kmer: int) -> float:
    """Return the probability that two occurrence-indexed k-mers from the union appear in both texts in the same order."""

    def get_kmer_positions(text: str) -> dict:
        counts, positions = Counter(), {}
        for i in range(len(text) - kmer + 1):
            counts[text[i : i + kmer]] += 1
            positions[text[i : i + kmer], counts[text[i : i + kmer]]] = i
        return positions

    left_pos = get_kmer_positions(left)
    right_pos = get_kmer_positions(right)
    concordant = sum(
        (left_pos[a] < left_pos[b]) == (right_pos[a] < right_pos[b])
        for a, b in combinations(left_pos.keys() & right_pos.keys(), 2)
    )
    return concordant / comb(len(left_pos.keys() | right_pos.keys()), 2)


def test_similarity_approximates_exact_collision_probability(table):
    text = generate_text(1, 80)
    variants = [
        text,
        text[200:] + text[:200],
        text + text,
        text[:300] + generate_text(2, 30),
        generate_text(3, 80),
    ]
    expected = [collision_probability(text, variant, 8) for variant in variants]
    assert compute_similarities(
        table, text, variants, components=4096
    ) == pytest.approx(expected, abs=0.03)
    assert expected[1] < 0.6 and expected[2] < 0.3


def test_similarity_decreases_with_edit_count(table):
    text = generate_text(4, 600)
    rng = random.Random(0)
    positions = rng.sample(range(len(text)), 400)
    edited = [
        "".join("#" if i in positions[:n] else char for i, char in enumerate(text))
        for n in (0, 10, 50, 150, 400)
    ]
    similarities = compute_similarities(table, text, edited, components=512)
    assert similarities[0] == 1 and all(
        a > b for a, b in zip(similarities, similarities[1:])
    )


def test_end_of_long_text_affects_similarity(table):
    text = generate_text(5, 60_000)
    [similarity] = compute_similarities(
        table, text, [text[: len(text) * 2 // 3] + generate_text(6, 20_000, "bb")]
    )
    assert 0.05 < similarity < 0.6


def test_edge_case_fingerprints_match_only_for_equal_texts(spark):
    rows = make_edge_case_rows("y", "ab", "ba")
    result = with_order_minhash(
        documents(spark, rows, *INTERNAL_COLUMN_NAMES, "fingerprint")
    )
    actual = result.withColumn("digits", fingerprint_to_hex("fingerprint")).collect()
    assert_rows_equal([(row.doc_id, row.text) for row in actual], rows)
    assert_extra_columns_preserved(result, actual)
    texts = {row.text or "" for row in actual}
    assert (
        len({(row.text or "", row.digits) for row in actual})
        == len({row.digits for row in actual})
        == len(texts)
    )
    assert all(
        row.digits
        == "".join(f"{component % 2**32:08x}" for component in row.fingerprint)
        for row in actual
    )
    assert (
        with_order_minhash(documents(spark, [])).select(F.size("fingerprint")).collect()
        == []
    )
