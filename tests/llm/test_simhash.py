"""Tests for SimHash fingerprints, the Gray-order index and connected components."""

import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import query_duckdb, assert_rows_equal
from tillwise.llm.components import connected_components
from tillwise.llm.gray_index import build_blocking_masks, find_hamming_edges
from tillwise.llm.queries import near_duplicates
from tillwise.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)


def to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return to_int64(
        reduce(xor, (1 << bit for bit in rng.sample(range(64), num_bits)), value)
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    roots = brute_force.hamming_components(fingerprints, 4)
    min_id_by_root = {}
    for doc_id, value in sorted(
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ):
        min_id_by_root.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_single_shingle_hash_matches_spark_xxhash64(spark):
    assert (
        simhash("ÄB\tc\n d")
        == spark.range(1).select(F.xxhash64(F.lit("Äb c d"))).first()[0]
    )


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**10, 10**15])
@pytest.mark.parametrize("max_distance", [0, 4, 7])
def test_close_fingerprints_share_a_blocking_key_at_any_scale(
    fingerprints, max_distance
):
    masks = build_blocking_masks(fingerprints, max_distance)
    rng = random.Random(0)
    assert all(
        (masks & flip_random_bits(rng, 0, max_distance) == 0).any() for _ in range(2000)
    )


@pytest.mark.parametrize("max_distance, page_size", [(4, 8192), (4, 37), (2, 100)])
def test_index_components_match_all_pairs_comparison(table, max_distance, page_size):
    rng = random.Random(1)
    isolated = [to_int64(rng.getrandbits(64)) for _ in range(300)]
    cluster = [
        flip_random_bits(rng, isolated[0], rng.randint(1, 5)) for _ in range(700)
    ]
    chain = [0, -1, -(2**63), 2**63 - 1]
    for _ in range(200):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([2, 4, 4, 4, 5])))
    fingerprints = sorted({*isolated, *cluster, *chain})
    edges = find_hamming_edges(
        table("fingerprint long", *zip(fingerprints)), max_distance, page_size
    ).collect()
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.hamming_components(fingerprints, max_distance)


def test_dense_cluster_avoids_quadratic_edge_count(table):
    assert (
        find_hamming_edges(table("fingerprint long", *zip(range(2048))), 4).count()
        < 20 * 2048
    )


def test_components_of_path_and_star_graphs_across_small_batches(table, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    nodes = random.Random(2).sample(range(-5000, 5000), 900)
    pairs = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[201:800]),
    ]
    pairs += [*zip(nodes[800::2], nodes[801::2]), *pairs[:50]]
    edges = table("high long, low long", *((max(pair), min(pair)) for pair in pairs))
    assert dict(connected_components(edges).collect()) == brute_force.components(
        nodes, pairs
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 2000)
    rows = make_edge_case_rows(
        text, text.upper(), text + " tail", generate_text(2, 2000)
    )
    docs = documents(spark, rows, *INTERNAL_COLUMN_NAMES, "fingerprint", "component_id")
    expected = expected_groups(rows)
    assert_rows_equal(
        find_near_duplicate_groups(docs),
        [
            (doc_id, to_int64(value), component_id)
            for doc_id, value, component_id in expected
        ],
    )

    result = drop_near_duplicates(docs)
    actual = result.collect()
    assert result.columns == docs.columns
    assert_extra_columns_preserved(result, actual)
    assert_rows_equal(
        [(row.doc_id,) for row in actual],
        zip([0, 3, 4, 5, 6, 7, 8, 9, 10, 13, 13, None]),
    )


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "same text", lang) for lang in ("aa", "bb", "cc", None)]
    results = [
        drop_near_duplicates(documents(spark, ordered_rows)).collect()
        for ordered_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and len(results[0]) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_dir):
    expected = expected_groups(
        query_duckdb(
            f"SELECT doc_id, text FROM '{small_dir}/documents.parquet'", small_dir
        )
    )
    assert_rows_equal(
        near_duplicates(spark, small_dir),
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )
