"""Tests for greedy string tiling and benchmark contamination detection. The benchmark items are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import query_duckdb, assert_rows_equal
from tillwise.llm import decontamination
from tillwise.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from tillwise.llm.documents import SCHEMAS
from tillwise.llm.queries import benchmark_leaks
from tillwise.llm.tiling import greedy_tiles
from tillwise.llm.words import RollingHash

TOKENS = st.lists(st.integers(0, 2), max_size=30)
BENCHMARK_ITEM = generate_text(1, 30, "bb").split()


@settings(max_examples=500, deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, document, min_length):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(document, np.uint64), min_length
    )
    assert tiles == brute_force.greedy_string_tiling(item, document, min_length)


def test_hash_collisions_do_not_produce_tiles():
    # The Thue-Morse sequence and its complement differ everywhere but collide under any polynomial hash modulo 2 ** 64.
    item = np.array([i.bit_count() % 2 for i in range(1024)], np.uint64)
    assert RollingHash(item).windows(1024) == RollingHash(1 - item).windows(1024)
    assert greedy_tiles(item, 1 - item, 1024) == []
    assert greedy_tiles(item, 1 - item, 5) == [(0, 512, 512), (512, 0, 512)]


def test_detects_reordered_and_reformatted_passage_with_spans(spark, table):
    parts = [
        " ".join(BENCHMARK_ITEM[20:]),
        "!! ".join(BENCHMARK_ITEM[:10]).upper(),
        "\n".join(BENCHMARK_ITEM[10:20]),
    ]
    text = f"😀 {parts[0]} {generate_text(2, 50)} {parts[1]}, filler: {parts[2]}."
    docs = documents(
        spark,
        [
            (1, text),
            (2, " ".join(BENCHMARK_ITEM[:14] * 5)),
            (3, " ".join(BENCHMARK_ITEM[::-1])),
        ],
    )
    [match] = find_benchmark_matches(
        docs, table(SCHEMAS["benchmark"], (7, " ".join(BENCHMARK_ITEM)))
    ).collect()
    assert match[:3] == (1, 7, 1.0)
    assert [text[tile.start : tile.end] for tile in match.tiles] == parts


@pytest.mark.parametrize(
    "threshold, filter_cells", [(0.5, 1 << 23), (0.2, 1), (0.9, 64)]
)
def test_no_false_negatives_with_shared_templates_or_saturated_filter(
    spark, table, monkeypatch, threshold, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(0)
    template = generate_text(0, 12, "cc")
    items = [
        f"{template} {generate_text(seed, rng.randint(0, 25), 'bb')} {'la ' * (seed % 3 * 6)}"
        for seed in range(15)
    ]

    def sample_fragment(words: list[str]) -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(3, 30)]) + rng.choice(
            ["", " gap"]
        )

    texts = [
        " ".join(sample_fragment(item.split()) for _ in range(3)) for item in items * 4
    ]
    pairs = product(enumerate(texts), enumerate(items))
    coverages = [
        (doc_id, item_id, brute_force.coverage(item, text))
        for (doc_id, text), (item_id, item) in pairs
    ]
    docs = documents(spark, list(enumerate(texts)))
    benchmark = table(SCHEMAS["benchmark"], *enumerate(items))
    matches_df = find_benchmark_matches(docs, benchmark, threshold=threshold).drop(
        "tiles"
    )
    assert_rows_equal(matches_df, [pair for pair in coverages if pair[2] >= threshold])


def test_handles_edge_case_rows_and_benchmark_items(spark, table):
    item = " ".join(BENCHMARK_ITEM)
    rows = make_edge_case_rows(
        "这是一个为测试编造的句子", generate_text(3, 30_000) + " " + item
    )
    items = [
        (5, item),
        (5, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (6, "x"),
        (8, "为测试编造的句子"),
    ]
    docs = documents(spark, rows, *INTERNAL_COLUMN_NAMES, "coverage", "item_id")
    benchmark = table(SCHEMAS["benchmark"], *items)
    result_df = flag_contamination(docs, benchmark)
    result_rows = result_df.collect()
    assert_rows_equal([(row.doc_id, row.text) for row in result_rows], rows)
    assert_extra_columns_preserved(result_df, result_rows)
    flagged_rows = [
        (row.doc_id, row.n_items, row.item_id, row.coverage)
        for row in result_rows
        if row.contaminated
    ]
    assert_rows_equal(flagged_rows, [(10, 1, 8, 1.0), (11, 3, 2, 1.0), (11, 3, 2, 1.0)])
    assert {
        (row.n_items, row.item_id, row.coverage)
        for row in result_rows
        if not row.contaminated
    } == {(0, None, 0.0)}
    clean_rows = [(row.doc_id, row.text) for row in result_rows if not row.contaminated]
    assert_rows_equal(
        drop_contaminated(docs, benchmark).select("doc_id", "text"), clean_rows
    )


def test_handles_empty_inputs(spark, table):
    assert (
        flag_contamination(
            documents(spark, []),
            table(SCHEMAS["benchmark"], (1, " ".join(BENCHMARK_ITEM))),
        ).collect()
        == []
    )
    [row] = flag_contamination(
        documents(spark, [(1, " ".join(BENCHMARK_ITEM))]), table(SCHEMAS["benchmark"])
    ).collect()
    assert not row.contaminated


def test_report_matches_brute_force(spark, small_dir):
    items = query_duckdb(f"SELECT text FROM '{small_dir}/benchmark.parquet'", small_dir)
    doc_rows = query_duckdb(
        f"SELECT doc_id, text FROM '{small_dir}/documents.parquet'", small_dir
    )
    max_coverages = [
        (doc_id, max(brute_force.coverage(item, text) for (item,) in items))
        for doc_id, text in doc_rows
    ]
    assert any(value >= 0.5 for _, value in max_coverages)
    report_df = benchmark_leaks(spark, small_dir).select(
        "doc_id", "contaminated", "coverage"
    )
    assert_rows_equal(
        report_df,
        [
            (doc_id, value >= 0.5, value * (value >= 0.5))
            for doc_id, value in max_coverages
        ],
    )
