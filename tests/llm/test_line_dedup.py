"""Tests for removing duplicate runs of lines."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import query_duckdb, assert_rows_equal
from tillwise.llm.line_dedup import drop_duplicate_lines, winnow
from tillwise.llm.queries import deduplicated_lines


def test_removes_later_duplicate_runs_and_keeps_short_ones(spark):
    passage = generate_text(1, 50)
    texts = [
        "a\nb\nc\nd\n" + passage,
        "x\n a\n\nb\r\nc\nd\n\ny",
        "a\nb\nz\nc\nd",
        f"p\n{passage}\nq",
    ]
    texts.append("k\nl\nm\nk\nl\nm")
    result_rows = (
        drop_duplicate_lines(documents(spark, list(enumerate(texts))[::-1]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result_rows] == [
        texts[0],
        "x\n\ny",
        texts[2],
        "p\nq",
        "k\nl\nm",
    ]
    assert [list(map(tuple, row.removed)) for row in result_rows] == [
        [],
        [(1, 5)],
        [],
        [(1, 1)],
        [(3, 5)],
    ]


def test_winnowing_covers_every_window_at_expected_density():
    hashes = random.Random(0).sample(range(10**9), 3000)
    selected = winnow(hashes, [1] * 3000, min_lines=9, min_words=1000)
    assert all(selected.keys() & range(start, start + 9) for start in range(2992))
    assert len(selected) == pytest.approx(3000 * 2 / 10, rel=0.1)


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (1, 50), (5, 12), (4, 1000)])
def test_matches_brute_force_with_skewed_line_frequencies(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        "",
        "hot",
        "hot",
        "hot",
        " hot ",
        *(generate_text(seed, 1 + seed**2) for seed in range(9)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(150)]
    result_df = drop_duplicate_lines(
        documents(spark, list(enumerate(texts))),
        min_lines=min_lines,
        min_words=min_words,
    )
    expected = brute_force.remove_duplicate_line_runs(texts, min_lines, min_words)
    assert_rows_equal(result_df.select("doc_id", "text"), enumerate(expected))


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows("r\ns\nt"),
        (None, "r\ns\nt"),
        (99, "same\n" * 20_000 + "end"),
    ]
    result_df = drop_duplicate_lines(
        documents(spark, rows, *INTERNAL_COLUMN_NAMES, "removed")
    )
    result_rows = result_df.collect()
    assert_extra_columns_preserved(result_df, result_rows)
    assert_rows_equal(
        [(row.doc_id, row.text) for row in result_rows],
        [*rows[:-2], (None, ""), (99, "same\nend")],
    )
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_keeps_shared_run_once_across_texts_with_same_key(table):
    pages_df = table(
        "url string, `page.body` string", ("u", "1\n2\n3\nx"), ("u", "1\n2\n3\ny")
    )
    result_df = drop_duplicate_lines(pages_df, key="url", text="page.body")
    assert sorted(len(row["page.body"]) for row in result_df.collect()) == [1, 7]


def test_report_matches_brute_force(spark, medium_dir):
    doc_ids, texts = zip(
        *query_duckdb(
            f"SELECT doc_id, text FROM '{medium_dir}/documents.parquet' ORDER BY 1",
            medium_dir,
        )
    )
    expected = brute_force.remove_duplicate_line_runs(texts, 3, 50)
    assert list(texts) != expected
    assert_rows_equal(
        deduplicated_lines(spark, medium_dir).select("doc_id", "text"),
        zip(doc_ids, expected),
    )
