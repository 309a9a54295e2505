"""Tests for credential scanning. All keys, passwords and hosts in this file are fake."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
)
from tests.support import query_duckdb, assert_rows_equal, get_executed_plan
from tillwise.llm.credentials import find_credentials
from tillwise.llm.queries import leaked_credentials

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "madeUp0Secret/ForThis1Test+OnlyNot2Real"
LINKING_CASES = {
    f"the build id is {FAKE_SECRET}": [],
    "user = alice, see https://example.com/docs": [],
    f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": ["access", "opaque"],
    f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": ["access"],
    f"[one]\nuser = alice\n[two]\n{FAKE_SECRET}": [],
    f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET}": ["access", "opaque"],
    f"{FAKE_SECRET}{' ' * 201}{FAKE_ACCESS_KEY}": ["access"],
    "host=db.example.com;uid=alice;pwd=n0t!real": ["host", "login", "passcode"],
    "😀 postgres://alice:madeup@db.example.com:5432/sales": ["userinfo", "host"],
    f"https://example.com/watch?v={FAKE_SECRET}": [],
    "curl https://api.example.com/v1 token: abcdef123": ["url", "assign"],
}


def test_weak_matches_require_nearby_partner_in_same_scope(spark):
    result_rows = find_credentials(
        documents(spark, list(enumerate(LINKING_CASES)))
    ).collect()
    assert {
        row.text: [span.kind for span in row.credentials] for row in result_rows
    } == LINKING_CASES
    [pair] = (
        row.credentials
        for row in result_rows
        if row.text == f"{FAKE_ACCESS_KEY} {FAKE_SECRET}"
    )
    assert list(map(tuple, pair)) == [
        ("access", 0, 20, "identifier", 21),
        ("opaque", 21, 60, "secret", 0),
    ]


def test_equidistant_partners_resolve_to_earlier_match(spark):
    [row] = find_credentials(
        documents(spark, [(1, f"{FAKE_ACCESS_KEY} {FAKE_SECRET} {FAKE_ACCESS_KEY}")])
    ).collect()
    assert [span.partner for span in row.credentials] == [21, 0, 21]


def test_strong_patterns_match_brute_force_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "A1B2C3D4",
        "\n",
        "é😀",
    ]
    fragments += ["0123456789ab", "abc", "token=token: abcdefg"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    rows = make_edge_case_rows(*texts, f"{FAKE_ACCESS_KEY} secret={'f' * 30} " * 3000)
    result_df = find_credentials(
        documents(spark, rows, *INTERNAL_COLUMN_NAMES, "credentials")
    )
    result_rows = result_df.collect()
    assert_rows_equal([(row.doc_id, row.text) for row in result_rows], rows)
    assert_extra_columns_preserved(result_df, result_rows)
    for row in result_rows:
        strong_spans = [
            tuple(span)[:3]
            for span in row.credentials
            if span.kind in brute_force.CREDENTIAL_RULES
        ]
        assert strong_spans == brute_force.spans(brute_force.CREDENTIAL_RULES, row.text)


def test_handles_empty_input_and_rejects_zero_reach(spark):
    assert find_credentials(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="reach"):
        find_credentials(documents(spark, []), reach=0)


def test_report_matches_brute_force_without_python_udfs(spark, medium_dir):
    report_df = leaked_credentials(spark, medium_dir)
    doc_rows = query_duckdb(
        f"SELECT doc_id, text FROM '{medium_dir}/documents.parquet'", medium_dir
    )
    expected = [
        (doc_id, *brute_force.summarize_spans(brute_force.CREDENTIAL_RULES, text))
        for doc_id, text in doc_rows
    ]
    assert_rows_equal([row[:5] for row in report_df.collect()], expected)
    assert not any(
        node in get_executed_plan(report_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
