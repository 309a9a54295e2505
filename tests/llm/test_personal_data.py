"""Tests for PII detection and masking. All addresses, numbers and names in this file are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.brute_force import PERSONAL_DATA_RULES
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
)
from tests.support import query_duckdb, assert_rows_equal
from tillwise.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    build_scanner,
)
from tillwise.llm.queries import personal_data_spans

PII_SCANNER = build_scanner()
TEXT_FRAGMENTS = [
    *"@@..  --+()019aZ_%é\n",
    "255",
    "256",
    "0001",
    "1.2.3",
    "b@c.d",
    "000000",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 (555) 010"]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_scanner_matches_reference_patterns(text):
    actual = [span for span in PII_SCANNER(text) if span[0] in PERSONAL_DATA_RULES]
    assert actual == brute_force.spans(PERSONAL_DATA_RULES, text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "😀 Write to Ann.Lee@Mail.example.com.",
            [("email", "Ann.Lee@Mail.example.com")],
        ),
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.2.3.4 is not retried", []),
        (
            "see HTTPS://example.org/~ann?id=7, then",
            [("url", "HTTPS://example.org/~ann?id=7")],
        ),
        ("http://localhost/x and http://", []),
        (
            "lives at 12B Old Madeup Street, in town",
            [("street", "12B Old Madeup Street")],
        ),
        ("3 new streets by the road", []),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        ("Account no. 12345-678, discount account 12", [("account", "12345-678")]),
        ("subaccount 1234567", []),
        ("CPF 123.456.789-09 and cpf 123.456.789-00", [("cpf", "123.456.789-09")]),
        ("SSN: 123-45-6789, ssn 000-12-3456", [("ssn", "123-45-6789")]),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in PII_SCANNER(text)
    ] == expected


@pytest.mark.parametrize(
    "unit",
    ["1", "a", "@", "1.", "1 ", "+1", "a.b@", "iban ", "http://", " road", "account 1"],
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert ("email", 0, 5) in PII_SCANNER("a@b.c " + unit * 50_000 + ".1.1.1")


def test_handles_edge_cases_and_preserves_columns(spark):
    rows = make_edge_case_rows("call +1 (555) 010-9999 or 10.0.0.1")
    result = find_personal_data(
        documents(spark, rows, *INTERNAL_COLUMN_NAMES, "personal_data")
    )
    actual = result.collect()
    assert_rows_equal([(row.doc_id, row.text) for row in actual], rows)
    assert_extra_columns_preserved(result, actual)
    assert all(
        list(map(tuple, row.personal_data))
        == brute_force.spans(PERSONAL_DATA_RULES, row.text)
        for row in actual
    )
    assert find_personal_data(documents(spark, [])).collect() == []


def test_masking_covers_overlapping_spans(spark):
    docs = documents(
        spark,
        [(1, "é ann@10.0.0.1 paid with 4111-1111-1111-1111."), (2, None), (3, "")],
    )
    assert_rows_equal(
        mask_personal_data(docs).select("text"),
        [("é [EMAIL] paid with [CARD].",), (None,), ("",)],
    )
    with pytest.raises(ValueError, match="kinds"):
        mask_personal_data(docs, kinds=["shoe size"])


def test_report_matches_brute_force(spark, medium_dir):
    texts = query_duckdb(
        f"SELECT doc_id, text FROM '{medium_dir}/documents.parquet'", medium_dir
    )
    expected = [
        (doc_id, *brute_force.summarize_spans(PERSONAL_DATA_RULES, text))
        for doc_id, text in texts
    ]
    assert_rows_equal(personal_data_spans(spark, medium_dir).drop("spans"), expected)
