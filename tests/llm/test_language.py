"""Tests for the conditional random field (CRF) and CRF-based language identification."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    INTERNAL_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal
from tillwise.llm.crf import ChainBatch
from tillwise.llm.documents import load_corpus_table
from tillwise.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tillwise.llm.queries import predicted_languages

LABELLED_DOCS = [
    (seed, generate_text(seed, 80, lang), lang)
    for lang in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark,
            [*LABELLED_DOCS, (1, None, "aa"), (2, "123", "bb"), (3, "unlabelled")],
        )
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 10, 1, 3])
    potentials = rng.random((lengths.sum(), 2))
    transitions = rng.normal(size=(2, 2))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *lengths.cumsum()]):
        paths = [np.array(path, int) for path in product(range(2), repeat=end - start)]
        indices = np.arange(start, end)
        weights = np.array(
            [
                potentials[indices, p].prod() * np.exp(transitions[p[:-1], p[1:]].sum())
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    chains = ChainBatch(potentials, transitions, lengths)
    assert chains.marginals() == pytest.approx(marginals)
    assert chains.expected_transitions() == pytest.approx(transition_counts)


def test_long_chain_of_alternating_labels_does_not_underflow():
    potentials = np.tile(np.eye(2), (10_000, 1))
    assert ChainBatch(
        potentials, 100 * np.eye(2), np.array([20_000])
    ).marginals() == pytest.approx(potentials)


def test_self_transitions_have_highest_learned_weights(model):
    assert model.languages == list(SYLLABLES)
    assert (model.field.transitions.argmax(axis=1) == np.arange(3)).all()


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    segments = [
        ("aa", generate_text(100, 30, "aa")),
        ("cc", generate_text(101, 10, "cc")),
        ("bb", generate_text(102, 20, "bb").upper()),
    ]
    text = "😀 " + ", 42 ".join(segment for _, segment in segments)
    [row] = identify_language(documents(spark, [(1, text)]), model).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == segments
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.5, abs=0.02))


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_rows(
        generate_text(1, 5_000, "aa") + " " + generate_text(2, 15_000, "cc")
    )
    result_df = identify_language(
        documents(spark, rows, *INTERNAL_COLUMN_NAMES, "score", "LANG_PRED"), model
    )
    result_rows = result_df.collect()
    assert_rows_equal([(row.doc_id, row.text) for row in result_rows], rows)
    assert_extra_columns_preserved(result_df, result_rows)
    for row in result_rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert (
            1 / 3 <= row.score <= 1
            if has_letter
            else (row.score, row.lang_spans) == (0, [])
        )
    assert {
        (row.lang_pred, round(row.score, 2))
        for row in result_rows
        if row.text == rows[10][1]
    } == {("cc", 0.75)}
    assert identify_language(documents(spark, []), model).collect() == []


def test_drops_texts_without_letters_or_dominant_language(spark, model):
    multilingual_text = " ".join(generate_text(7, 20, lang) for lang in SYLLABLES)
    docs = documents(
        spark,
        [(1, generate_text(200, 20)), (2, multilingual_text), (3, "1 + 1"), (4, None)],
    )
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        1
    ]


def test_identifies_language_of_boilerplate_shared_across_labels(spark):
    footer = generate_text(300, 60, "cc")
    docs = documents(
        spark,
        [
            (doc_id, f"{text[:200]} {footer}", lang)
            for doc_id, text, lang in LABELLED_DOCS
        ],
    )
    [row] = identify_language(
        documents(spark, [(1, footer)]), train_language_model(docs)
    ).collect()
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(1, abs=0.02))


def test_predicts_undetermined_without_labels_and_enforces_max_languages(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    result_df = identify_language(docs, train_language_model(docs))
    assert_rows_equal(
        result_df.select("doc_id", "lang_pred", "score"),
        [(1, "und", 1.0), (2, "und", 0.0)],
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(documents(spark, LABELLED_DOCS), max_languages=2)


def test_sampling_and_training_are_independent_of_row_order(spark):
    input_dfs = documents(spark, LABELLED_DOCS), documents(
        spark, LABELLED_DOCS[::-1]
    ).repartition(5)
    original_crf, reordered_crf = (
        train_language_model(df, rows_per_language=10).field for df in input_dfs
    )
    assert np.array_equal(original_crf.weights, reordered_crf.weights)


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = load_corpus_table(spark, medium_dir, "documents")
    predictions_df = predicted_languages(spark, medium_dir)
    joined_df = docs.join(predictions_df, "doc_id")
    assert (
        joined_df.filter("held_out")
        .select(F.avg(F.expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.97
    )
    mislabelled_df = joined_df.withColumn(
        "lang", F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.select(docs.columns).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        predicted_languages(spark, str(tmp_path)), map(tuple, predictions_df.collect())
    )
