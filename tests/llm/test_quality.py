"""Tests for the co-trained quality classifier. The low-quality texts are deliberately corrupted."""

import numpy as np
import pytest

from tests.brute_force import roc_auc
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal
from tillwise.llm.documents import load_corpus_table, stratified_sample
from tillwise.llm.quality import CoTrainingConfig, score_documents
from tillwise.llm.views import fit_calibration, sigmoid

LABELS_SCHEMA = "doc_id long, quality int"


def test_co_training_propagates_labels_between_views(spark, table):
    def make_group(start_id: int, lang: str, source: str) -> list[tuple]:
        return [
            (doc_id, generate_text(doc_id, 20 + doc_id % 40, lang), None, source)
            for doc_id in range(start_id, start_id + 100)
        ]

    # Only groups 1 and 2 are labeled. Group 3 shares its source with the low-quality group, group 4 its vocabulary.
    rows = (
        make_group(0, "aa", "library")
        + make_group(100, "bb", "farm")
        + make_group(200, "cc", "farm")
        + make_group(300, "bb", "mill")
    )
    rows = [
        (doc_id, text.replace(" ", "\t")[:150], *rest)
        for doc_id, text, *rest in rows + make_group(400, "aa", "library")
    ]
    docs = documents(spark, rows)
    labels = table(
        LABELS_SCHEMA, *((doc_id, int(doc_id < 100)) for doc_id in range(20, 180))
    )

    def compute_mean_scores(rounds: int) -> tuple[float, float]:
        scores = score_documents(
            docs, labels, metadata=["source"], settings=CoTrainingConfig(rounds=rounds)
        ).collect()
        unseen_vocab_score = np.mean(
            [row.content_score for row in scores if row.doc_id // 100 == 2]
        )
        return unseen_vocab_score, np.mean(
            [row.metadata_score for row in scores if row.doc_id // 100 == 3]
        )

    baseline = compute_mean_scores(rounds=0)
    co_trained = compute_mean_scores(rounds=2)
    assert all(
        after < 0.1 and after < before / 2
        for before, after in zip(baseline, co_trained)
    )


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=(20_000, 1)) * 4
    labels = rng.random(20_000) < sigmoid(0.5 * margins[:, 0] - 1)
    assert fit_calibration(margins, labels) == pytest.approx([0.5, -1], abs=0.05)


def test_stratified_sample_stays_bounded_with_many_duplicates(spark):
    df = spark.range(30_000).selectExpr(
        "id % 2 AS label", "xxhash64(least(id, 20000)) AS draw"
    )
    sizes = dict(
        stratified_sample(df, {0: 15_000, 1: 15_000}, {0: 300, 1: 30})
        .groupBy("label")
        .count()
        .collect()
    )
    assert 150 < sizes[0] <= 300 and 5 < sizes[1] < 50


def test_handles_edge_case_rows_and_labels(spark, table):
    clean_rows = [
        (doc_id, generate_text(doc_id, 60), "aa", "web", 300)
        for doc_id in range(100, 130)
    ]
    corrupted_rows = [
        (doc_id, "$$$ ".join(generate_text(doc_id, 60).split()), None, None, None)
        for doc_id in range(130, 160)
    ]
    label_rows = [(doc_id, int(doc_id < 130)) for doc_id in range(101, 159)]
    label_rows += [(101, 1), (102, 0), (None, 0), (3, None), (4, 9), (999, 1)]
    rows = [*make_edge_case_rows(), *clean_rows, *corrupted_rows]
    scores = score_documents(
        documents(spark, rows, *INTERNAL_COLUMN_NAMES, "quality", "keep"),
        table(LABELS_SCHEMA, *label_rows),
    ).collect()
    assert_rows_equal([row[:1] for row in scores], [row[:1] for row in rows])
    assert all(0 <= score <= 1 for row in scores for score in row[1:4])
    scores_by_id = {row.doc_id: row for row in scores}
    assert [scores_by_id[doc_id].quality_score for doc_id in range(3)] == [0, 0, 0]
    assert (
        scores_by_id[100].keep and scores_by_id[102].keep and not scores_by_id[159].keep
    )


@pytest.mark.parametrize("given, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, table, given, score):
    scores = score_documents(
        documents(spark, [(1, "one"), (2, "two"), (3, None)]),
        table(LABELS_SCHEMA, *given),
    )
    assert_rows_equal(
        scores.select("quality_score", "keep"),
        [(score, True), (score, True), (0.0, False)],
    )


def test_handles_one_example_per_class_and_empty_input(spark, table):
    labels = table(LABELS_SCHEMA, (1, 1), (2, 0))
    scores = score_documents(
        documents(spark, [(1, generate_text(1, 50)), (2, "$$$ " * 50)]), labels
    )
    assert_rows_equal(scores.select("doc_id", "keep"), [(1, True), (2, False)])
    assert score_documents(documents(spark, []), labels).collect() == []


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels = load_corpus_table(spark, medium_dir, "labels")
    scores = score_documents(
        load_corpus_table(spark, medium_dir, "documents"),
        labels.filter("doc_id % 2 = 0"),
    )
    held_out = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.keep == row.quality for row in held_out]) > 0.95
    assert np.mean([(row.quality_score - row.quality) ** 2 for row in held_out]) < 0.04
    for score_col in ("content_score", "metadata_score"):
        assert roc_auc([(row.quality, row[score_col]) for row in held_out]) > 0.85
