"""Tests for cookbook entries that have no SQL equivalent."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import query_duckdb, assert_matches_sql, assert_rows_equal
from tillwise.plans.cookbook import clusters, features, models, summaries
from tillwise.plans.credit.sql import NUMERIC_COLUMNS
from tillwise.plans.digits.sql import VALID_IMAGES
from tillwise.plans.sql_text import expand_template
from tillwise.plans.survey.questionnaire import USAGE_COLS
from tillwise.plans.survey.sql import PARSED_LINES


@pytest.fixture
def usage(small_dir) -> np.ndarray:
    """Return each respondent's standardized mean usage, ordered by respondent ID."""
    means_sql = f"""
    SELECT {expand_template("avg(@) FILTER (isfinite(@))", USAGE_COLS)} FROM survey_responses
    WHERE respondent_id IS NOT NULL GROUP BY respondent_id ORDER BY respondent_id
    """
    values = np.array(query_duckdb(means_sql, small_dir), float)
    return np.nan_to_num(
        (values - np.nanmean(values, axis=0)) / np.nanstd(values, axis=0, ddof=1)
    )


def test_answer_columns(spark, data_dir):
    counts = Counter(
        query_duckdb(
            "SELECT respondent_id, p1 FROM survey_responses WHERE respondent_id IS NOT NULL",
            data_dir,
        )
    )
    levels = sorted({level for _, level in counts} - {None})
    expected = {
        (respondent_id, *(counts[respondent_id, level] for level in levels))
        for respondent_id, _ in counts
    }
    assert_rows_equal(summaries.answer_columns(spark, data_dir), expected)


def test_crosstab_counts_every_loan(spark, data_dir):
    loan_counts = Counter(
        query_duckdb("SELECT anomes, defaulted FROM loan_outcomes", data_dir)
    )
    outcomes = sorted({outcome for _, outcome in loan_counts}, key=str)
    actual = summaries.outcomes_by_month(spark, data_dir).collect()
    assert sum(sum(row[1:]) for row in actual) == loan_counts.total()
    assert_rows_equal(
        map(tuple, actual),
        {
            (month, *(loan_counts[month, outcome] for outcome in outcomes))
            for month, _ in loan_counts
        },
    )


def test_occupation_indicators(spark, data_dir):
    levels = sorted(
        query_duckdb(
            "SELECT DISTINCT coalesce(categorica2, 'NA') FROM credit_train", data_dir
        )
    )
    rows = query_duckdb(
        "SELECT row_id, coalesce(categorica2, 'NA') FROM credit_test", data_dir
    )
    expected = [
        (row_id, *(int(value == level) for (level,) in levels))
        for row_id, value in rows
    ]
    assert_rows_equal(features.occupation_indicators(spark, data_dir), expected)


def test_varying_test_columns(spark, data_dir):
    [distinct_counts] = query_duckdb(
        f"SELECT {expand_template('count(DISTINCT @) FILTER (isfinite(@))', NUMERIC_COLUMNS)} FROM credit_train",
        data_dir,
    )
    constant_cols = ", ".join(
        name for name, count in zip(NUMERIC_COLUMNS, distinct_counts) if count < 2
    )
    expected_sql = f"SELECT * EXCLUDE ({constant_cols}) FROM credit_test"
    assert_matches_sql(
        features.varying_test_columns(spark, data_dir), expected_sql, data_dir
    )


def test_usage_map(spark, small_dir, usage):
    actual = np.array(sorted(clusters.usage_map(spark, small_dir).collect()))[:, 1:]
    np.testing.assert_allclose(
        np.abs(actual),
        np.abs(brute_force.classical_scaling(usage)[1][:, :3]),
        atol=1e-8,
    )


def test_usage_segments(spark, small_dir, usage):
    _, labels, distances = np.array(
        sorted(clusters.usage_segments(spark, small_dir).collect())
    ).T
    cost = sum(
        usage[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
        for cluster in range(1, 6)
    )
    assert distances.sum() == pytest.approx(cost)
    assert cost <= 1.02 * brute_force.best_kmeans_cost(usage, 5)


def test_second_wave_elbow(spark, small_dir):
    curve = sorted(clusters.second_wave_elbow(spark, small_dir).collect())
    assert [(curve[0].respondents,)] == query_duckdb(
        f"SELECT count(DISTINCT respondent_id) FROM ({PARSED_LINES})", small_dir
    )
    assert [row.wss for row in curve] == sorted(
        (row.wss for row in curve), reverse=True
    )


def test_reloaded_model_scores(spark, medium_dir):
    scores = (
        models.reloaded_model_scores(spark, medium_dir)
        .select("defaulted", "prev_prob")
        .collect()
    )
    assert brute_force.roc_auc(scores) > 0.75


def test_even_classes_sensitivity(spark, medium_dir):
    [grade] = (
        models.even_classes_sensitivity(spark, medium_dir)
        .filter("variavel = 'var_grade'")
        .collect()
    )
    assert grade.prob_sup > grade.prob_inf


def test_even_classes_history(spark, medium_dir):
    history = sorted(models.even_classes_history(spark, medium_dir).collect())
    [(num_defaulted,)] = query_duckdb(
        "SELECT count(*) FROM credit_train WHERE defaulted = 1", medium_dir
    )
    assert history[0].rows == pytest.approx(2 * num_defaulted, rel=0.2)
    assert len(history) == 100
    assert history[-1].loss < history[0].loss


def test_trained_reader_confusion(spark, medium_dir):
    confusion_matrix = np.array(
        sorted(models.trained_reader_confusion(spark, medium_dir).collect())
    )[:, 1:]
    assert confusion_matrix.trace() / confusion_matrix.sum() > 0.5


def test_training_image_predictions(spark, awkward_dir):
    layers = brute_force.load_layers(awkward_dir, "digit")
    expected = []
    for image_id, digit, pixels in query_duckdb(
        f"SELECT image_id, digit, pixels {VALID_IMAGES} AND split = 'train'",
        awkward_dir,
    ):
        probabilities = brute_force.predict_digit_probabilities(layers, pixels)
        expected.append(
            (image_id, digit, int(probabilities.argmax()), probabilities.max())
        )
    assert_rows_equal(models.training_image_predictions(spark, awkward_dir), expected)
