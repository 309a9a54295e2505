"""Test ROC, AUC, KS and cutoffs against hand-computed values, MLlib and documented approximation error bounds."""

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.support import query_duckdb, assert_rows_equal, collect_sorted_rows
from tillwise.operators import discrimination
from tillwise.plans.scores import queries, sql
from tillwise.plans.scores.loans import LABEL_COL, SCORE_COL, export_risk_ranking
from tillwise.sources.store import VersionedTable
from tillwise.sources.tables import load_table


@pytest.fixture
def scored(table):
    labels = [1, 0, 1, 0, 1, 0, 0, 0]
    scores = [0.9, 0.8, 0.8, 0.4, 0.12, 0.12, 0.05, 0.0]
    return table(
        "y int, p double",
        *zip(labels, scores),
        (None, 0.5),
        (9, 0.5),
        (1, None),
        (0, float("nan")),
    )


def test_tied_scores_share_roc_point_and_get_half_weight_in_auc(scored):
    curve_df = discrimination.roc_curve(scored, "y", "p").select("point", "tp", "fp")
    assert_rows_equal(
        curve_df,
        [(0, 0, 0), (1, 1, 0), (2, 2, 1), (3, 2, 2), (4, 3, 3), (5, 3, 4), (6, 3, 5)],
    )
    assert_rows_equal(
        discrimination.compute_score_metrics(scored, "y", "p").select("auc", "ks"),
        [(0.8, 7 / 15)],
    )


def test_ks_is_one_sided_and_ks_distance_is_two_sided(scored):
    inverted_metrics_df = discrimination.compute_score_metrics(
        scored.withColumn("p", -F.col("p")), "y", "p"
    )
    assert_rows_equal(
        inverted_metrics_df.select("auc", "ks", "ks_distance"), [(0.2, 0.0, 7 / 15)]
    )


def test_auc_and_ks_are_null_for_single_class(scored):
    metrics_df = discrimination.compute_score_metrics(scored.filter("y = 0"), "y", "p")
    assert_rows_equal(
        metrics_df.select("bad", "good", "auc", "ks"), [(0, 5, None, None)]
    )


def test_auc_matches_mllib(spark, medium_dir):
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=SCORE_COL, labelCol=LABEL_COL, numBins=0
    )
    expected = evaluator.evaluate(queries.load_outcomes(spark, medium_dir))
    assert queries.score_auc_ks(spark, medium_dir).first().auc == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize(
    "score", ["u", "pow(u, 40)", "if(u < 0.9, 0.12, u)", "floor(u * 3) / 3"]
)
def test_approximate_auc_and_ks_are_within_error_bounds(spark, score):
    df = (
        spark.range(150_000)
        .selectExpr("rand(1) AS u")
        .selectExpr("int(rand(2) < u * u) AS y", f"{score} AS p")
    )
    exact_df = discrimination.compute_score_metrics(df, "y", "p").select(
        "bad", "good", "auc", "ks"
    )
    assert_rows_equal(
        discrimination.approximate_auc_ks(df, "y", "p"),
        collect_sorted_rows(exact_df),
        tolerance=0.002,
    )


def test_approximate_report_matches_exact_sql_within_tolerance(spark, data_dir):
    assert_rows_equal(
        queries.score_auc_ks_approx(spark, data_dir),
        query_duckdb(sql.SCORE_AUC_KS, data_dir),
        tolerance=0.002,
    )


def test_exported_ranking_is_sorted_across_part_files(
    spark, small_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranking_df = export_risk_ranking(
        load_table(spark, small_dir, "loan_outcomes"), str(tmp_path)
    )
    files = sorted(
        Path(VersionedTable(spark, str(tmp_path)).latest().path).glob("part-*")
    )
    exported_ranks = [
        int(row["ranking"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert exported_ranks == list(range(1, ranking_df.count() + 1))
