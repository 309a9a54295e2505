"""Tests for credit reports that have no SQL equivalent, using held-out rows or brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import query_duckdb, assert_rows_equal, collect_sorted_rows
from tillwise.plans.credit import preparation, queries, sql
from tillwise.plans.credit.model import architecture
from tillwise.plans.credit.monitoring import build_calibration_table, upsert_scores


def test_applicant_features_are_independent_of_label_and_other_rows(spark, awkward_dir):
    train_df, test_df = queries.load_train_test(spark, awkward_dir)
    features = preparation.prepare_training_set(train_df).features
    baseline, modified = (
        dict(
            preparation.prepare_applicants(df, features)
            .select("row_id", "features")
            .collect()
        )
        for df in (
            test_df,
            test_df.filter("row_id < 50").withColumn("defaulted", F.lit(1)),
        )
    )
    assert modified
    assert all(baseline[row_id] == vector for row_id, vector in modified.items())


def test_upsert_scores_is_idempotent(spark, awkward_dir, tmp_path):
    model = queries.load_model(spark, awkward_dir)
    splits = queries.load_train_test(spark, awkward_dir)
    batches = list(zip(splits, ("train", "test")))
    snapshots = [
        collect_sorted_rows(upsert_scores(model, df, origin, str(tmp_path)))
        for df, origin in batches * 2
    ]
    assert snapshots[0] != snapshots[1] == snapshots[2] == snapshots[3]


def test_portfolio_sensitivity_matches_brute_force(spark, data_dir):
    inputs_sql = sql.build_network_inputs_sql(
        f"{sql.COMPLETE_ROWS} AND origin = 'test'"
    )
    vectors = np.array(
        [row[0] for row in query_duckdb(f"SELECT v FROM ({inputs_sql})", data_dir)]
    )
    layers = brute_force.load_layers(data_dir, "credit")
    expected = []
    for feature, slot in query_duckdb("SELECT feature, slot FROM net_inputs", data_dir):
        low, high = vectors.copy(), vectors.copy()
        low[:, slot], high[:, slot] = -1, 1
        low, high = (
            brute_force.predict_default_probability(layers, perturbed)
            for perturbed in (low, high)
        )
        expected.append(
            (feature, len(vectors), low.mean(), high.mean(), np.abs(high - low).mean())
        )
    assert_rows_equal(queries.credit_portfolio_sensitivity(spark, data_dir), expected)


def test_calibration_bands_match_hand_computed_values(table):
    scored_df = table(
        "defaulted int, prev_prob double",
        (0, 0.0),
        (1, 0.25),
        (0, 1.0),
        (9, 0.5),
        (None, 0.5),
    )
    expected = [
        (0, 1.0, 3, 1, 1 / 3, 1.25 / 3, (1 / 7 + 1) / 3),
        (1, 0.25, 2, 1, 0.5, 0.125, 1 / 14),
        (2, 0.5, 0, 0, None, None, None),
        (3, 0.75, 0, 0, None, None, None),
        (4, 1.0, 1, 0, 0.0, 1.0, 1.0),
    ]
    assert_rows_equal(
        build_calibration_table(scored_df, keep_rate=0.5, bands=4), expected
    )


def test_decline_reasons_match_brute_force(spark, data_dir):
    inputs_sql = sql.build_network_inputs_sql(
        f"{sql.COMPLETE_ROWS} AND origin = 'test'"
    )
    source_cols = np.array(
        [
            name
            for (name,) in query_duckdb(
                "SELECT source_column FROM net_inputs ORDER BY slot", data_dir
            )
        ]
    )
    layers = brute_force.load_layers(data_dir, "credit")
    expected = []
    for row_id, vector in query_duckdb(
        f"SELECT row_id, v FROM ({inputs_sql})", data_dir
    ):
        base_prob, *ablated_probs = (
            brute_force.predict_default_probability(
                layers, np.where(source_cols == name, 0, [vector])
            ).item()
            for name in ("", *dict.fromkeys(source_cols))
        )
        ranked = sorted(
            zip(dict.fromkeys(source_cols.tolist()), ablated_probs),
            key=lambda reason: reason[1],
        )
        expected += [
            (row_id, name, base_prob, p, base_prob - p, rank)
            for rank, (name, p) in enumerate(ranked, 1)
            if base_prob > 0.12
        ]
    assert expected
    assert_rows_equal(queries.credit_decline_reasons(spark, data_dir), expected)
