"""Tests for k-means, MDS and pairwise distances against hand-computed and brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import query_duckdb, assert_rows_equal, collect_sorted_rows
from tillwise.operators.clustering import seeding
from tillwise.operators.clustering.distances import (
    distance_histogram,
    pairwise_distances,
)
from tillwise.operators.clustering.kmeans import assign_nearest, fit_kmeans
from tillwise.operators.clustering.mds import fit_principal_axes
from tillwise.operators.clustering.points import (
    Points,
    sum_by_cluster,
    build_membership_matrix,
)
from tillwise.plans.survey import queries, segments, sql


@pytest.fixture
def points(table):
    return lambda values: table(
        "id int, v array<double>", *enumerate(np.asarray(values, float).tolist())
    )


def load_count_vectors(data_dir: str) -> tuple[tuple[int, ...], np.ndarray]:
    ids, vectors = zip(*sorted(query_duckdb(sql.SURVEY_ANSWER_COUNTS, data_dir)))
    return ids, np.array(vectors, float)


def collect_matrix_by_id(df) -> np.ndarray:
    return np.array([row[1:] for row in sorted(df.collect())])


def expected_ellipsoid(coordinates: np.ndarray) -> tuple:
    covariances = (
        np.cov(coordinates.T)[(0, 1, 2, 0, 0, 1), (0, 1, 2, 1, 2, 2)]
        if len(coordinates) > 1
        else [None] * 6
    )
    return len(coordinates), *coordinates.mean(axis=0), *covariances


def test_kmeans_and_mds_match_hand_computed_values(points):
    df = points([(0, 0), (0, 2), (10, 0), (10, 2)])
    models = fit_kmeans(Points.of(df, "v", 2), [1, 2, 4, 6], starts=5)
    assert [(model.wss, len(model.sizes)) for model in models.values()] == [
        (104, 1),
        (4, 2),
        (0, 4),
        (0, 4),
    ]
    axes = fit_principal_axes(Points.of(df, "v", 2))
    assert axes.eigenvalues == pytest.approx([100, 4])
    coordinates = collect_matrix_by_id(axes.project(df, "v").drop("v"))
    np.testing.assert_allclose(
        coordinates, [(-5, -1, 0), (-5, 1, 0), (5, -1, 0), (5, 1, 0)]
    )


def test_identical_points_yield_no_axes_and_one_cluster(points):
    df = points([(0.1, 0.7)] * 9)
    assert len(fit_principal_axes(Points.of(df, "v", 2)).eigenvalues) == 0
    assert fit_kmeans(Points.of(df, "v", 2), [3])[3].sizes.tolist() == [9]


def test_ties_resolve_to_lowest_cluster_id(points):
    assigned_df = assign_nearest(points([(0.3,)]), "v", np.array([[9.0], [0.1], [0.5]]))
    assert_rows_equal(assigned_df.select("cluster", "squared_distance"), [(2, 0.04)])


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-5, 0), (1, 1e4), (1e19, 0), (1e30, 0)]
)
def test_single_precision_preserves_cluster_assignments(scale, offset):
    rng = np.random.default_rng(0)
    nearly_tied = rng.integers(0, 3, (600, 5)) + rng.choice(
        [0, 1e-8, 1e-6, 0.3], (600, 1)
    ) * rng.random(5)
    block, centroid_sets = (
        scale * values + offset
        for values in (nearly_tied, rng.integers(0, 3, (3, 4, 5)) * 1.0)
    )
    np.testing.assert_array_equal(
        sum_by_cluster(block, np.eye(600), centroid_sets),
        build_membership_matrix(block, centroid_sets),
    )


def test_partition_count_is_multiple_of_default_parallelism(spark, points, settings):
    parallelism = spark.sparkContext.defaultParallelism
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(parallelism + 1),
        }
    )
    distinct_points = Points.of(points(np.arange(200)[:, None]), "v", 1)
    assert (distinct_points.count, distinct_points.rows.rdd.getNumPartitions()) == (
        200,
        2 * parallelism,
    )


def test_kmeans_converges_on_large_input_from_few_candidates(points):
    rng = np.random.default_rng(0)
    values = 2 * np.eye(6)[rng.integers(0, 6, 10_000)] + rng.normal(size=(10_000, 6))
    distinct_points = Points.of(points(values), "v", 6)
    candidates = seeding.sample_candidates(distinct_points, 8, 50, seed=0)
    assert len(candidates.points) < 500 and candidates.weights.sum() == 10_000

    models = fit_kmeans(distinct_points, [5, 8])
    clusters, distances = collect_matrix_by_id(
        models[5].label(points(values), "v").drop("v")
    ).T
    means = np.array(
        [values[clusters == cluster].mean(axis=0) for cluster in range(1, 6)]
    )
    np.testing.assert_allclose(models[5].centres, means)
    assert (
        np.mean(
            brute_force.squared_distances(values, means).argmin(axis=1) + 1 == clusters
        )
        >= 0.999
    )
    assert distances.sum() == pytest.approx(models[5].wss)
    assert all(
        model.wss <= 1.02 * brute_force.best_kmeans_cost(values, k)
        for k, model in models.items()
    )


def test_seeding_finds_single_outlier(points):
    values = np.vstack([np.random.default_rng(0).normal(size=(3000, 2)), [(60, 0)]])
    assert fit_kmeans(Points.of(points(values), "v", 2), [2], starts=8)[
        2
    ].sizes.tolist() == [3000, 1]


def test_empty_cluster_is_reseeded(points, monkeypatch):
    monkeypatch.setattr(
        seeding.CentroidCandidates,
        "pick",
        lambda *_: np.array([[0.0], [10.0], [1000.0]]),
    )
    model = fit_kmeans(
        Points.of(points([(0,), (1,), (10,), (11,), (30,)]), "v", 1), [3], starts=1
    )[3]
    assert (sorted(model.centres.ravel()), model.wss) == ([0.5, 10.5, 30], 1)


def test_unconverged_fit_reports_wss_consistent_with_assignments(points):
    df = points(np.random.default_rng(0).normal(size=(300, 2)))
    model = fit_kmeans(Points.of(df, "v", 2), [5], starts=2, max_iterations=1)[5]
    assert not np.allclose(model.anchors, model.centres)
    assert collect_matrix_by_id(model.label(df, "v").drop("v"))[
        :, 1
    ].sum() == pytest.approx(model.wss)


@pytest.mark.parametrize(
    "block, dense, sparse",
    [(40, 2500, 0), (10_000, 1500, 1000), (40, 30, 900), (40, 0, 900)],
)
def test_distance_histogram_counts_each_pair_once(points, block, dense, sparse):
    rng = np.random.default_rng(0)
    outliers = [[70_000] * 12] * min(dense, 2)
    values = np.vstack(
        [
            rng.integers(0, 4, (dense, 6)).repeat(2, axis=1),
            rng.random((sparse, 12)) < 0.6,
            *outliers,
        ]
    )
    expected = Counter(
        brute_force.squared_distances(values, values)[
            np.triu_indices(len(values), 1)
        ].tolist()
    )
    histogram_df = distance_histogram(Points.of(points(values), "v", 12), block)
    assert dict(histogram_df.select("squared", "pairs").collect()) == expected


def test_distances_scale_up_for_missing_coordinates(table):
    towns_df = table(
        "id int, x double, y double",
        (1, 0.0, 0.0),
        (2, 3.0, None),
        (3, float("nan"), 4.0),
    )
    assert_rows_equal(
        pairwise_distances(towns_df, "id", ["x", "y"]),
        [(1, 2, 1, 18**0.5), (1, 3, 1, 32**0.5), (2, 3, 0, None)],
    )


def test_mds_matches_classical_scaling_of_full_distance_matrix(spark, data_dir):
    _, vectors = load_count_vectors(data_dir)
    eigenvalues, expected = brute_force.classical_scaling(vectors)
    actual = collect_matrix_by_id(queries.survey_mds_coordinates(spark, data_dir))
    loadings = (vectors - vectors.mean(axis=0)).T @ expected[:, :3]
    signs = np.sign(loadings[np.abs(loadings).argmax(axis=0), range(3)])
    np.testing.assert_allclose(actual, expected[:, :3] * signs, atol=1e-8)

    variance_ratios = eigenvalues / eigenvalues.sum()
    spectrum = zip(
        range(1, (variance_ratios > 1e-6).sum() + 1),
        eigenvalues,
        variance_ratios,
        variance_ratios.cumsum(),
    )
    assert_rows_equal(queries.survey_mds_spectrum(spark, data_dir), spectrum)


def test_segments_centroids_and_ellipsoids_are_consistent(spark, data_dir):
    _, vectors = load_count_vectors(data_dir)
    clusters, distances = collect_matrix_by_id(
        queries.survey_kmeans_segments(spark, data_dir)
    ).T
    cluster_masks = {cluster: clusters == cluster for cluster in range(1, 6)}
    means = np.array([vectors[mask].mean(axis=0) for mask in cluster_masks.values()])
    distances_to_means = brute_force.squared_distances(vectors, means)
    np.testing.assert_array_equal(distances_to_means.argmin(axis=1) + 1, clusters)
    np.testing.assert_allclose(distances_to_means.min(axis=1), distances, atol=1e-9)
    assert distances.sum() <= 1.02 * brute_force.best_kmeans_cost(vectors, 5)

    metadata = queries.survey_answer_counts(spark, data_dir).schema["counts"].metadata
    centroids = [
        (
            cluster,
            question,
            answer,
            int(mask.sum()),
            means[cluster - 1, index],
            vectors[:, index].mean(),
        )
        for cluster, mask in cluster_masks.items()
        for index, (question, answer) in enumerate(
            zip(metadata["columns"], metadata["levels"])
        )
    ]
    assert_rows_equal(queries.survey_segment_centres(spark, data_dir), centroids)

    coordinates = collect_matrix_by_id(queries.survey_mds_coordinates(spark, data_dir))
    ellipsoids = [
        (cluster, *expected_ellipsoid(coordinates[mask]))
        for cluster, mask in cluster_masks.items()
    ]
    assert_rows_equal(queries.survey_segment_ellipsoids(spark, data_dir), ellipsoids)


def test_scaled_segments_match_reference_kmeans_cost(spark, data_dir):
    _, counts = load_count_vectors(data_dir)
    result_df = queries.survey_scaled_segments(spark, data_dir)
    for scaling, divisor in {
        "zscore": counts.std(axis=0, ddof=1),
        "minmax": np.ptp(counts, axis=0),
    }.items():
        vectors = counts / divisor
        clusters, distances = collect_matrix_by_id(
            result_df.filter(result_df.scaling == scaling).drop("scaling")
        ).T
        assigned_centroids = [
            vectors[clusters == cluster].mean(axis=0) for cluster in clusters
        ]
        np.testing.assert_allclose(
            distances, np.square(vectors - assigned_centroids).sum(axis=1), atol=1e-9
        )
        assert distances.sum() <= 1.02 * brute_force.best_kmeans_cost(vectors, 5)


def test_elbow_curve_matches_reference_kmeans_cost(spark, data_dir):
    _, vectors = load_count_vectors(data_dir)
    curve = sorted(queries.survey_elbow_curve(spark, data_dir).collect())
    total_ss = np.square(vectors - vectors.mean(axis=0)).sum()
    assert_rows_equal(
        [row[:3] for row in curve], [(k, len(vectors), total_ss) for k in range(1, 16)]
    )
    for row in curve:
        assert (
            0
            < row.wss
            <= min(row.total_ss, 1.02 * brute_force.best_kmeans_cost(vectors, row.k))
        )


def test_demographic_groups_use_min_value_per_respondent(spark, data_dir):
    labels = query_duckdb(
        """
        SELECT coalesce(min(sexo), 'NA'),
               CASE WHEN min(idade) >= 60 THEN '60-100 anos' WHEN min(idade) >= 35 THEN '35-60 anos'
                    WHEN min(idade) >= 18 THEN '18-35 anos' ELSE 'NA' END
        FROM survey_responses WHERE respondent_id IS NOT NULL GROUP BY respondent_id ORDER BY respondent_id
        """,
        data_dir,
    )
    coordinates = collect_matrix_by_id(queries.survey_mds_coordinates(spark, data_dir))
    expected = [
        (dimension, label, *expected_ellipsoid(coordinates[np.array(groups) == label]))
        for dimension, groups in zip(("sexo", "idade"), zip(*labels))
        for label in set(groups)
    ]
    assert_rows_equal(queries.survey_demographic_ellipsoids(spark, data_dir), expected)


def test_saved_segments_preserve_scaling(spark, small_dir):
    responses_df = queries.load_first_wave(spark, small_dir)
    unscaled = segments.Respondents.of(responses_df)
    scaled = unscaled.scaled(unscaled.learn_scales()["zscore"])
    model = scaled.segment()
    assigned_df = segments.assign_to_saved_segments(
        responses_df, segments.build_centroid_table(scaled, model)
    )
    assert model.sizes @ model.centres == pytest.approx(0, abs=1e-9)
    assert_rows_equal(
        assigned_df.drop("unseen"),
        collect_sorted_rows(model.label(scaled.rows, "counts").drop("counts")),
    )


@pytest.mark.parametrize(
    ("forms", "clusters"),
    [
        ([(1, "a")], 1),
        ([(1, None), (2, None)], 1),
        ([(1, "a"), (2, "a"), (3, "b"), (4, None)], 3),
    ],
)
def test_fewer_distinct_vectors_than_segments(table, forms, clusters):
    responses_df = table("respondent_id bigint, p1 string", *forms)
    respondents = segments.Respondents.of(responses_df, ["p1"])
    model = respondents.segment()
    assert (len(model.sizes), model.wss) == (clusters, 0)
    assert respondents.axes().project(
        model.label(respondents.rows, "counts"), "counts"
    ).dropna().count() == len(forms)
    assert segments.compute_explained_variance(respondents).count() == clusters - 1
    assert sum(
        row.pairs for row in distance_histogram(respondents.points).collect()
    ) == math.comb(len(forms), 2)
    assigned_df = segments.assign_to_saved_segments(
        responses_df, segments.build_centroid_table(respondents, model), ["p1"]
    )
    assert {row.squared_distance for row in assigned_df.collect()} == {0}
