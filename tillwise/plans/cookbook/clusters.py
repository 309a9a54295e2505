"""Further distance, embedding and clustering examples, covering usage, states and the second survey wave."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import present
from tillwise.operators.clustering.distances import pairwise_distances
from tillwise.operators.clustering.kmeans import fit_kmeans
from tillwise.operators.clustering.mds import (
    AXES,
    fit_principal_axes,
    compute_group_ellipsoids,
)
from tillwise.operators.clustering.points import Points
from tillwise.operators.features import (
    Feature,
    assemble_feature_vector,
    fit_feature_scales,
)
from tillwise.plans.survey import segments
from tillwise.plans.survey.queries import load_first_wave, second_wave
from tillwise.plans.survey.questionnaire import FEE_COLS, RESPONDENT_ID_COL, USAGE_COLS
from tillwise.plans.survey.sql import build_pairwise_distances_sql
from tillwise.runtime import checkpoint


def _mean_by_key(
    responses_df: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    return (
        responses_df.dropna(subset=key)
        .groupBy(key)
        .agg(*(F.avg(present(responses_df, name)).alias(name) for name in columns))
    )


def _build_usage_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    usage_df = checkpoint(
        _mean_by_key(load_first_wave(spark, data_dir), RESPONDENT_ID_COL, USAGE_COLS)
    )
    scaled_features = fit_feature_scales(
        usage_df, [Feature(name, name) for name in USAGE_COLS]
    )
    return usage_df.select(
        RESPONDENT_ID_COL, assemble_feature_vector(usage_df, scaled_features)
    )


def state_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between states from their mean usage and fees."""
    return pairwise_distances(
        _mean_by_key(load_first_wave(spark, data_dir), "estado", USAGE_COLS + FEE_COLS),
        "estado",
        USAGE_COLS + FEE_COLS,
    )


STATE_DISTANCES = build_pairwise_distances_sql("estado", "estado")


def usage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each respondent's standardized usage onto three principal axes."""
    vectors_df = _build_usage_vectors(spark, data_dir)
    axes = fit_principal_axes(Points.of(vectors_df, "features", len(USAGE_COLS)))
    return axes.project(vectors_df, "features").select(RESPONDENT_ID_COL, *AXES)


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into five segments by standardized usage, using the best of 50 k-means initializations."""
    vectors_df = _build_usage_vectors(spark, data_dir)
    k = segments.NUM_SEGMENTS
    model = fit_kmeans(
        Points.of(vectors_df, "features", len(USAGE_COLS)),
        [k],
        segments.NUM_RANDOM_STARTS,
    )[k]
    return model.label(vectors_df, "features").drop("features")


def second_wave_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve for the second wave's responses, to check whether five segments still fit."""
    return segments.compute_elbow_curve(
        segments.Respondents.of(second_wave(spark, data_dir))
    )


def payment_habits_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and covariance of credit card (x), debit card (y) and transfer (z) usage per occupation."""
    responses_df = load_first_wave(spark, data_dir).select(
        "atividade", "cartao_cred", "cartao_deb", "transferencia"
    )
    return compute_group_ellipsoids(
        responses_df.toDF("atividade", *AXES).dropna(subset=AXES), ["atividade"]
    )


PAYMENT_HABITS_BY_OCCUPATION = """
SELECT atividade, count(*) AS members, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       var_samp(x) AS var_x, var_samp(y) AS var_y, var_samp(z) AS var_z,
       covar_samp(x, y) AS cov_xy, covar_samp(x, z) AS cov_xz, covar_samp(y, z) AS cov_yz
FROM (SELECT atividade, cartao_cred AS x, cartao_deb AS y, transferencia AS z FROM survey_responses)
WHERE isfinite(x + y + z) GROUP BY atividade
"""
