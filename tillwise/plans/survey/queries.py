"""Survey reports. The first wave is a typed table; the second consists of raw export lines.

Reports that write tables use `folder`, which defaults to a new directory under the shared scratch path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import present
from tillwise.operators.aggregates import MEDIAN, group_aggregate
from tillwise.operators.clustering.distances import (
    distance_histogram,
    pairwise_distances,
)
from tillwise.operators.clustering.mds import AXES, compute_group_ellipsoids
from tillwise.operators.joins import prevent_broadcast
from tillwise.operators.reshape import (
    crosstab,
    unpivot_crosstab,
    build_entity_profile,
    collect_levels,
)
from tillwise.operators.scaling import ScalingMethod
from tillwise.plans.survey import questionnaire, segments
from tillwise.plans.survey.questionnaire import (
    EXPORT_FORMAT,
    FEE_COLS,
    QUESTION_COLS,
    RESPONDENT_ID_COL,
    USAGE_COLS,
    filter_identified_responses,
)
from tillwise.plans.survey.segments import COUNTS_COL, Respondents
from tillwise.runtime import make_scratch_path
from tillwise.sources.store import publish
from tillwise.sources.tables import load_table


def load_first_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first wave of survey responses from `data_dir`."""
    return load_table(spark, data_dir, "survey_responses")


def survey_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's `counts` per question and level, with feature names in the column metadata."""
    return Respondents.of(load_first_wave(spark, data_dir)).rows


def survey_respondent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per respondent with answer counts, total usage and mean fees."""
    responses = filter_identified_responses(load_first_wave(spark, data_dir))
    aggregates = dict.fromkeys(USAGE_COLS, F.sum) | dict.fromkeys(FEE_COLS, F.avg)
    return build_entity_profile(
        responses,
        RESPONDENT_ID_COL,
        collect_levels(responses, QUESTION_COLS),
        aggregates,
    )


def survey_custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each respondent's responses into median usage and maximum fees."""
    aggregates = dict.fromkeys(USAGE_COLS, MEDIAN) | dict.fromkeys(FEE_COLS, F.max)
    return group_aggregate(
        filter_identified_responses(load_first_wave(spark, data_dir)),
        [RESPONDENT_ID_COL],
        aggregates,
    )


def survey_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer counts in long format as raw values, z-scores and min-max scaled values."""
    return segments.normalize_counts(
        Respondents.of(load_first_wave(spark, data_dir)).pinned()
    )


def survey_age_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate answers to the segmentation questions by age band."""
    return questionnaire.count_answers_by_age_band(load_first_wave(spark, data_dir))


def survey_open_crosstab(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a crosstab of responses by town and every observed p9 answer, and return it in long format."""
    wide_df = crosstab(
        load_first_wave(spark, data_dir).withColumnRenamed("cidade_vive", "town"),
        ["town"],
        "p9",
    )
    return unpivot_crosstab(
        publish(wide_df, folder or make_scratch_path(spark, "crosstab")), "answer"
    )


def survey_city_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between towns from their mean usage and fees, allowing for missing values."""
    responses = (
        load_first_wave(spark, data_dir)
        .withColumnRenamed("cidade_vive", "town")
        .dropna(subset="town")
    )
    town_means = responses.groupBy("town").agg(
        *(F.avg(present(responses, name)).alias(name) for name in USAGE_COLS + FEE_COLS)
    )
    return pairwise_distances(town_means, "town", USAGE_COLS + FEE_COLS)


def survey_distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of pairwise distances between respondents."""
    return distance_histogram(Respondents.of(load_first_wave(spark, data_dir)).points)


def survey_mds_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's coordinates in the 3D multidimensional scaling (MDS) embedding."""
    respondents = Respondents.of(load_first_wave(spark, data_dir)).pinned()
    return (
        respondents.axes()
        .project(respondents.rows, COUNTS_COL)
        .select(RESPONDENT_ID_COL, *AXES)
    )


def survey_mds_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance explained by each MDS axis."""
    return segments.compute_explained_variance(
        Respondents.of(load_first_wave(spark, data_dir))
    )


def survey_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for 1 to 15 clusters, to choose the number of segments."""
    return segments.compute_elbow_curve(
        Respondents.of(load_first_wave(spark, data_dir))
    )


def survey_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each respondent to one of five k-means segments, with the squared distance to its centroid."""
    respondents = Respondents.of(load_first_wave(spark, data_dir)).pinned()
    return respondents.segment().label(respondents.rows, COUNTS_COL).drop(COUNTS_COL)


def survey_scaled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's segment under z-score scaling and under min-max scaling of the counts."""
    unscaled = Respondents.of(load_first_wave(spark, data_dir)).pinned()
    scaling_params = unscaled.learn_scales()

    def assign_segments(method: ScalingMethod) -> DataFrame:
        scaled = unscaled.scaled(scaling_params[method])
        assignments = scaled.segment().label(scaled.rows, COUNTS_COL)
        return assignments.select(
            F.lit(method).alias("scaling"),
            RESPONDENT_ID_COL,
            "cluster",
            "squared_distance",
        )

    return assign_segments("zscore").unionByName(assign_segments("minmax"))


def survey_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's centroid alongside the mean over all respondents."""
    respondents = Respondents.of(load_first_wave(spark, data_dir))
    return segments.build_centroid_table(respondents, respondents.segment()).drop(
        "scale_centre", "scale_spread", "feature"
    )


def survey_segment_ellipsoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and dispersion of each segment in the MDS embedding."""
    respondents = Respondents.of(load_first_wave(spark, data_dir)).pinned()
    assignments = respondents.segment().label(respondents.rows, COUNTS_COL)
    return compute_group_ellipsoids(
        respondents.axes().project(assignments, COUNTS_COL), ["cluster"]
    )


def survey_demographic_ellipsoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and dispersion of each sex and age band in the MDS embedding."""
    return segments.compute_demographic_ellipsoids(load_first_wave(spark, data_dir))


REPORTS = (
    survey_answer_counts,
    survey_respondent_profile,
    survey_custom_aggregate,
    survey_normalize,
    survey_age_crosstab,
    survey_open_crosstab,
    survey_city_distances,
    survey_distance_distribution,
    survey_mds_coordinates,
    survey_mds_spectrum,
    survey_elbow_curve,
    survey_kmeans_segments,
    survey_scaled_segments,
    survey_segment_centres,
    survey_segment_ellipsoids,
    survey_demographic_ellipsoids,
)
