"""Respondent feature vectors built from answer counts, with k-means segmentation and MDS projection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arrays import array_sum
from tillwise.functions.columns import assemble_nullable_vector, string_array_literal
from tillwise.functions.labels import band, label_or_missing
from tillwise.operators.aggregates import Aggregate
from tillwise.operators.clustering.kmeans import Clustering, assign_nearest, fit_kmeans
from tillwise.operators.clustering.mds import (
    AXES,
    MAX_DIMENSIONS,
    PrincipalAxes,
    fit_principal_axes,
    compute_group_ellipsoids,
)
from tillwise.operators.clustering.points import Points
from tillwise.operators.reshape import (
    MAX_LEVELS,
    CategoryLevel,
    build_entity_profile,
    collect_levels,
    level_counts,
)
from tillwise.operators.scaling import (
    IDENTITY_SCALE,
    ScalingMethod,
    Scale,
    fit_element_scales,
    scale_element,
)
from tillwise.plans.survey.questionnaire import (
    AGE_BANDS,
    QUESTION_COLS,
    RESPONDENT_ID_COL,
    filter_identified_responses,
)
from tillwise.runtime import checkpoint
from tillwise.sources.tables import create_local_dataframe

COUNTS_COL = "counts"

# Number of segments, random initializations per k-means fit, and maximum k for the elbow curve.
NUM_SEGMENTS = 5
NUM_RANDOM_STARTS = 50
MAX_ELBOW_CLUSTERS = 15

MIN_EXPLAINED_VARIANCE_RATIO = 1e-6
MAX_SAVED_CELLS = 100 * MAX_LEVELS
CENTROID_SCHEMA = """
    cluster int, question string, answer string, members bigint, centre double, overall double,
    scale_centre double, scale_spread double, feature string
"""


@dataclass(frozen=True)
class Respondents:
    """One row per respondent, with a `counts` vector of answer counts for `levels`, scaled by `scales`.

    Per-respondent aggregates of any numeric columns listed in `numbers` are appended to the vector.
    """

    rows: DataFrame
    levels: list[CategoryLevel]
    scales: list[Scale]
    numbers: list[str] = field(default_factory=list)

    @classmethod
    def of(
        cls,
        responses_df: DataFrame,
        questions: Sequence[str] = QUESTION_COLS,
        extras: Sequence[Column] = (),
    ) -> "Respondents":
        """Count answers per respondent, skipping responses without an ID. `extras` are additional aggregates."""
        return cls.at_levels(
            responses_df,
            collect_levels(filter_identified_responses(responses_df), questions),
            extras,
        )

    @classmethod
    def at_levels(
        cls,
        responses_df: DataFrame,
        levels: list[CategoryLevel],
        extras: Sequence[Column] = (),
    ) -> "Respondents":
        """Count answers per respondent as in `of`, but only for the given levels."""
        counts_df = (
            filter_identified_responses(responses_df)
            .groupBy(RESPONDENT_ID_COL)
            .agg(level_counts(levels), *extras)
        )
        return cls(counts_df, levels, [IDENTITY_SCALE] * len(levels))

    @classmethod
    def with_numbers(
        cls,
        responses_df: DataFrame,
        levels: list[CategoryLevel],
        aggregates: Mapping[str, Aggregate],
    ) -> "Respondents":
        """Count answers as in `at_levels` and append `aggregates`. Missing values stay null until `scaled` is called."""
        profile_df = build_entity_profile(
            filter_identified_responses(responses_df),
            RESPONDENT_ID_COL,
            levels,
            aggregates,
        )
        numeric_cols = list(aggregates)
        vector = F.concat(
            F.col(COUNTS_COL).cast("array<double>"),
            assemble_nullable_vector(profile_df, numeric_cols),
        )
        features_df = profile_df.select(RESPONDENT_ID_COL, vector.alias(COUNTS_COL))
        return cls(
            features_df,
            levels,
            [IDENTITY_SCALE] * (len(levels) + len(numeric_cols)),
            numeric_cols,
        )

    def pinned(self) -> "Respondents":
        """Return a checkpointed copy to avoid recomputing the rows on repeated reads."""
        return replace(self, rows=checkpoint(self.rows))

    def learn_scales(self) -> dict[ScalingMethod, list[Scale]]:
        """Fit per-feature scaling parameters over all respondents, keyed by scaling method."""
        return fit_element_scales(self.rows, F.col(COUNTS_COL), len(self.scales))

    def scaled(self, scales: list[Scale]) -> "Respondents":
        """Apply `scales` to the unscaled vectors, which changes the relative weight of each feature.

        Missing numeric values are imputed with 0, which is the mean under z-score scaling.
        """
        if scales == self.scales and not self.numbers:
            return self
        counts = F.transform(
            COUNTS_COL,
            lambda count, index: F.coalesce(
                scale_element(count, index, scales), F.lit(0.0)
            ),
        )
        return replace(
            self, rows=self.rows.withColumn(COUNTS_COL, counts), scales=scales
        )

    @cached_property
    def points(self) -> Points:
        """The distinct vectors, computed on first use and shared by every fit."""
        return Points.of(self.rows, COUNTS_COL, len(self.scales))

    def segment(self, num_clusters: int = NUM_SEGMENTS, seed: int = 0) -> Clustering:
        """Fit k-means with `num_clusters` clusters and return the best result across random starts."""
        return fit_kmeans(self.points, [num_clusters], NUM_RANDOM_STARTS, seed=seed)[
            num_clusters
        ]

    def axes(self, max_dimensions: int = MAX_DIMENSIONS) -> PrincipalAxes:
        """Fit the principal axes that best preserve pairwise distances between respondents."""
        return fit_principal_axes(self.points, max_dimensions)


def normalize_counts(respondents: Respondents) -> DataFrame:
    """Return the raw count `n0`, z-score `n1` and min-max scaled value `n4` for each respondent and level."""
    levels = respondents.levels
    scales = respondents.learn_scales()
    count = F.col("n0")
    index = F.col("place")
    return respondents.rows.select(
        RESPONDENT_ID_COL, F.posexplode(COUNTS_COL).alias("place", "n0")
    ).select(
        RESPONDENT_ID_COL,
        F.get(string_array_literal(level.column for level in levels), index).alias(
            "question"
        ),
        F.get(string_array_literal(level.value for level in levels), index).alias(
            "answer"
        ),
        "n0",
        scale_element(count, index, scales["zscore"]).alias("n1"),
        scale_element(count, index, scales["minmax"]).alias("n4"),
    )


def compute_elbow_curve(
    respondents: Respondents, max_clusters: int = MAX_ELBOW_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return the lowest within-cluster sum of squares `wss` for each `k` from 1 to `max_clusters`."""
    clusterings = fit_kmeans(
        respondents.points, range(1, max_clusters + 1), NUM_RANDOM_STARTS, seed=seed
    )
    return build_elbow_table(respondents.rows.sparkSession, clusterings, max_clusters)


def build_elbow_table(
    spark: SparkSession,
    clusterings: Mapping[int, Clustering],
    max_clusters: int = MAX_ELBOW_CLUSTERS,
) -> DataFrame:
    """Build the `compute_elbow_curve` output from already fitted clusterings."""
    rows = [
        (k, int(clusterings[1].sizes.sum()), clusterings[1].wss, clusterings[k].wss)
        for k in range(1, max_clusters + 1)
    ]
    return create_local_dataframe(
        spark, rows, "k int, respondents bigint, total_ss double, wss double"
    )


def count_missing_numeric_values(respondents: Respondents) -> DataFrame:
    """Count the respondents with a null value (`lacking`) in each numeric column before scaling."""
    numeric_indices = range(len(respondents.levels), len(respondents.scales))
    null_counts = F.array(
        *(F.count_if(F.col(COUNTS_COL)[index].isNull()) for index in numeric_indices)
    ).cast("array<bigint>")
    counts_df = respondents.rows.agg(
        F.count("*").alias("respondents"), null_counts.alias("lacking")
    )
    named_counts = F.arrays_zip(
        string_array_literal(respondents.numbers).alias("column_name"), "lacking"
    )
    return counts_df.select(F.inline(named_counts), "respondents")


def compute_explained_variance(respondents: Respondents) -> DataFrame:
    """Return the eigenvalue and explained variance ratio of each principal axis."""
    eigenvalues = respondents.axes().eigenvalues
    variance_ratios = eigenvalues / eigenvalues.sum()
    axis_stats = np.column_stack(
        [eigenvalues, variance_ratios, variance_ratios.cumsum()]
    )[variance_ratios > MIN_EXPLAINED_VARIANCE_RATIO]
    rows = [(axis, *row) for axis, row in enumerate(axis_stats.tolist(), 1)]
    schema = "axis int, eigenvalue double, share double, cumulative_share double"
    return create_local_dataframe(respondents.rows.sparkSession, rows, schema)


def build_centroid_table(respondents: Respondents, clustering: Clustering) -> DataFrame:
    """Return the per-segment and overall mean of each `feature`. Segments are also persisted in this format."""
    overall_means = (
        clustering.sizes @ clustering.centres / max(clustering.sizes.sum(), 1)
    ).tolist()
    features = [(*level, level.name) for level in respondents.levels] + [
        (name, None, name) for name in respondents.numbers
    ]
    rows = (
        (cluster, column, answer, size, cluster_mean, overall_mean, *scale, name)
        for cluster, (size, centroid) in enumerate(
            zip(clustering.sizes.tolist(), clustering.centres.tolist()), 1
        )
        for (column, answer, name), scale, cluster_mean, overall_mean in zip(
            features, respondents.scales, centroid, overall_means
        )
    )
    return create_local_dataframe(respondents.rows.sparkSession, rows, CENTROID_SCHEMA)


def assign_to_saved_segments(
    responses_df: DataFrame,
    centroids_df: DataFrame,
    questions: Sequence[str] = QUESTION_COLS,
    max_cells: int = MAX_SAVED_CELLS,
) -> DataFrame:
    """Assign respondents to the nearest centroid from `build_centroid_table`; `unseen` counts answers not in that table."""
    centroid_rows = centroids_df.orderBy("cluster", "question", "answer").take(
        max_cells + 1
    )
    if len(centroid_rows) > max_cells:
        raise ValueError(f"the saved segments have more than {max_cells} entries")
    if any(row.answer is None for row in centroid_rows):
        raise ValueError(
            "only segments that are built from answers alone can take new respondents"
        )
    scales = {
        CategoryLevel(row.question, row.answer): Scale(
            row.scale_centre, row.scale_spread
        )
        for row in centroid_rows
    }
    centroids = (
        np.reshape([row.centre for row in centroid_rows], (-1, len(scales)))
        if scales
        else np.zeros((1, 0))
    )

    respondents = Respondents.at_levels(
        responses_df, list(scales), [sum(map(F.count, questions)).alias("given")]
    )
    counts_df = respondents.rows.withColumn(
        "unseen", F.col("given") - array_sum(F.col(COUNTS_COL)).cast("long")
    )
    assigned_df = assign_nearest(
        replace(respondents, rows=counts_df).scaled(list(scales.values())).rows,
        COUNTS_COL,
        centroids,
    )
    return assigned_df.select(
        RESPONDENT_ID_COL, "unseen", "cluster", "squared_distance"
    )


def compute_demographic_ellipsoids(responses_df: DataFrame) -> DataFrame:
    """Compute an ellipsoid in MDS space for each sex and age band, using each respondent's minimum value of both."""
    group_exprs = {"sexo": F.min("sexo"), "idade": band(F.min("idade"), AGE_BANDS)}
    extras = [label_or_missing(expr).alias(name) for name, expr in group_exprs.items()]
    respondents = Respondents.of(responses_df, extras=extras).pinned()
    projected_df = respondents.axes().project(respondents.rows, COUNTS_COL)
    unpivoted_df = projected_df.unpivot(
        list(AXES), list(group_exprs), "dimension", "group_label"
    )
    return compute_group_ellipsoids(unpivoted_df, ["dimension", "group_label"])
