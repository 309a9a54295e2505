"""ROC, AUC and KS metrics for how well a score separates bad payers (label 1) from good payers (label 0).

Rows with any other label or a missing score are excluded. Everything except `approximate_auc_ks` is
exact, even for groups that span the whole cluster: tied scores are aggregated before the shuffle, and
cumulative counts come from `add_running_totals`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import present
from tillwise.functions.metrics import (
    APPROVAL_CUTOFF,
    kolmogorov_tail,
    negative_log_probability,
)
from tillwise.operators.ordering import (
    approximate_quantiles,
    estimate_range_boundaries,
    add_running_totals,
    add_range_bucket,
)

MIN_P_VALUE = 1e-9


def select_labelled_scores(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Select the `by` columns, `score` and `is_bad` from rows with a 0/1 label and a non-missing score."""
    valid_df = df.filter(
        F.col(label_col).isin(0, 1) & present(df, score_col).isNotNull()
    )
    return valid_df.select(
        *by,
        F.col(score_col).cast("double").alias("score"),
        (F.col(label_col) == 1).alias("is_bad"),
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions that count the `bad` and `good` rows from `select_labelled_scores`."""
    return [
        F.count_if("is_bad").alias("bad"),
        F.count_if(~F.col("is_bad")).alias("good"),
    ]


def roc_curve(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ROC curve: the origin as `point` 0, then one point per distinct score in descending order.

    `tp` and `fp` count the bad and good rows at or above `threshold`; `tpr` and `fpr` are the matching rates.
    """
    scores_df = select_labelled_scores(df, label_col, score_col, by)
    points_df = _cumulative_class_counts(scores_df, by).select(
        *by,
        F.col("step_running").alias("point"),
        F.col("score").alias("threshold"),
        F.col("bad_running").alias("tp"),
        F.col("good_running").alias("fp"),
        _cumulative_fraction("bad").alias("tpr"),
        _cumulative_fraction("good").alias("fpr"),
    )
    zero = F.lit(0).cast("long")
    totals_df = scores_df.groupBy(*by).agg(*class_counts())
    origin_df = totals_df.select(
        *by,
        zero.alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        zero.alias("tp"),
        zero.alias("fp"),
        F.try_divide(zero, "bad").alias("tpr"),
        F.try_divide(zero, "good").alias("fpr"),
    )
    return origin_df.unionByName(points_df)


def compute_score_metrics(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str] = (),
    cutoff: float = APPROVAL_CUTOFF,
) -> DataFrame:
    """Return one row of metrics per group. Spark prunes any metrics that the caller does not select.

    `n`, `bad` and `good` are row counts. `auc` gives ties half credit. `ks` is the maximum of TPR - FPR,
    and `ks_distance` is the maximum absolute difference. `loss` is the mean cross-entropy.
    `approval_rate` is the fraction scored at or below `cutoff`, and `default_rate` is the bad rate among those.
    """
    return _aggregate_metrics(
        _cumulative_class_counts(
            select_labelled_scores(df, label_col, score_col, by), by
        ),
        by,
        cutoff,
    )


def ks_two_sample(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the two-sided Kolmogorov-Smirnov `distance` between the classes' scores and its asymptotic `p_value`."""
    bad = F.col("bad")
    good = F.col("good")
    distance = F.col("ks_distance")
    statistic = distance * F.sqrt(F.try_divide(bad.cast("double") * good, bad + good))
    tail_probability = F.col("tail")
    return (
        compute_score_metrics(df, label_col, score_col, by)
        .withColumn("statistic", statistic)
        .withColumn("tail", kolmogorov_tail(F.col("statistic")))
        .withColumn(
            "p_value",
            F.when(tail_probability < MIN_P_VALUE, 0.0).otherwise(tail_probability),
        )
        .select(*by, bad, good, distance.alias("distance"), "p_value")
    )


def approximate_auc_ks(
    df: DataFrame, label_col: str, score_col: str, max_error: float = 0.002
) -> DataFrame:
    """Return exact `bad` and `good` counts, plus `auc` and `ks` within `max_error`, without shuffling the scores.

    Each quantile of the bad payers' scores gets its own bin, so heavily tied scores stay exact. Each bin
    in between holds at most a `max_error` fraction of the bad payers, which bounds the binning error.
    """
    scores_df = select_labelled_scores(df, label_col, score_col)
    num_bins = math.ceil(2 / max_error)
    quantiles = approximate_quantiles(
        scores_df.filter("is_bad"),
        "score",
        (i / num_bins for i in range(num_bins + 1)),
        max_error / 4,
    )
    binned_df = add_range_bucket(
        scores_df,
        "score",
        [*quantiles, *(math.nextafter(q, math.inf) for q in quantiles)],
        "bin",
    )
    cumulative_df = _cumulative_class_counts(
        binned_df.select(F.col("bin").alias("score"), "is_bad"), by=[], edges=[]
    )
    return _aggregate_metrics(cumulative_df, [], APPROVAL_CUTOFF).select(
        "bad", "good", "auc", "ks"
    )


def _cumulative_class_counts(
    scores_df: DataFrame, by: Sequence[str], edges: Sequence[float] | None = None
) -> DataFrame:
    """Return class counts per distinct score, with running totals in descending score order."""
    counts_df = scores_df.groupBy(*by, "score").agg(
        *class_counts(), F.lit(1).alias("step")
    )
    edges = estimate_range_boundaries(scores_df, "score") if edges is None else edges
    return add_running_totals(
        counts_df, by, "score", ["bad", "good", "step"], edges, descending=True
    )


def _cumulative_fraction(class_name: str) -> Column:
    return F.try_divide(f"{class_name}_running", f"{class_name}_total")


def _aggregate_metrics(
    cumulative_df: DataFrame, by: Sequence[str], cutoff: float
) -> DataFrame:
    bad = F.col("bad")
    good = F.col("good")
    score = F.col("score")
    tpr_minus_fpr = _cumulative_fraction("bad") - _cumulative_fraction("good")

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    row_count = sum_or_zero(bad + good)
    approved_count = sum_or_zero(F.when(score <= cutoff, bad + good))
    concordant_pairs = F.sum(good * (F.col("bad_running") - bad / 2))
    return cumulative_df.groupBy(*by).agg(
        row_count.alias("n"),
        sum_or_zero(bad).alias("bad"),
        sum_or_zero(good).alias("good"),
        F.try_divide(
            concordant_pairs, sum_or_zero(bad).cast("double") * sum_or_zero(good)
        ).alias("auc"),
        F.max(tpr_minus_fpr).alias("ks"),
        F.max(F.abs(tpr_minus_fpr)).alias("ks_distance"),
        F.try_divide(
            F.sum(
                bad * negative_log_probability(score)
                + good * negative_log_probability(1 - score)
            ),
            row_count,
        ).alias("loss"),
        F.try_divide(approved_count, row_count).alias("approval_rate"),
        F.try_divide(sum_or_zero(F.when(score <= cutoff, bad)), approved_count).alias(
            "default_rate"
        ),
    )
