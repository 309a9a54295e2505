"""Reports that evaluate the bureau score on loans with a known outcome.

Reports that write tables use `folder`, which defaults to a new directory under the shared scratch path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.metrics import binary_cross_entropy, binary_accuracy
from tillwise.operators import discrimination
from tillwise.plans.scores.loans import (
    LABEL_COL,
    SCORE_COL,
    export_risk_ranking,
    filter_known_outcomes,
)
from tillwise.runtime import make_scratch_path
from tillwise.sources.tables import load_table


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scored loans with a known outcome from `data_dir`."""
    return filter_known_outcomes(load_table(spark, data_dir, "loan_outcomes"))


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, with one point per distinct score."""
    return discrimination.roc_curve(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL
    )


def score_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and the one-sided KS statistic."""
    metrics = discrimination.compute_score_metrics(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL
    )
    return metrics.select("bad", "good", "auc", "ks")


def score_auc_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC and KS to within 0.002 in two scans, without shuffling the scores."""
    return discrimination.approximate_auc_ks(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL
    )


def score_ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores of defaulted and non-defaulted loans per branch, returning the KS distance and p-value."""
    return discrimination.ks_two_sample(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL, by=["branch"]
    )


def score_monthly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, KS, approval rate and default rate among approved loans per origination month."""
    metrics = discrimination.compute_score_metrics(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL, by=["anomes"]
    )
    rates = F.col("approval_rate").alias("aprovacao"), F.col("default_rate").alias(
        "inadimplencia"
    )
    return metrics.select("anomes", "n", "bad", "auc", "ks", *rates)


def score_loss_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary cross-entropy and the accuracy at the approval cutoff."""
    label, score = F.col(LABEL_COL), F.col(SCORE_COL)
    return load_outcomes(spark, data_dir).agg(
        F.count("*").alias("n"),
        binary_cross_entropy(label, score).alias("loss"),
        binary_accuracy(label, score).alias("acc_12"),
    )


def score_risk_ranking(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank all loans from highest to lowest risk and export them to CSV in rank order."""
    loans = load_table(spark, data_dir, "loan_outcomes")
    return export_risk_ranking(loans, folder or make_scratch_path(spark, "ranking"))


REPORTS = (
    score_roc_curve,
    score_auc_ks,
    score_auc_ks_approx,
    score_ks_two_sample,
    score_monthly_quality,
    score_loss_accuracy,
    score_risk_ranking,
)
