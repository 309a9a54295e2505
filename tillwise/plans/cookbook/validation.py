"""Bureau score validation metrics by period and branch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.metrics import binary_accuracy
from tillwise.operators import cutoffs, discrimination
from tillwise.plans.scores import sql
from tillwise.plans.scores.loans import LABEL_COL, SCORE_COL
from tillwise.plans.scores.queries import load_outcomes


def accuracy_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification accuracy at the approval cutoff for each branch."""
    accuracy = binary_accuracy(F.col(LABEL_COL), F.col(SCORE_COL))
    return (
        load_outcomes(spark, data_dir).groupBy("branch").agg(accuracy.alias("acc_12"))
    )


ACCURACY_BY_BRANCH = f"""
SELECT branch, avg(((score > 0.12) = (defaulted = 1))::INT) AS acc_12 FROM ({sql.KNOWN_OUTCOMES}) GROUP BY branch
"""


def roc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each origination month."""
    return discrimination.roc_curve(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL, by=["anomes"]
    )


ROC_BY_MONTH = (
    f"SELECT * RENAME (grp AS anomes) FROM ({sql.build_roc_curve_sql('anomes')})"
)


def auc_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each branch."""
    metrics = discrimination.compute_score_metrics(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL, by=["branch"]
    )
    return metrics.select("branch", "bad", "good", "auc")


AUC_BY_BRANCH = f"SELECT grp AS branch, bad, good, auc FROM ({sql.build_quality_metrics_sql('branch')})"


def ks_by_reporting_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-sided KS statistic for each outcome reporting year."""
    loans = load_outcomes(spark, data_dir).withColumn(
        "reported_in", F.year("reported_at")
    )
    return discrimination.compute_score_metrics(
        loans, LABEL_COL, SCORE_COL, by=["reported_in"]
    ).select("reported_in", "n", "ks")


KS_BY_REPORTING_YEAR = f"SELECT grp AS reported_in, n, ks FROM ({sql.build_quality_metrics_sql('year(reported_at)::INT')})"


def ks_test_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample KS test on the scores of good and bad loans for each origination month."""
    return discrimination.ks_two_sample(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL, by=["anomes"]
    )


KS_TEST_BY_MONTH = sql.build_ks_test_sql("anomes")


def confusion_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts at the approval cutoff for each branch."""
    return cutoffs.confusion_counts(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL, by=["branch"]
    )


CONFUSION_BY_BRANCH = f"SELECT branch, {sql.CONFUSION_MATRIX_EXPRS} FROM ({sql.OUTCOMES_AT_APPROVAL_CUTOFF}) GROUP BY branch"


def sweep_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cutoff sweep for each origination month to check whether the optimal cutoff drifts."""
    return cutoffs.cutoff_sweep(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL, by=["anomes"]
    )


SWEEP_BY_MONTH = (
    f"SELECT * RENAME (grp AS anomes) FROM ({sql.build_cutoff_sweep_sql('anomes')})"
)


def report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five summary metrics, as percentages, for each origination month."""
    return cutoffs.cutoff_report(
        load_outcomes(spark, data_dir), LABEL_COL, SCORE_COL, by=["anomes"]
    )


REPORT_BY_MONTH = f"SELECT anomes, {sql.CONFUSION_MATRIX_EXPRS}, {sql.PERCENTAGE_METRIC_EXPRS} FROM ({sql.OUTCOMES_AT_APPROVAL_CUTOFF}) GROUP BY anomes"
