"""Streaming inference on credit applications and digit scans. See `sinks` for `folder` and `trigger`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.metrics import APPROVAL_CUTOFF
from tillwise.operators.networks.layers import Network
from tillwise.plans.credit.model import PROBABILITY, CreditModel
from tillwise.plans.credit.preparation import KEY
from tillwise.plans.digits.reader import classify_scans
from tillwise.runtime import get_task_slots
from tillwise.streaming.sinks import (
    LiveTable,
    start_append_sink,
    read_file_stream,
    start_aggregate_sink,
)


def decide_applications(
    applicants: DataFrame,
    model: CreditModel,
    folder: str,
    cutoff: float = APPROVAL_CUTOFF,
    trigger: str | None = None,
) -> LiveTable:
    """Append one decision per application: approved, declined or incomplete."""
    decisions = model.decide(applicants, cutoff).select(
        KEY, "person_id", PROBABILITY, "decision"
    )
    return start_append_sink(decisions, folder, trigger)


def classify_scan_stream(
    files: DataFrame, classifier: Network, folder: str, trigger: str | None = None
) -> LiveTable:
    """Append each scan's status and digit. Classification costs far more than a shuffle, so repartition across all cores."""
    repartitioned = files.repartition(get_task_slots(files.sparkSession), "file_id")
    return start_append_sink(classify_scans(repartitioned, classifier), folder, trigger)


def track_scan_outcomes(
    spark: SparkSession, results_folder: str, folder: str, trigger: str | None = None
) -> LiveTable:
    """Maintain daily counts of predicted digits and rejected files from the output of `classify_scan_stream`."""
    results = read_file_stream(
        spark,
        f"{results_folder}/table",
        "saved_at timestamp_ntz, status string, predicted int",
    )
    outcome = F.coalesce(F.col("predicted").cast("string"), "status").alias("outcome")
    daily_counts = results.groupBy(
        F.to_date("saved_at").alias("saved_on"), outcome
    ).agg(F.count("*").alias("files"))
    return start_aggregate_sink(daily_counts, folder, trigger)
