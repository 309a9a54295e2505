"""Streaming job entry points. Each reads new files from `inbox` and any static tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.credit.queries import load_model
from tillwise.plans.digits.queries import load_supplied_reader
from tillwise.plans.retention.cohorts import Ledger
from tillwise.plans.retention.queries import STUDY
from tillwise.sources.tables import SCHEMAS, load_table
from tillwise.streaming import decisions, monitors
from tillwise.streaming.cohort_status import track_cohort_status
from tillwise.streaming.sinks import LiveTable, read_file_stream


def closure_counts(
    spark: SparkSession, inbox: str, data_dir: str, folder: str, trigger: str | None
) -> LiveTable:
    """Count incoming account closures per branch and month."""
    return monitors.track_closure_counts(
        read_file_stream(spark, inbox, SCHEMAS["account_closures"]), folder, trigger
    )


def cohort_status(
    spark: SparkSession, inbox: str, data_dir: str, folder: str, trigger: str | None
) -> LiveTable:
    """Update active customer counts per cohort from incoming closure records."""
    inputs = Ledger(
        load_table(spark, data_dir, "bank_accounts"),
        read_file_stream(spark, inbox, SCHEMAS["account_closures"]),
        load_table(spark, data_dir, "unit_population"),
    )
    return track_cohort_status(inputs, STUDY, folder, trigger)


def credit_decisions(
    spark: SparkSession, inbox: str, data_dir: str, folder: str, trigger: str | None
) -> LiveTable:
    """Score incoming applications with the pretrained network and append the decisions."""
    applicants = read_file_stream(spark, inbox, SCHEMAS["credit_test"])
    return decisions.decide_applications(
        applicants, load_model(spark, data_dir), folder, trigger=trigger
    )


def score_monitor(
    spark: SparkSession, inbox: str, data_dir: str, folder: str, trigger: str | None
) -> LiveTable:
    """Track confusion counts and rates per origination month from incoming loan outcomes."""
    return monitors.track_score_quality(
        read_file_stream(spark, inbox, SCHEMAS["loan_outcomes"]), folder, trigger
    )


def answer_counts(
    spark: SparkSession, inbox: str, data_dir: str, folder: str, trigger: str | None
) -> LiveTable:
    """Count responses per answer from incoming survey export text files."""
    return monitors.track_answer_counts(
        read_file_stream(spark, inbox, "value string", "text"), folder, trigger
    )


def scan_outcomes(
    spark: SparkSession, inbox: str, data_dir: str, folder: str, trigger: str | None
) -> LiveTable:
    """Classify incoming scans, then aggregate daily counts of predicted digits and rejected files."""
    files = read_file_stream(spark, inbox, SCHEMAS["digit_files"])
    results = decisions.classify_scan_stream(
        files, load_supplied_reader(spark, data_dir), f"{folder}/scans", trigger
    )
    if not trigger:
        results.query.awaitTermination()
    daily_counts = decisions.track_scan_outcomes(
        spark, f"{folder}/scans", folder, trigger
    )
    return LiveTable(daily_counts.query, daily_counts.read, feeder=results.query)


STREAMING_JOBS = {
    job.__name__: job
    for job in (
        closure_counts,
        cohort_status,
        credit_decisions,
        score_monitor,
        answer_counts,
        scan_outcomes,
    )
}


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    data_dir: str,
    output: str,
    trigger: str | None = None,
) -> DataFrame:
    """Run a streaming job in `<output>/<name>` until it terminates, and return its output table."""
    return STREAMING_JOBS[name](
        spark, inbox, data_dir, f"{output}/{name}", trigger
    ).wait()
