"""Retention reports for the 2012 to 2015 cohorts, observed through April 2017.

Reports that write tables use `folder`, which defaults to a new directory under the shared scratch path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.retention import audits, cohorts, curves
from tillwise.plans.retention.cohorts import Ledger, StudyConfig
from tillwise.plans.retention.history import RetentionTable
from tillwise.runtime import make_scratch_path
from tillwise.sources.tables import load_table, register_view, query_view

STUDY = StudyConfig()
COHORT_VIEW = "cohort_accounts"
COUNTED_VIEW = "counted_cohort_accounts"
ROWS_PER_BRANCH = f"SELECT cohort, branch, sum(copies) AS qtde FROM {COUNTED_VIEW} GROUP BY cohort, branch"


def load_retention_inputs(spark: SparkSession, data_dir: str) -> Ledger:
    """Load the account, closure and town population tables from `data_dir`."""
    table_names = ("bank_accounts", "account_closures", "unit_population")
    return Ledger(*(load_table(spark, data_dir, name) for name in table_names))


def cohort_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adult individuals' accounts by cohort and register them as the `cohort_accounts` view."""
    return register_view(
        cohorts.cohort_accounts(load_retention_inputs(spark, data_dir), STUDY),
        COHORT_VIEW,
    )


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cohort and person, with closure month, age band and town-size band."""
    return cohorts.build_cohort_members(load_retention_inputs(spark, data_dir), STUDY)


def cohort_retention(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill and return the monthly retention table for every cohort and segment."""
    table = RetentionTable(spark, folder or make_scratch_path(spark, "retention"))
    return table.backfill(load_retention_inputs(spark, data_dir), STUDY)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of customers still active N months after joining, by age and town size."""
    return curves.compute_retention_curve(
        curves.compute_monthly_retention(cohort_members(spark, data_dir), STUDY)
    )


def retention_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention curves per branch, both as a simple mean over cohorts and weighted by cohort size."""
    members = cohorts.build_cohort_members(
        load_retention_inputs(spark, data_dir), STUDY, within=["branch"]
    )
    return curves.average_over_cohorts(
        curves.compute_monthly_retention(members, STUDY, ["branch"]), ["branch"]
    )


def retention_month_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report April 2017's changes by building the table as of March 31 and refreshing it with all closures."""
    inputs = load_retention_inputs(spark, data_dir)
    march_study = StudyConfig(end_month="201703")
    closures_as_of_march = inputs.closures.filter(
        F.to_date("loaded_at") <= march_study.end_day
    )
    table = RetentionTable(spark, folder or make_scratch_path(spark, "retention"))
    table.rebuild(
        inputs._replace(closures=closures_as_of_march), march_study, march_study.cohorts
    )
    return table.refresh(inputs, STUDY)


def cohort_branch_counts(
    spark: SparkSession, data_dir: str, sql: str = ROWS_PER_BRANCH
) -> DataFrame:
    """Run ad hoc SQL on the cohort rows. The default query counts rows per cohort and branch.

    The `cohort_accounts` view includes duplicates; `counted_cohort_accounts` has a `copies` count instead.
    """
    counted_accounts = cohorts.counted_cohort_accounts(
        load_retention_inputs(spark, data_dir), STUDY
    )
    register_view(cohorts.replicate_rows(counted_accounts), COHORT_VIEW)
    return query_view(counted_accounts, COUNTED_VIEW, sql)


def cohort_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, distinct accounts and distinct persons per cohort."""
    return audits.compute_cohort_sizes(load_retention_inputs(spark, data_dir), STUDY)


def cohort_exclusion_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count account rows per branch and exclusion reason, and quarantine the excluded rows."""
    return audits.audit_exclusions(
        load_retention_inputs(spark, data_dir),
        STUDY,
        folder or make_scratch_path(spark, "excluded"),
    )


def closure_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unclosed accounts, accounts with multiple closures, orphan closures and join fan-out per branch."""
    inputs = load_retention_inputs(spark, data_dir)
    return audits.audit_closure_match(inputs.accounts, inputs.closures)


REPORTS = (
    cohort_accounts,
    cohort_members,
    cohort_retention,
    retention_curve,
    retention_by_branch,
    retention_month_refresh,
    cohort_branch_counts,
    cohort_distinct_persons,
    cohort_exclusion_audit,
    closure_match_audit,
)
