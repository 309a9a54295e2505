"""Branch-level and person-level reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.joins import union_by_name
from tillwise.plans.customers import branches, persons
from tillwise.plans.retention.queries import STUDY
from tillwise.sources.tables import load_table


def branch_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly openings, closures and open accounts per branch, including months with no activity."""
    lifetimes_df = branches.compute_account_lifetimes(
        load_table(spark, data_dir, "bank_accounts"),
        load_table(spark, data_dir, "account_closures"),
    )
    return branches.compute_monthly_flow(
        lifetimes_df, STUDY.first_cohort, STUDY.end_month
    )


def branch_persons_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct individual customers per branch and for the whole bank."""
    return branches.estimate_distinct_persons(
        load_table(spark, data_dir, "bank_accounts")
    )


def person_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts, applications and loans for every person found in any of those sources."""
    accounts, train_df, test_df, loans = (
        load_table(spark, data_dir, name)
        for name in ("bank_accounts", "credit_train", "credit_test", "loan_outcomes")
    )
    return persons.summarize_persons(accounts, union_by_name(train_df, test_df), loans)


REPORTS = (
    branch_monthly_flow,
    branch_persons_approx,
    person_overview,
)
