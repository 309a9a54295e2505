"""Audits of the retention study's inputs and exclusions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import union_by_name
from tillwise.operators.reshape import zero_fill_series
from tillwise.plans.retention import cohorts
from tillwise.plans.retention.cohorts import (
    ACCOUNT_KEY,
    REASON_KEPT,
    Ledger,
    StudyConfig,
)
from tillwise.runtime import checkpoint
from tillwise.sources.store import publish


def compute_cohort_sizes(inputs: Ledger, study: StudyConfig) -> DataFrame:
    """Count the rows, distinct accounts and persons in `cohort_accounts` per cohort, including empty cohorts.

    Row counts are derived without materializing the join fan-out: each account row contributes its town's row
    count times the number of its closure rows that are undated or on or after its first eligible closure.
    """
    eligible_closure_count = F.coalesce(
        F.get("rows_from_day", "early_days"), F.lit(0)
    ) + F.col("undated_rows")
    sizes_df = (
        cohorts.get_eligible_accounts(
            inputs, study, _summarize_closures_with_counts(inputs.closures, study)
        )
        .groupBy("cohort")
        .agg(
            F.sum(
                F.coalesce(eligible_closure_count, F.lit(1)) * F.col("town_rows")
            ).alias("n_rows"),
            F.count_distinct(*ACCOUNT_KEY).alias("accounts"),
            F.count_distinct("person_id").alias("persons"),
        )
    )
    return zero_fill_series(
        sizes_df, [], "cohort", F.lit(study.cohorts), ["n_rows", "accounts", "persons"]
    )


def audit_exclusions(
    inputs: Ledger, study: StudyConfig, excluded_path: str
) -> DataFrame:
    """Write the account rows excluded from the study, and count all rows by branch and reason."""
    is_excluded = F.col("reason") != REASON_KEPT
    excluded_row = F.when(is_excluded, F.struct(*inputs.accounts.columns)).alias("row")
    closure_summary_df = cohorts.summarize_closures(inputs.closures, study)
    reasons_df = checkpoint(
        cohorts.add_exclusion_reason(inputs, study, closure_summary_df).select(
            "branch", "reason", excluded_row
        )
    )
    publish(reasons_df.filter(is_excluded).select("row.*", "reason"), excluded_path)
    return reasons_df.groupBy("branch", "reason").agg(F.count("*").alias("n"))


def audit_closure_match(accounts: DataFrame, closures: DataFrame) -> DataFrame:
    """Report account-to-closure match counts and the expected join row count per branch.

    The join is never executed: both tables are counted per account in a single aggregation.
    """
    combined_df = union_by_name(
        accounts.select(*ACCOUNT_KEY, F.lit(True).alias("is_holder")),
        closures.select(*ACCOUNT_KEY, F.lit(False).alias("is_holder")),
    )
    per_account_df = combined_df.groupBy(*ACCOUNT_KEY).agg(
        F.count_if("is_holder").alias("holders"),
        F.count_if(~F.col("is_holder")).alias("closures"),
    )
    has_account = F.col("holders") > 0
    closure_count = F.col("closures")
    return per_account_df.groupBy("branch").agg(
        F.count_if(has_account).alias("accounts"),
        F.count_if(has_account & (closure_count == 0)).alias("unclosed"),
        F.count_if(has_account & (closure_count >= 2)).alias("multi_closed"),
        F.sum(F.when(has_account, 0).otherwise(closure_count)).alias("orphan_closures"),
        F.sum(F.col("holders") * F.greatest(closure_count, F.lit(1))).alias(
            "paired_rows"
        ),
    )


def _summarize_closures_with_counts(
    closures: DataFrame, study: StudyConfig
) -> DataFrame:
    """Return the `summarize_closures` columns plus the `undated_rows` and `rows_from_day` counts.

    For each closure date, `rows_from_day` counts the rows from that date to the end of the study.
    """
    closed_on = F.col("closed_on")
    observed_date = F.when(study.observes(closed_on), closed_on)
    per_day_df = closures.groupBy(*ACCOUNT_KEY, observed_date.alias("day")).agg(
        F.count(observed_date).alias("rows"),
        F.count_if(closed_on.isNull()).alias("undated"),
    )
    reverse_running_count = F.sum("rows").over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy(F.desc("day"))
    )
    return (
        per_day_df.withColumn(
            "from_day_on", F.when(F.col("day").isNotNull(), reverse_running_count)
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            (F.sum("undated") == 0).alias("all_dated"),
            F.sort_array(F.collect_list("day")).alias("closure_days"),
            F.sum("undated").alias("undated_rows"),
            F.sort_array(F.collect_list("from_day_on"), asc=False).alias(
                "rows_from_day"
            ),
        )
    )
