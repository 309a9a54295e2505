"""Account openings, closures and customer counts per branch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_key, month_ordinal, ordinal_to_month_key
from tillwise.operators.joins import union_by_name
from tillwise.operators.ordering import running_sum
from tillwise.operators.reshape import zero_fill_series
from tillwise.plans.retention.cohorts import ACCOUNT_KEY, PERSON_TYPE_INDIVIDUAL

# 2 ** 16 HyperLogLog registers: a standard error of 0.4% for at most 64 KB per branch.
HLL_LG_CONFIG_K = 16


def compute_account_lifetimes(accounts: DataFrame, closures: DataFrame) -> DataFrame:
    """Return each account's earliest opening date and its latest closure on or after that date, if any."""
    combined_df = union_by_name(
        accounts.select(*ACCOUNT_KEY, "opened_on"),
        closures.select(*ACCOUNT_KEY, "closed_on"),
    )
    opened_on = F.min("opened_on")
    closed_on = F.max("closed_on")
    return (
        combined_df.groupBy(*ACCOUNT_KEY)
        .agg(
            opened_on.alias("opened_on"),
            F.when(closed_on >= opened_on, closed_on).alias("closed_on"),
        )
        .filter(F.col("opened_on").isNotNull())
    )


def compute_monthly_flow(
    lifetimes_df: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Count accounts `opened`, `closed` and open at month end per branch and month, zero-filling gaps."""
    first_ordinal = month_ordinal(F.lit(first_month))
    last_ordinal = month_ordinal(F.lit(last_month))

    def build_event(date_col: str, opened: int, closed: int) -> Column:
        # Clamp out-of-range months to one bucket on each side. Null closure dates go in the upper bucket.
        step = F.greatest(
            F.least(month_ordinal(month_key(F.col(date_col))), last_ordinal + 1),
            first_ordinal - 1,
        )
        return F.struct(
            step.alias("step"),
            F.lit(opened).alias("opened"),
            F.lit(closed).alias("closed"),
        )

    events_df = lifetimes_df.select(
        "branch",
        F.inline(
            F.array(build_event("opened_on", 1, 0), build_event("closed_on", 0, 1))
        ),
    )
    totals_df = events_df.groupBy("branch", "step").agg(
        *(F.sum(name).alias(name) for name in ("opened", "closed"))
    )
    series_df = zero_fill_series(
        totals_df,
        ["branch"],
        "step",
        F.sequence(first_ordinal, last_ordinal),
        ["opened", "closed"],
    )
    open_accounts = running_sum("opened", ["branch"], "step") - running_sum(
        "closed", ["branch"], "step"
    )
    return (
        series_df.withColumn("open_accounts", open_accounts)
        .filter(F.col("step").between(first_ordinal, last_ordinal))
        .select(
            "branch",
            ordinal_to_month_key(F.col("step")).alias("month"),
            "opened",
            "closed",
            "open_accounts",
        )
    )


def estimate_distinct_persons(accounts: DataFrame) -> DataFrame:
    """Count rows and approximate distinct individuals per branch, plus a bank-wide total with a null branch.

    The total merges the per-branch HLL sketches, so the accounts are scanned only once.
    """
    per_branch_df = (
        accounts.filter(F.col("person_type") == PERSON_TYPE_INDIVIDUAL)
        .groupBy("branch")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("person_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    total_df = per_branch_df.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # An unmerged sketch's estimate depends on input order. A self-union forces an estimate from the
    # registers alone, which are unaffected by row order or duplicates.
    approx_persons = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return union_by_name(per_branch_df, total_df).select(
        "branch", "n_rows", approx_persons.alias("persons")
    )
