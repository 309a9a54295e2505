"""Date handling and monthly time series queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import dates
from tillwise.functions.columns import string_array_literal
from tillwise.operators.ordering import period_index, running_sum
from tillwise.operators.reshape import expand_grid, zero_fill_series
from tillwise.operators.selection import drop_latest_period
from tillwise.plans.retention.cohorts import AGE_BANDS, TOWN_BANDS
from tillwise.plans.retention.queries import STUDY
from tillwise.plans.retention.sql import STUDY_MONTHS
from tillwise.sources.tables import load_table


def _count_by_month(df: DataFrame, date_col: str, *group_cols: str) -> DataFrame:
    month = dates.month_key(F.col(date_col)).alias("month")
    return (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(*group_cols, month)
        .agg(F.count("*").alias("n"))
    )


def _study_months() -> Column:
    return string_array_literal(dates.month_keys(STUDY.first_cohort, STUDY.end_month))


_CLOSURES_PER_BRANCH_MONTH = """
SELECT branch, strftime(closed_on, '%Y%m') AS month, count(*) AS n
FROM account_closures WHERE closed_on IS NOT NULL GROUP BY ALL
"""


def openings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account rows by opening month."""
    return _count_by_month(load_table(spark, data_dir, "bank_accounts"), "opened_on")


OPENINGS_PER_MONTH = """
SELECT strftime(opened_on, '%Y%m') AS month, count(*) AS n FROM bank_accounts WHERE opened_on IS NOT NULL GROUP BY ALL
"""


def outcome_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's origination month bounds and the days from month end until its outcome was reported."""
    month_start, month_end = dates.month_bounds(F.col("anomes"))
    return load_table(spark, data_dir, "loan_outcomes").select(
        "loan_id",
        month_start.alias("month_start"),
        month_end.alias("month_end"),
        F.datediff("reported_at", month_end).alias("delay"),
    )


OUTCOME_DELAYS = """
SELECT loan_id, try_strptime(anomes::VARCHAR, '%Y%m')::DATE AS month_start, last_day(month_start) AS month_end,
       (reported_at::DATE - month_end)::INT AS delay
FROM loan_outcomes
"""


def loans_awaiting_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loan rows awaiting an outcome in each month, from origination through the reporting month inclusive."""
    origination_month = dates.month_bounds(F.col("anomes"))[0]
    reporting_month = F.trunc("reported_at", "month")
    loans = load_table(spark, data_dir, "loan_outcomes")
    interval_counts = loans.groupBy(
        origination_month.alias("granted"), reporting_month.alias("reported")
    ).count()
    pending_df = interval_counts.withColumn(
        "day", F.explode(dates.month_sequence(F.col("granted"), F.col("reported")))
    )
    return pending_df.groupBy(dates.month_key(F.col("day")).alias("month")).agg(
        F.sum("count").alias("n")
    )


LOANS_AWAITING_OUTCOME = """
SELECT strftime(day, '%Y%m') AS month, count(*) AS n
FROM (
    SELECT unnest(generate_series(try_strptime(anomes::VARCHAR, '%Y%m'), reported_at, INTERVAL 1 MONTH)) AS day
    FROM loan_outcomes
) GROUP BY ALL
"""


def ages_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's age on the account opening date."""
    age = dates.age_years(F.col("born_on"), F.col("opened_on"))
    return load_table(spark, data_dir, "bank_accounts").select(
        "account_id", "branch", "person_id", age.alias("age")
    )


AGES_AT_OPENING = "SELECT account_id, branch, person_id, (opened_on - born_on) / 365::DOUBLE AS age FROM bank_accounts"


def closures_per_full_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closure rows by month, excluding the latest month because it is still incomplete."""
    return drop_latest_period(
        _count_by_month(load_table(spark, data_dir, "account_closures"), "closed_on"),
        "month",
    )


CLOSURES_PER_FULL_MONTH = f"""
SELECT month, sum(n)::BIGINT AS n FROM ({_CLOSURES_PER_BRANCH_MONTH}) GROUP BY month QUALIFY month < max(month) OVER ()
"""


def gap_free_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closure rows per branch and month, zero-filling missing months in the study period."""
    counts = _count_by_month(
        load_table(spark, data_dir, "account_closures"), "closed_on", "branch"
    )
    return zero_fill_series(counts, ["branch"], "month", _study_months(), ["n"])


GAP_FREE_CLOSURES = f"""
WITH counts AS ({_CLOSURES_PER_BRANCH_MONTH})
SELECT branch, month, sum(n)::BIGINT AS n
FROM (
    FROM counts UNION ALL
    SELECT branch, unnest((SELECT list(month) FROM ({STUDY_MONTHS}))), 0 FROM (SELECT DISTINCT branch FROM counts)
) GROUP BY ALL
"""


def cumulative_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closure rows per branch and month, with a running total for each branch."""
    counts = _count_by_month(
        load_table(spark, data_dir, "account_closures"), "closed_on", "branch"
    )
    return counts.withColumn("n_total", running_sum("n", ["branch"], "month"))


CUMULATIVE_CLOSURES = f"""
SELECT *, (sum(n) OVER (PARTITION BY branch ORDER BY month))::BIGINT AS n_total FROM ({_CLOSURES_PER_BRANCH_MONTH})
"""


def borrowing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's distinct loan origination months, numbered chronologically."""
    months = (
        load_table(spark, data_dir, "loan_outcomes")
        .select("person_id", "anomes")
        .dropna()
        .distinct()
    )
    return months.withColumn("nth_month", period_index(["person_id"], "anomes"))


BORROWING_MONTHS = """
SELECT DISTINCT person_id, anomes, dense_rank() OVER (PARTITION BY person_id ORDER BY anomes)::INT AS nth_month
FROM loan_outcomes WHERE person_id IS NOT NULL AND anomes IS NOT NULL
"""


def reporting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention report grid: each branch with accounts by month, age band and town population band."""
    branches = load_table(spark, data_dir, "bank_accounts").select("branch").distinct()
    age_bands = string_array_literal(AGE_BANDS.labels)
    population_bands = string_array_literal(TOWN_BANDS.labels)
    return expand_grid(
        branches, month=_study_months(), age_band=age_bands, pop_band=population_bands
    )


REPORTING_GRID = f"""
SELECT *, unnest({list(TOWN_BANDS.labels)}) AS pop_band FROM (
    SELECT *, unnest({list(AGE_BANDS.labels)}) AS age_band FROM (
        SELECT branch, unnest((SELECT list(month) FROM ({STUDY_MONTHS}))) AS month
        FROM (SELECT DISTINCT branch FROM bank_accounts)
    )
)
"""
