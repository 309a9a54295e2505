"""Lookups, views, joins and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import month_key
from tillwise.operators.joins import (
    join_lookup,
    full_join_all,
    natural_join,
    prevent_broadcast,
)
from tillwise.plans.retention.cohorts import ACCOUNT_KEY, UNIT_KEY, add_cohort_and_unit
from tillwise.plans.retention.queries import cohort_members
from tillwise.plans.retention.sql import COHORT_MEMBERS
from tillwise.runtime import make_scratch_path
from tillwise.sources.csv_files import CSV_OPTIONS, write_csv
from tillwise.sources.tables import (
    load_table,
    create_local_dataframe,
    register_view,
    query_view,
)

HOLDER_KINDS = [(1, "individual"), (2, "company")]


def accounts_per_holder_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account rows by branch and holder type, labelled from a static lookup table registered as a SQL view."""
    holder_types_df = register_view(
        create_local_dataframe(spark, HOLDER_KINDS, "person_type int, kind string"),
        "holder_kinds",
    )
    accounts_df = load_table(spark, data_dir, "bank_accounts").join(
        holder_types_df, "person_type", "left"
    )
    return accounts_df.groupBy("branch", "kind").agg(F.count("*").alias("n"))


ACCOUNTS_PER_HOLDER_KIND = """
SELECT branch, CASE person_type WHEN 1 THEN 'individual' WHEN 2 THEN 'company' END AS kind, count(*) AS n
FROM bank_accounts GROUP BY ALL
"""


def late_closures(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Count each branch's closure rows loaded more than `days` days after closing, using SQL on a named view."""
    sql = "SELECT branch, count_if(datediff(loaded_at, closed_on) > :days) AS late FROM closures GROUP BY branch"
    return query_view(
        load_table(spark, data_dir, "account_closures"), "closures", sql, days=days
    )


LATE_CLOSURES = """
SELECT branch, count(*) FILTER (loaded_at::DATE - closed_on > 30) AS late FROM account_closures GROUP BY branch
"""


def exported_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort members to CSV for use in a spreadsheet, then read them back."""
    members_df = cohort_members(spark, data_dir)
    path = make_scratch_path(spark, "members")
    write_csv(members_df, path)
    return spark.read.csv(path, members_df.schema, **CSV_OPTIONS)


EXPORTED_MEMBERS = COHORT_MEMBERS


def accounts_with_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account and closure date, with a null date for accounts that were never closed."""
    accounts_df = (
        load_table(spark, data_dir, "bank_accounts").select(*ACCOUNT_KEY).distinct()
    )
    closures_df = (
        load_table(spark, data_dir, "account_closures")
        .select(*ACCOUNT_KEY, "closed_on")
        .distinct()
    )
    return prevent_broadcast(closures_df).join(accounts_df, ACCOUNT_KEY, "right")


ACCOUNTS_WITH_CLOSURES = """
SELECT DISTINCT account_id, branch, closed_on FROM account_closures RIGHT JOIN bank_accounts USING (account_id, branch)
"""


def accounts_with_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join account rows to the manually maintained unit populations: one row per match, or null if unmatched."""
    accounts_df = add_cohort_and_unit(load_table(spark, data_dir, "bank_accounts"))
    joined_df = accounts_df.join(
        load_table(spark, data_dir, "unit_population"), UNIT_KEY, "left"
    )
    return joined_df.select(*ACCOUNT_KEY, "person_id", "unit", "population")


ACCOUNTS_WITH_TOWNS = """
SELECT account_id, branch, person_id, unit, population
FROM (SELECT *, left(unit_code, 2) AS unit FROM bank_accounts) LEFT JOIN unit_population USING (unit, branch)
"""


def loans_at_home_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with loans and accounts at the same branch, using a natural join of two aggregates."""
    account_counts_df, loan_counts_df = (
        load_table(spark, data_dir, table)
        .groupBy("person_id", "branch")
        .agg(F.count("*").alias(count_col))
        for table, count_col in (
            ("bank_accounts", "account_rows"),
            ("loan_outcomes", "loan_rows"),
        )
    )
    return natural_join(account_counts_df, prevent_broadcast(loan_counts_df))


LOANS_AT_HOME_BRANCH = """
FROM (SELECT person_id, branch, count(*) AS account_rows FROM bank_accounts GROUP BY ALL)
NATURAL JOIN (SELECT person_id, branch, count(*) AS loan_rows FROM loan_outcomes GROUP BY ALL)
"""


def branch_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings, closures and loans for each branch and month with any activity."""
    sources = {
        "openings": ("bank_accounts", month_key(F.col("opened_on"))),
        "closures": ("account_closures", month_key(F.col("closed_on"))),
        "loans": ("loan_outcomes", F.col("anomes").cast("string")),
    }
    count_dfs = [
        load_table(spark, data_dir, table)
        .groupBy("branch", month.alias("month"))
        .agg(F.count("*").alias(count_col))
        for count_col, (table, month) in sources.items()
    ]
    return full_join_all([df.dropna() for df in count_dfs])


BRANCH_ACTIVITY = """
SELECT branch, month, sum(o)::BIGINT AS openings, sum(c)::BIGINT AS closures, sum(l)::BIGINT AS loans
FROM (
    SELECT branch, strftime(opened_on, '%Y%m') AS month, 1 AS o FROM bank_accounts
    UNION ALL BY NAME SELECT branch, strftime(closed_on, '%Y%m') AS month, 1 AS c FROM account_closures
    UNION ALL BY NAME SELECT branch, anomes::VARCHAR AS month, 1 AS l FROM loan_outcomes
) WHERE branch IS NOT NULL AND month IS NOT NULL GROUP BY ALL
"""


def loans_with_customer_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each loan row with the borrower's earliest account opening date."""
    accounts_df = load_table(spark, data_dir, "bank_accounts")
    customer_since_df = accounts_df.groupBy("person_id").agg(
        F.min("opened_on").alias("customer_since")
    )
    loans_df = load_table(spark, data_dir, "loan_outcomes").select(
        "person_id", "loan_id"
    )
    return join_lookup(loans_df, prevent_broadcast(customer_since_df), ["person_id"])


LOANS_WITH_CUSTOMER_SINCE = """
SELECT person_id, loan_id, (SELECT min(opened_on) FROM bank_accounts WHERE person_id = l.person_id) AS customer_since
FROM loan_outcomes l
"""
