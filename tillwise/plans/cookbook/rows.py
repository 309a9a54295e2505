"""Column selection, derived columns, filtering, sorting and unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import if_else, present
from tillwise.functions.dates import first_day, in_period_or_missing
from tillwise.functions.metrics import APPROVAL_CUTOFF
from tillwise.operators import selection
from tillwise.operators.joins import union_by_name
from tillwise.operators.ordering import (
    add_row_numbers,
    get_rows_at_positions,
    sort_rows,
)
from tillwise.plans.credit.sql import AMOUNT_COLUMNS, APPLICANTS
from tillwise.plans.retention.queries import STUDY
from tillwise.plans.scores.loans import LABEL_COL, SCORE_COL, has_valid_score
from tillwise.plans.scores.queries import load_outcomes
from tillwise.plans.scores.sql import KNOWN_OUTCOMES
from tillwise.plans.sql_text import expand_template
from tillwise.plans.survey.questionnaire import FEE_COLS
from tillwise.sources.tables import load_table


def account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts and their holders, selecting the columns in list order."""
    columns = ["branch", "account_id", "person_id", "opened_on"]
    return selection.select_columns(
        load_table(spark, data_dir, "bank_accounts"), columns
    )


ACCOUNT_HOLDERS = "SELECT branch, account_id, person_id, opened_on FROM bank_accounts"


def loans_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the loan ID (by position), person ID and reporting timestamp from the loan outcomes."""
    return selection.drop_columns(
        load_table(spark, data_dir, "loan_outcomes"), [0, "person_id", "reported_at"]
    )


LOANS_WITHOUT_IDS = "SELECT branch, anomes, bureau_score, defaulted FROM loan_outcomes"


def amounts_in_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale every amount column in the training set to thousands."""
    train = load_table(spark, data_dir, "credit_train")
    scaled_df = selection.map_columns(
        train, lambda amount: amount / 1000, prefixes=["VLR_"]
    )
    return scaled_df.select("row_id", *AMOUNT_COLUMNS)


AMOUNTS_IN_THOUSANDS = f"SELECT row_id, {expand_template('@ / 1000 AS @', AMOUNT_COLUMNS)} FROM ({APPLICANTS}) WHERE origin = 'train'"


def debt_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training applicant's net debt and its equivalent in months of income."""
    train = load_table(spark, data_dir, "credit_train")
    derived_cols = {
        "net_debt": present(train, "vlr_debt") - present(train, "vlr_savings"),
        "months_of_income": F.try_divide("net_debt", present(train, "vlr_income")),
    }
    return selection.derive_columns(train, derived_cols).select("row_id", *derived_cols)


DEBT_BURDEN = f"""
SELECT row_id, vlr_debt - vlr_savings AS net_debt, net_debt / nullif(vlr_income, 0) AS months_of_income
FROM ({APPLICANTS}) WHERE origin = 'train'
"""


def overstretched_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test applicants in arrears with high credit utilization, or in debt with no stated income."""
    test = load_table(spark, data_dir, "credit_test")
    in_arrears_near_limit = (present(test, "utilization") > 0.8) & (
        present(test, "variavel_arrears") >= 1
    )
    has_debt_without_income = present(test, "vlr_income").isNull() & (
        present(test, "vlr_debt") > 0
    )
    return test.filter(in_arrears_near_limit | has_debt_without_income).select(
        "row_id", "person_id", "anomes"
    )


OVERSTRETCHED_APPLICANTS = f"""
SELECT row_id, person_id, anomes FROM ({APPLICANTS})
WHERE origin = 'test' AND (utilization > 0.8 AND variavel_arrears >= 1 OR vlr_income IS NULL AND vlr_debt > 0)
"""


def closures_in_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closures that fall within the retention study period or have no closure date."""
    in_scope = in_period_or_missing(
        F.col("closed_on"), F.lit(first_day(STUDY.first_cohort)), STUDY.end_day
    )
    return (
        load_table(spark, data_dir, "account_closures")
        .filter(in_scope)
        .select("account_id", "branch", "closed_on")
    )


CLOSURES_IN_STUDY = """
SELECT account_id, branch, closed_on FROM account_closures
WHERE closed_on IS NULL OR strftime(closed_on, '%Y%m') BETWEEN '201201' AND '201704'
"""


def forms_with_all_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survey responses with no missing fee values."""
    complete_df = selection.drop_incomplete(
        load_table(spark, data_dir, "survey_responses"), prefixes=["pg_"]
    )
    return complete_df.select("respondent_id", *FEE_COLS)


FORMS_WITH_ALL_FEES = f"""
SELECT respondent_id, {expand_template("@", FEE_COLS)} FROM survey_responses WHERE {expand_template("isfinite(@)", FEE_COLS, " AND ")}
"""


def applicants_by_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort test applicants by debt descending, nulls last, and add row numbers."""
    test = load_table(spark, data_dir, "credit_test")
    debts = test.select("row_id", present(test, "vlr_debt").alias("vlr_debt"))
    return add_row_numbers(
        sort_rows(debts, ["vlr_debt", "row_id"], descending=["vlr_debt"]), "place"
    )


APPLICANTS_BY_DEBT = f"""
SELECT row_id, vlr_debt, row_number() OVER (ORDER BY vlr_debt DESC NULLS LAST, row_id) AS place
FROM ({APPLICANTS}) WHERE origin = 'test'
"""


def first_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first test record, ordering by key because tables have no inherent row order."""
    test = load_table(spark, data_dir, "credit_test")
    return get_rows_at_positions(test, "row_id", [0]).select(
        "place", "row_id", "person_id", "anomes"
    )


FIRST_APPLICANT = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS place, row_id, person_id, anomes FROM credit_test QUALIFY place = 0
"""


def account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union account openings and closures by name, filling missing columns with null."""
    openings = load_table(spark, data_dir, "bank_accounts").select(
        "account_id", "branch", "person_id", "opened_on"
    )
    closures = load_table(spark, data_dir, "account_closures").select(
        "branch", "account_id", "closed_on"
    )
    return union_by_name(openings, closures)


ACCOUNT_EVENTS = """
SELECT account_id, branch, person_id, opened_on FROM bank_accounts
UNION ALL BY NAME SELECT branch, account_id, closed_on FROM account_closures
"""


def bureau_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each loan's approval decision from the bureau score alone, or null if it has no valid score."""
    is_approved = F.when(has_valid_score(), F.col(SCORE_COL)) <= APPROVAL_CUTOFF
    decision = if_else(is_approved, F.lit("approved"), F.lit("declined"))
    return load_table(spark, data_dir, "loan_outcomes").select(
        "loan_id", decision.alias("decision")
    )


BUREAU_DECISIONS = """
SELECT loan_id, CASE WHEN NOT isfinite(bureau_score) THEN NULL
                     WHEN bureau_score BETWEEN 0 AND 0.12 THEN 'approved'
                     WHEN bureau_score BETWEEN 0 AND 1 THEN 'declined' END AS decision
FROM loan_outcomes
"""


def score_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute error, squared error and Pearson residual of each loan's score."""
    score = F.col(SCORE_COL)
    residual = F.col(LABEL_COL) - F.col(SCORE_COL)
    return load_outcomes(spark, data_dir).select(
        "loan_id",
        F.abs(residual).alias("absolute_error"),
        F.pow(residual, 2).alias("squared_error"),
        F.try_divide(residual, F.sqrt(score * (1 - score))).alias("pearson_residual"),
    )


SCORE_RESIDUALS = f"""
SELECT loan_id, abs(defaulted - score) AS absolute_error, pow(defaulted - score, 2) AS squared_error,
       (defaulted - score) / nullif(sqrt(score * (1 - score)), 0) AS pearson_residual
FROM ({KNOWN_OUTCOMES})
"""
