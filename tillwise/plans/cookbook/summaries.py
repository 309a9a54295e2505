"""Counting, aggregating and reshaping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.labels import band, join_labels, pad_code
from tillwise.operators import aggregates, reshape
from tillwise.operators.sampling import class_balance
from tillwise.plans.credit.preparation import CATEGORICAL_COLUMNS
from tillwise.plans.retention.cohorts import ACCOUNT_KEY, UNIT_WIDTH
from tillwise.plans.sql_text import expand_template, build_null_propagating_aggs
from tillwise.plans.survey.queries import load_first_wave
from tillwise.plans.survey.questionnaire import (
    AGE_BANDS,
    FEE_COLS,
    RESPONDENT_ID_COL,
    USAGE_COLS,
    filter_identified_responses,
)
from tillwise.sources.tables import load_table


def payers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good, bad and unlabelled loan rows per branch."""
    class_counts = class_balance(
        load_table(spark, data_dir, "loan_outcomes"), "defaulted", by=["branch"]
    )
    return class_counts.select("branch", "good", "bad", "unlabelled")


PAYERS_PER_BRANCH = """
SELECT branch, count(*) FILTER (defaulted = 0) AS good, count(*) FILTER (defaulted = 1) AS bad,
       count(*) - good - bad AS unlabelled
FROM loan_outcomes GROUP BY branch
"""


def forms_per_state_and_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey responses by state and occupation."""
    return (
        load_first_wave(spark, data_dir)
        .groupBy("estado", "atividade")
        .agg(F.count("*").alias("n"))
    )


FORMS_PER_STATE_AND_OCCUPATION = (
    "SELECT estado, atividade, count(*) AS n FROM survey_responses GROUP BY ALL"
)


def applicant_finances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total inquiries, mean income and maximum debt per person; each is null if any input is missing."""
    aggregations = {"variavel_inquiries": F.sum, "vlr_income": F.avg, "vlr_debt": F.max}
    return aggregates.group_aggregate(
        load_table(spark, data_dir, "credit_train"), ["person_id"], aggregations
    )


APPLICANT_FINANCES = f"""
SELECT person_id, {build_null_propagating_aggs("sum", ["variavel_inquiries"])}, {build_null_propagating_aggs("avg", ["vlr_income"])},
       {build_null_propagating_aggs("max", ["vlr_debt"])}
FROM credit_train GROUP BY person_id
"""


def final_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed account's latest closure date (null if any date is missing) and first loaded reason."""
    closures = load_table(spark, data_dir, "account_closures")
    return aggregates.merge_entity_records(
        closures, ACCOUNT_KEY, "closed_on", ["reason"], order_by=["loaded_at"]
    )


FINAL_CLOSURES = """
SELECT account_id, branch, if(count(closed_on) = count(*), max(closed_on), NULL) AS closed_on,
       first(reason ORDER BY loaded_at, reason NULLS FIRST) AS reason
FROM account_closures GROUP BY account_id, branch
"""


def borrowers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct borrowers per branch."""
    loans = load_table(spark, data_dir, "loan_outcomes")
    return loans.groupBy("branch").agg(F.count_distinct("person_id").alias("persons"))


BORROWERS_PER_BRANCH = "SELECT branch, count(DISTINCT person_id) AS persons FROM loan_outcomes GROUP BY branch"

_UNPIVOT_USAGE = f"unnest({list(USAGE_COLS)}) AS service, unnest([{expand_template('if(isfinite(@), @, NULL)', USAGE_COLS)}]) AS times"


def usage_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample variance and standard deviation of each service's usage."""
    statistics = aggregates.column_statistics(
        load_first_wave(spark, data_dir), USAGE_COLS
    )
    return statistics.select("column_name", "variance", "deviation")


USAGE_DISPERSION = f"""
SELECT service AS column_name, var_samp(times) AS variance, stddev_samp(times) AS deviation
FROM (SELECT {_UNPIVOT_USAGE} FROM survey_responses) GROUP BY service
"""


def unanswered_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of missing values across the survey's usage and fee columns."""
    return aggregates.missing_share(
        load_first_wave(spark, data_dir).select(*USAGE_COLS, *FEE_COLS)
    )


UNANSWERED_SHARE = f"""
SELECT count(*) AS n_rows,
       16 * n_rows - ({expand_template("count(*) FILTER (isfinite(@))", USAGE_COLS + FEE_COLS, " + ")}) AS missing_cells,
       missing_cells / nullif(16 * n_rows, 0) AS missing_share
FROM survey_responses
"""


def outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate loan rows by origination month and outcome, with one column per observed outcome."""
    return reshape.crosstab(
        load_table(spark, data_dir, "loan_outcomes"), ["anomes"], "defaulted"
    )


def answer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the first question into one count column per answer, with one row per respondent."""
    responses = filter_identified_responses(load_first_wave(spark, data_dir))
    return reshape.pivot_level_counts(
        responses, RESPONDENT_ID_COL, reshape.collect_levels(responses, ["p1"])
    )


def applicant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute application count, `counts` by product, total debt and mean income per person in one aggregation."""
    train = load_table(spark, data_dir, "credit_train")
    product_levels = reshape.collect_levels(train, ["categorica1"])
    return reshape.build_entity_profile(
        train, "person_id", product_levels, {"vlr_debt": F.sum, "vlr_income": F.avg}
    )


APPLICANT_PROFILES = f"""
SELECT person_id, n_rows, [len([p FOR p IN products IF p = level]) FOR level IN levels] AS counts, vlr_debt, vlr_income
FROM (
    SELECT person_id, count(*) AS n_rows, list(categorica1) AS products,
           {build_null_propagating_aggs("sum", ["vlr_debt"])}, {build_null_propagating_aggs("avg", ["vlr_income"])},
           (SELECT list_sort(list_distinct(list(categorica1))) FROM credit_train) AS levels
    FROM credit_train GROUP BY person_id
)
"""


def usage_in_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot usage to one row per survey response and service, dropping missing values."""
    return reshape.unpivot_non_null(
        load_first_wave(spark, data_dir),
        [RESPONDENT_ID_COL],
        USAGE_COLS,
        "service",
        "times",
    )


USAGE_IN_LONG_FORM = f"FROM (SELECT respondent_id, {_UNPIVOT_USAGE} FROM survey_responses) WHERE times IS NOT NULL"


def accounts_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account rows per branch and service unit, with both the unpadded and zero-padded unit code."""
    unit_code, padded_code = (
        pad_code(F.col("unit_code"), UNIT_WIDTH, pad) for pad in ("", "0")
    )
    accounts = load_table(spark, data_dir, "bank_accounts")
    return accounts.groupBy(
        "branch", unit_code.alias("unit"), padded_code.alias("padded")
    ).agg(F.count("*").alias("n"))


ACCOUNTS_PER_UNIT = """
SELECT branch, left(unit_code, 2) AS unit, lpad(unit_code, 2, '0') AS padded, count(*) AS n
FROM bank_accounts GROUP BY ALL
"""


def product_and_occupation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows by concatenated product and occupation label."""
    label = join_labels(*map(F.col, CATEGORICAL_COLUMNS)).alias("grupo")
    return (
        load_table(spark, data_dir, "credit_train")
        .groupBy(label)
        .agg(F.count("*").alias("n"))
    )


PRODUCT_AND_OCCUPATION_MIX = """
SELECT coalesce(categorica1, 'NA') || ' :: ' || coalesce(categorica2, 'NA') AS grupo, count(*) AS n
FROM credit_train GROUP BY ALL
"""


def forms_per_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey responses per age band, grouping minors and missing ages under null."""
    age_band = band(F.col("idade"), AGE_BANDS).alias("age_band")
    return (
        load_first_wave(spark, data_dir).groupBy(age_band).agg(F.count("*").alias("n"))
    )


FORMS_PER_AGE_BAND = """
SELECT CASE WHEN idade >= 60 THEN '60-100 anos' WHEN idade >= 35 THEN '35-60 anos'
            WHEN idade >= 18 THEN '18-35 anos' END AS age_band, count(*) AS n
FROM survey_responses GROUP BY ALL
"""
