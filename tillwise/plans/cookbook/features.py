"""Sampling, imputation, encoding and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arrays import argmax
from tillwise.functions.columns import assemble_nullable_vector, string_array_literal
from tillwise.operators.cleaning import fill_constant, impute_group_mean
from tillwise.operators.features import Feature, assemble_feature_vector
from tillwise.operators.reshape import collect_levels, one_hot_encode
from tillwise.operators.sampling import undersample
from tillwise.operators.scaling import find_constant_columns, normalize
from tillwise.plans.credit.preparation import IDENTIFIERS, KEY, LABEL, figures
from tillwise.plans.credit.queries import load_train_test
from tillwise.plans.credit.sql import AMOUNT_COLUMNS, APPLICANTS, NUMERIC_COLUMNS
from tillwise.plans.sql_text import expand_template
from tillwise.plans.survey.queries import load_first_wave
from tillwise.plans.survey.questionnaire import FEE_COLS, RESPONDENT_ID_COL, USAGE_COLS
from tillwise.sources.tables import load_table

_SURVEY_RESPONSES = f"SELECT * REPLACE ({expand_template('if(isfinite(@), @, NULL) AS @', USAGE_COLS + FEE_COLS)}) FROM survey_responses"


def even_loan_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all defaulted loans and undersample repaid ones to roughly match; duplicates of a loan are sampled together."""
    loans_df = load_table(spark, data_dir, "loan_outcomes")
    return undersample(loans_df, LABEL, "loan_id", bad_share=0.5).select(
        "loan_id", LABEL
    )


EVEN_LOAN_SAMPLE = """
SELECT loan_id, defaulted FROM loan_outcomes
WHERE defaulted = 1 OR defaulted = 0 AND ('0x' || left(md5(loan_id || ':0'), 8))::BIGINT / 4294967296
    < (SELECT count(*) FILTER (defaulted = 1) / count(*) FILTER (defaulted = 0) FROM loan_outcomes)
"""


def fees_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fees for each survey response, filling missing values with 0 (not paid)."""
    return fill_constant(load_first_wave(spark, data_dir), prefixes=["pg_"]).select(
        RESPONDENT_ID_COL, *FEE_COLS
    )


FEES_WITH_ZEROS = f"SELECT respondent_id, {expand_template('coalesce(@, 0) AS @', FEE_COLS)} FROM ({_SURVEY_RESPONSES})"


def usage_with_town_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage for each survey response, imputing missing values with the mean for the respondent's town."""
    return impute_group_mean(
        load_first_wave(spark, data_dir), ["cidade_vive"], USAGE_COLS
    ).select(RESPONDENT_ID_COL, *USAGE_COLS)


USAGE_WITH_TOWN_MEANS = f"""
SELECT respondent_id, {expand_template("coalesce(@, avg(@) OVER (PARTITION BY cidade_vive), 0) AS @", USAGE_COLS)} FROM ({_SURVEY_RESPONSES})
"""


def varying_test_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set without the numeric features that are constant in the training set."""
    train_df, test_df = load_train_test(spark, data_dir)
    return test_df.drop(*find_constant_columns(train_df, exclude=[*IDENTIFIERS, LABEL]))


def occupation_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the test applicants' occupations using the levels seen in training."""
    train_df, test_df = load_train_test(spark, data_dir)
    return one_hot_encode(
        test_df.select(KEY, "categorica2"),
        collect_levels(train_df, ["categorica2"], keep_missing=True),
    )


def raw_figure_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's key, label and vector of unscaled numeric features, with missing values as 0."""
    train_df = load_table(spark, data_dir, "credit_train")
    return train_df.select(
        KEY,
        LABEL,
        assemble_feature_vector(
            train_df, [Feature(name, name) for name in figures(train_df)]
        ),
    )


RAW_FIGURE_VECTORS = f"""
SELECT row_id, defaulted, [{expand_template("coalesce(@, 0)", NUMERIC_COLUMNS)}] AS features FROM ({APPLICANTS}) WHERE origin = 'train'
"""


def amounts_as_training_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the test applicants' amounts to z-scores using training set statistics."""
    train_df, test_df = load_train_test(spark, data_dir)
    return normalize(test_df, AMOUNT_COLUMNS, "zscore", fit_on=train_df).select(
        KEY, *AMOUNT_COLUMNS
    )


_Z_SCORE = "(@ - avg(@) FILTER (origin = 'train') OVER ()) / stddev_samp(@) FILTER (origin = 'train') OVER () AS @"

AMOUNTS_AS_TRAINING_Z_SCORES = f"SELECT row_id, {expand_template(_Z_SCORE, AMOUNT_COLUMNS)} FROM ({APPLICANTS}) QUALIFY origin = 'test'"


def usage_from_zero_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage for each survey response, min-max scaled to [0, 1] per service."""
    return normalize(load_first_wave(spark, data_dir), USAGE_COLS, "minmax").select(
        RESPONDENT_ID_COL, *USAGE_COLS
    )


USAGE_FROM_ZERO_TO_ONE = f"""
SELECT respondent_id, {expand_template("(@ - min(@) OVER ()) / (max(@) OVER () - min(@) OVER ()) AS @", USAGE_COLS)} FROM ({_SURVEY_RESPONSES})
"""


def most_used_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used service for each survey response, breaking ties by column order."""
    responses_df = load_first_wave(spark, data_dir)
    service = F.get(
        string_array_literal(USAGE_COLS),
        argmax(assemble_nullable_vector(responses_df, USAGE_COLS)),
    )
    return responses_df.select(RESPONDENT_ID_COL, service.alias("service"))


MOST_USED_SERVICE = f"""
SELECT respondent_id, CASE greatest({expand_template("@", USAGE_COLS)}) {expand_template("WHEN @ THEN '@'", USAGE_COLS, " ")} END AS service
FROM ({_SURVEY_RESPONSES})
"""
