"""Convert raw applicant rows into standardized feature vectors.

Every numeric column other than the identifiers and the label is a feature. Its prefix determines how
missing values are handled: counts and amounts are zero-filled, and rows missing a required feature are dropped.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import numeric_columns, filter_by_prefix
from tillwise.operators.cleaning import fill_constant, impute_group_mean
from tillwise.operators.features import (
    Feature,
    assemble_feature_vector,
    fit_feature_scales,
)
from tillwise.operators.joins import union_by_name
from tillwise.operators.reshape import MAX_LEVELS, CategoryLevel, collect_levels
from tillwise.operators.selection import drop_incomplete

KEY = "row_id"
LABEL = "defaulted"
IDENTIFIERS = (KEY, "person_id", "anomes")
CATEGORICAL_COLUMNS = ("categorica1", "categorica2")

# Column prefixes for counts and amounts (missing means 0) and for features required in every row.
ZERO_FILL_PREFIXES = ("variavel_", "vlr_")
REQUIRED_PREFIXES = ("var_",)


class PreparedDataset(NamedTuple):
    """A DataFrame with a `features` vector column, and the feature definitions in vector order."""

    rows: DataFrame
    features: list[Feature]


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test sets, with a leading `origin` column identifying the split."""
    splits = {"train": train, "test": test}
    return union_by_name(
        *(
            df.select(F.lit(origin).alias("origin"), "*")
            for origin, df in splits.items()
        )
    )


def figures(applicants: DataFrame) -> list[str]:
    """Return the numeric feature column names in schema order."""
    return [
        name
        for name in numeric_columns(applicants)
        if name not in (*IDENTIFIERS, LABEL)
    ]


def get_optional_numeric_columns(applicants: DataFrame) -> list[str]:
    """Return the numeric feature columns that are neither zero-filled nor required."""
    excluded_cols = filter_by_prefix(
        applicants.columns, ZERO_FILL_PREFIXES + REQUIRED_PREFIXES
    )
    return [name for name in figures(applicants) if name not in excluded_cols]


def collect_category_levels(
    train: DataFrame, max_levels: int = MAX_LEVELS
) -> list[CategoryLevel]:
    """Collect the levels of the categorical columns, representing null as 'NA'."""
    return collect_levels(
        train, CATEGORICAL_COLUMNS, keep_missing=True, max_levels=max_levels
    )


def filter_labelled(applicants: DataFrame) -> DataFrame:
    """Keep applicants whose label is 0 or 1."""
    return applicants.filter(F.col(LABEL).isin(0, 1))


def apply_missing_value_rules(applicants: DataFrame) -> DataFrame:
    """Drop rows missing a required feature, and fill missing counts and amounts with 0."""
    return fill_constant(
        drop_incomplete(applicants, REQUIRED_PREFIXES), ZERO_FILL_PREFIXES
    )


def clean_training_rows(train: DataFrame) -> DataFrame:
    """Keep labelled rows, apply the missing-value rules, and impute optional numeric features with the class mean.

    Imputation uses the label, so this is never applied to rows that will be scored, to avoid target leakage.
    """
    return impute_group_mean(
        apply_missing_value_rules(filter_labelled(train)),
        [LABEL],
        get_optional_numeric_columns(train),
    )


def prepare_training_set(
    train: DataFrame, max_levels: int = MAX_LEVELS
) -> PreparedDataset:
    """Fit and standardize the features (numeric first, then one-hot), dropping any with zero variance."""
    cleaned_df = clean_training_rows(train)
    numeric_features = [Feature(name, name) for name in figures(train)]
    one_hot_features = [
        Feature.of_level(level) for level in collect_category_levels(train, max_levels)
    ]
    features = [
        feature
        for feature in fit_feature_scales(
            cleaned_df, numeric_features + one_hot_features
        )
        if feature.scale.spread
    ]
    return PreparedDataset(
        cleaned_df.select("*", assemble_feature_vector(cleaned_df, features)), features
    )


def prepare_applicants(
    applicants: DataFrame, features: Sequence[Feature], rescale: bool = False
) -> DataFrame:
    """Apply the missing-value rules and add the `features` vector, without using the label.

    With `rescale`, the data is standardized with its own means and standard deviations instead of the fitted ones.
    This compensates for drift between periods, but makes each row's features depend on the other rows.
    """
    cleaned_df = apply_missing_value_rules(applicants)
    return cleaned_df.select(
        "*",
        assemble_feature_vector(
            cleaned_df,
            fit_feature_scales(cleaned_df, features) if rescale else features,
        ),
    )
