"""Credit reports: applicant preprocessing, network training, and scoring with the pretrained network.

Reports that write tables use `folder`, which defaults to a new directory under the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import named, present, string_array_literal
from tillwise.operators.drift import compute_psi
from tillwise.operators.features import features_to_df, load_features
from tillwise.operators.networks import sensitivity
from tillwise.operators.reshape import one_hot_encode
from tillwise.plans.credit import audits, monitoring, preparation
from tillwise.plans.credit.model import PROBABILITY, CreditModel
from tillwise.plans.credit.preparation import IDENTIFIERS, KEY, LABEL, union_train_test
from tillwise.runtime import make_scratch_path, spread
from tillwise.sources.store import publish
from tillwise.sources.tables import load_table


def load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the training and test applicant tables from `data_dir`."""
    return load_table(spark, data_dir, "credit_train"), load_table(
        spark, data_dir, "credit_test"
    )


def load_model(spark: SparkSession, data_dir: str) -> CreditModel:
    """Load the pretrained credit default model from `data_dir`."""
    inputs_df = load_table(spark, data_dir, "net_inputs")
    weights_df = load_table(spark, data_dir, "net_weights")
    return CreditModel.from_tables(inputs_df, weights_df)


def credit_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode both splits into a `flags` array, using the training set's category levels."""
    train_df, test_df = load_train_test(spark, data_dir)
    levels = preparation.collect_category_levels(train_df)
    combined_df = union_train_test(train_df, test_df)
    encoded_df = one_hot_encode(combined_df, levels)
    flags = F.array(
        *(named(name) for name in encoded_df.columns if name not in combined_df.columns)
    ).cast("array<int>")
    return encoded_df.select(
        "origin",
        KEY,
        flags.alias("flags", metadata={"names": [level.name for level in levels]}),
    )


def credit_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category levels across train and test to find those that appear in only one split."""
    return audits.audit_category_levels(*load_train_test(spark, data_dir))


def credit_missing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both splits' numeric columns after the missing-value rules; values still missing are null."""
    df = preparation.apply_missing_value_rules(
        union_train_test(*load_train_test(spark, data_dir))
    )
    return df.select(
        "origin",
        KEY,
        *(present(df, name).alias(name) for name in preparation.figures(df))
    )


def credit_class_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's optional numeric columns, with missing values imputed by class mean."""
    train_df = load_table(spark, data_dir, "credit_train")
    return preparation.clean_training_rows(train_df).select(
        KEY, LABEL, *preparation.get_optional_numeric_columns(train_df)
    )


def credit_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of missing values in each split, before and after the cleaning rules."""
    return union_train_test(
        *map(audits.missing_by_stage, load_train_test(spark, data_dir))
    )


def credit_column_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's mean and variance per split, and flag the columns to keep."""
    return audits.screen_columns(*load_train_test(spark, data_dir))


def credit_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors, standardizing each split independently. Feature names are in the column metadata."""
    train_df, test_df = load_train_test(spark, data_dir)
    training_set = preparation.prepare_training_set(train_df)
    prepared_test_df = preparation.prepare_applicants(
        test_df, training_set.features, rescale=True
    )
    return union_train_test(
        *(
            df.select(KEY, LABEL, "features")
            for df in (training_set.rows, prepared_test_df)
        )
    )


def credit_holdout_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the test features in long format, standardized with the saved training statistics."""
    train_df, test_df = load_train_test(spark, data_dir)
    feature_stats_df = features_to_df(
        spark, preparation.prepare_training_set(train_df).features
    )
    features = load_features(
        publish(
            feature_stats_df.coalesce(1), folder or make_scratch_path(spark, "features")
        )
    )
    feature_name = F.get(
        string_array_literal(feature.name for feature in features), "slot"
    ).alias("feature")
    prepared_df = preparation.prepare_applicants(test_df, features)
    return prepared_df.select(KEY, F.posexplode("features").alias("slot", "z")).select(
        KEY, feature_name, "z"
    )


def credit_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's population stability index (PSI) from train to test, per month and overall."""
    train_df, test_df = load_train_test(spark, data_dir)
    return compute_psi(
        train_df,
        test_df,
        [*preparation.CATEGORICAL_COLUMNS, *preparation.figures(train_df)],
        "anomes",
    )


def credit_decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top adverse factors for each application that the pretrained model declines."""
    return load_model(spark, data_dir).decline_reasons(
        load_table(spark, data_dir, "credit_test")
    )


def credit_batch_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each complete application and write its default probability and approval decision."""
    scored_df = load_model(spark, data_dir).score(
        load_table(spark, data_dir, "credit_test")
    )
    return publish(
        scored_df.select(*IDENTIFIERS, PROBABILITY, "approved"),
        folder or make_scratch_path(spark, "scores"),
    )


def credit_network_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained model's AUC, KS, loss and approval rate, per month and overall."""
    return monitoring.validate_by_month(
        load_model(spark, data_dir), load_table(spark, data_dir, "credit_test")
    )


def credit_score_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the training scores, then the test scores, and return each person's latest default probability."""
    train_df, test_df = load_train_test(spark, data_dir)
    model = load_model(spark, data_dir)
    path = folder or make_scratch_path(spark, "latest-scores")
    monitoring.upsert_scores(model, train_df, "train", path)
    return monitoring.upsert_scores(model, test_df, "test", path)


def credit_feature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pretrained model's features by their effect on an average applicant's score."""
    inputs_df = load_table(spark, data_dir, "net_inputs")
    return sensitivity.compute_feature_sensitivity(
        inputs_df, load_model(spark, data_dir).network
    )


def credit_pair_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained model's sensitivity to perturbing each pair of features."""
    inputs_df = load_table(spark, data_dir, "net_inputs")
    return sensitivity.compute_pair_sensitivity(
        inputs_df, load_model(spark, data_dir).network
    )


def credit_portfolio_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's effect on the pretrained model's score, averaged over the test applicants."""
    model = load_model(spark, data_dir)
    inputs_df = load_table(spark, data_dir, "net_inputs")
    prepared_df = preparation.prepare_applicants(
        spread(load_table(spark, data_dir, "credit_test")), model.features
    )
    return sensitivity.compute_portfolio_sensitivity(
        prepared_df, "features", inputs_df, model.network
    )


REPORTS = (
    credit_one_hot,
    credit_level_audit,
    credit_missing_rules,
    credit_class_mean_impute,
    credit_missing_share,
    credit_column_screen,
    credit_feature_matrix,
    credit_holdout_features,
    credit_input_drift,
    credit_decline_reasons,
    credit_batch_scores,
    credit_network_validation,
    credit_score_upsert,
    credit_feature_sensitivity,
    credit_pair_sensitivity,
    credit_portfolio_sensitivity,
)
