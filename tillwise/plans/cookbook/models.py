"""Neural network training and inference outside the jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.credit.job import fit_default_model
from tillwise.plans.credit.model import PROBABILITY, CreditModel
from tillwise.plans.credit.preparation import KEY, LABEL
from tillwise.plans.credit.queries import load_model, load_train_test
from tillwise.plans.credit.sql import (
    COMPLETE_ROWS,
    build_network_inputs_sql,
    build_scoring_sql,
)
from tillwise.plans.digits import reader
from tillwise.plans.digits.images import filter_valid_images
from tillwise.plans.digits.queries import classify_split, load_images
from tillwise.runtime import make_scratch_path
from tillwise.sources.tables import load_table


def reloaded_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, reload it with its training scales, and score the test set."""
    train_df, test_df = load_train_test(spark, data_dir)
    output_dir = make_scratch_path(spark, "credit")
    fit_default_model(train_df, None, output_dir)
    return (
        CreditModel.load(spark, f"{output_dir}/model")
        .score(test_df)
        .select(KEY, LABEL, PROBABILITY)
    )


def even_classes_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature sensitivity for a model trained on balanced classes (50% defaults)."""
    train_df = load_table(spark, data_dir, "credit_train")
    model, _ = fit_default_model(
        train_df, None, make_scratch_path(spark, "credit"), bad_share=0.5
    )
    return model.sensitivity(spark)


def even_classes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch loss and accuracy for a model trained on balanced classes (50% defaults)."""
    _, history_df = fit_default_model(
        *load_train_test(spark, data_dir),
        make_scratch_path(spark, "credit"),
        bad_share=0.5,
    )
    return history_df


def training_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pretrained model's probability of default for each complete training row."""
    scored_df = load_model(spark, data_dir).score(
        load_table(spark, data_dir, "credit_train")
    )
    return scored_df.select(KEY, LABEL, PROBABILITY)


TRAINING_SET_SCORES = f"""
SELECT row_id, defaulted, prob AS prev_prob
FROM ({build_scoring_sql(build_network_inputs_sql(f"{COMPLETE_ROWS} AND origin = 'train'"))})
"""


def trained_reader_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a digit classifier and return its confusion matrix on the test images."""
    images_df = load_images(spark, data_dir)
    network, _ = reader.train_reader(images_df, make_scratch_path(spark, "digits"))
    return reader.confusion_table(
        reader.classify_images(filter_valid_images(images_df, "test"), network)
    )


def training_image_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each training image with the pretrained classifier; a high-confidence mismatch suggests a wrong label."""
    return classify_split(spark, data_dir, "train").select(*reader.PREDICTION)


def accuracy_per_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained classifier's loss and accuracy per digit on the test images."""
    return reader.loss_and_accuracy(classify_split(spark, data_dir), "digit")
