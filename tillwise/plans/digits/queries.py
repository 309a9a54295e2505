"""Reports on the digit images and the pretrained classifier's predictions for the test set.

Reports that write tables use `folder`, which defaults to a new directory under the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arrays import one_hot_encode
from tillwise.functions.images import crop_image, pixel_rows, scale_pixels
from tillwise.operators.networks.layers import Network
from tillwise.operators.ordering import get_rows_at_positions
from tillwise.plans.digits.images import (
    NUM_CLASSES,
    IMAGE_SIZE,
    audit_images,
    filter_valid_images,
)
from tillwise.runtime import make_scratch_path
from tillwise.sources.store import publish
from tillwise.sources.tables import load_table

# Positions of the test images used for manual spot checks.
SPOT_CHECK_PLACES = (0, 1100, 1157)


def load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the digit images table from `data_dir`."""
    return load_table(spark, data_dir, "digit_images")


def digit_shape_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count images by split and status, and write the IDs of those with an invalid shape, range or label."""
    return audit_images(
        load_images(spark, data_dir),
        folder or make_scratch_path(spark, "rejected-images"),
    )


def digit_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid image to a 2D `grid` scaled to [0, 1], with its label one-hot encoded as `target`."""
    scaled_df = filter_valid_images(load_images(spark, data_dir)).withColumn(
        "pixels", scale_pixels(F.col("pixels"))
    )
    grid = pixel_rows(F.col("pixels"), IMAGE_SIZE, IMAGE_SIZE)
    target = one_hot_encode(F.col("digit"), NUM_CLASSES)
    return scaled_df.select(
        "image_id", "split", grid.alias("grid"), target.alias("target")
    )


def digit_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop the first row and column from each valid image."""
    crop_range = range(1, IMAGE_SIZE)
    return filter_valid_images(load_images(spark, data_dir)).select(
        "image_id",
        F.lit(len(crop_range)).alias("height"),
        F.lit(len(crop_range)).alias("width"),
        crop_image(F.col("pixels"), IMAGE_SIZE, crop_range, crop_range).alias("pixels"),
    )


REPORTS = (
    digit_shape_audit,
    digit_tensors,
    digit_crop,
)
