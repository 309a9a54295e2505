"""Input image validation for the digit classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.images import pixels_in_range
from tillwise.runtime import checkpoint
from tillwise.sources.store import publish

# Digit images are square and single-channel, and belong to one of ten classes.
IMAGE_SIZE = 28
NUM_CLASSES = 10

STATUS_OK = "ok"


def has_valid_label() -> Column:
    """Check whether the `digit` label is between 0 and 9."""
    return F.col("digit").between(0, NUM_CLASSES - 1)


def image_validation_error() -> Column:
    """Return the error code of the first failed shape or pixel check, or null if the image is valid."""
    has_valid_shape = (
        (F.col("height") == IMAGE_SIZE)
        & (F.col("width") == IMAGE_SIZE)
        & (F.col("channels") == 1)
    )
    return (
        F.when(F.col("pixels").isNull(), "no_pixels")
        .when(~has_valid_shape.eqNullSafe(True), "wrong_shape")
        .when(F.size("pixels") != IMAGE_SIZE * IMAGE_SIZE, "wrong_length")
        .when(~pixels_in_range(F.col("pixels")), "bad_values")
    )


def filter_valid_images(images: DataFrame, split: str | None = None) -> DataFrame:
    """Return images with a valid shape and pixels, regardless of label, optionally filtered to one split."""
    selected_df = images if split is None else images.filter(F.col("split") == split)
    return selected_df.filter(image_validation_error().isNull())


def audit_images(images: DataFrame, rejected_path: str) -> DataFrame:
    """Write the IDs of images with invalid data or labels, and count all images by split and status."""
    status = F.coalesce(
        image_validation_error(),
        F.when(has_valid_label(), STATUS_OK).otherwise("bad_label"),
    )
    status_df = checkpoint(images.select("image_id", "split", status.alias("status")))
    publish(status_df.filter(F.col("status") != STATUS_OK), rejected_path)
    return status_df.groupBy("split", "status").agg(F.count("*").alias("n"))
