"""Image and label preprocessing for other tools, and exploratory summaries of a directory of scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arrays import array_sum, one_hot_encode
from tillwise.functions.images import crop_image, scale_pixels, reshape_image
from tillwise.operators.networks.layers import Network
from tillwise.plans.digits.images import NUM_CLASSES, IMAGE_SIZE, filter_valid_images
from tillwise.plans.digits.queries import load_images
from tillwise.plans.digits.reader import classify_scans
from tillwise.plans.digits.sql import VALID_IMAGES
from tillwise.sources.scans import read_files, read_images


def scaled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each valid image's pixels to [0, 1]."""
    return filter_valid_images(load_images(spark, data_dir)).select(
        "image_id", scale_pixels(F.col("pixels")).alias("pixels")
    )


SCALED_IMAGES = f"SELECT image_id, [(pixel / 255)::FLOAT FOR pixel IN pixels] AS pixels {VALID_IMAGES}"


def channels_first_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each valid image into a 1 x 28 x 28 tensor."""
    tensor = reshape_image(F.col("pixels"), IMAGE_SIZE, IMAGE_SIZE, channels_first=True)
    return filter_valid_images(load_images(spark, data_dir)).select(
        "image_id", tensor.alias("tensor")
    )


CHANNELS_FIRST_TENSORS = f"""
SELECT image_id, [[pixels[r * 28 + 1 : r * 28 + 28] FOR r IN range(28)]] AS tensor {VALID_IMAGES}
"""


def image_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each valid image to its central 20 x 20 pixels, removing the blank margin."""
    cropped_pixels = crop_image(F.col("pixels"), IMAGE_SIZE, range(4, 24), range(4, 24))
    return filter_valid_images(load_images(spark, data_dir)).select(
        "image_id", cropped_pixels.alias("pixels")
    )


IMAGE_CENTRES = f"""
SELECT image_id, [pixels[(i // 20 + 4) * 28 + i % 20 + 5] FOR i IN range(400)] AS pixels {VALID_IMAGES}
"""


def digit_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each image's label; missing or out-of-range labels become null."""
    return load_images(spark, data_dir).select(
        "image_id", one_hot_encode(F.col("digit"), NUM_CLASSES).alias("target")
    )


DIGIT_TARGETS = """
SELECT image_id, CASE WHEN digit BETWEEN 0 AND 9 THEN [(d = digit)::FLOAT FOR d IN range(10)] END AS target
FROM digit_images
"""


def scan_brightness(spark: SparkSession, scan_dir: str) -> DataFrame:
    """Return each scan's size and mean grey value. The classifier expects light ink on black, so a high mean is suspect."""
    scans_df = read_images(spark, scan_dir)
    return scans_df.withColumn(
        "mean_grey", array_sum(F.col("pixels")) / F.size("pixels")
    ).drop("pixels")


def scan_tally(spark: SparkSession, scan_dir: str, classifier: Network) -> DataFrame:
    """Count a directory's files by status and predicted digit, with the classifier's mean confidence."""
    grouped_predictions = classify_scans(
        read_files(spark, scan_dir), classifier
    ).groupBy("status", "predicted")
    return grouped_predictions.agg(
        F.count("*").alias("files"), F.avg("confidence").alias("confidence")
    )
