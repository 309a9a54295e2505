"""Tests for the digit classifier: brute-force reference predictions and image validation."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import query_duckdb, assert_rows_equal, collect_sorted_rows
from tillwise.plans.digits import queries, sql
from tillwise.plans.digits.images import audit_images
from tillwise.sources.store import read_versioned_table


@pytest.fixture
def read_by_hand(data_dir) -> list[tuple]:
    """Return the ID, label, reference probabilities and pixels of each valid test image, ordered by ID."""
    layers = brute_force.load_layers(data_dir, "digit")
    images = query_duckdb(
        f"SELECT image_id, digit, pixels {sql.VALID_IMAGES} AND split = 'test' ORDER BY 1",
        data_dir,
    )
    return [
        (
            image_id,
            digit,
            brute_force.predict_digit_probabilities(layers, pixels),
            pixels,
        )
        for image_id, digit, pixels in images
    ]


def test_rejected_images_are_quarantined(spark, awkward_dir, tmp_path):
    counts_df = audit_images(queries.load_images(spark, awkward_dir), str(tmp_path))
    rejected_df = read_versioned_table(spark, str(tmp_path))
    assert rejected_df.select("status").distinct().count() == 5
    assert_rows_equal(
        rejected_df.groupBy("split", "status").count(),
        collect_sorted_rows(counts_df.filter("status <> 'ok'")),
    )
