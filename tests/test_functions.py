"""Edge case tests for column functions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tillwise.functions import arrays, columns, dates, images, labels, metrics
from tillwise.plans.retention.cohorts import AGE_BANDS, TOWN_BANDS


@pytest.fixture
def apply(table):
    """Return a helper that applies a column function to each input value and collects the results."""

    def evaluate(column_fn, dtype, *values):
        return [
            row[0]
            for row in table(f"x {dtype}", *zip(values))
            .select(column_fn(F.col("x")))
            .collect()
        ]

    return evaluate


def test_bins_include_lower_bound(apply):
    young, middle, old = AGE_BANDS.labels
    actual = apply(
        lambda age: labels.band(age, AGE_BANDS),
        "double",
        17.9,
        18.0,
        25.0,
        50.0,
        120.0,
        None,
        math.nan,
    )
    assert actual == [None, young, middle, old, old, None, None]
    assert apply(
        lambda size: labels.band(size, TOWN_BANDS), "double", -5.0, 400_000.0
    ) == list(TOWN_BANDS.labels)
    assert apply(
        lambda x: labels.band(x, labels.Bins((0, 1), ("low",))), "int", 0, 1
    ) == ["low", None]


@pytest.mark.parametrize(
    ("breaks", "names"), [((1, 2), ("a", "b")), ((2, 2), ("a",)), ((1,), ())]
)
def test_bins_reject_invalid_breaks(breaks, names):
    with pytest.raises(ValueError):
        labels.Bins(breaks, names)


def test_pad_code_truncates_and_optionally_pads(apply):
    assert apply(
        lambda code: labels.pad_code(code, 2), "string", "5", "12", "123", ""
    ) == ["5", "12", "12", ""]
    assert apply(lambda code: labels.pad_code(code, 2, "0"), "string", "5", None) == [
        "05",
        None,
    ]


def test_join_labels_renders_null_as_na(apply):
    assert apply(
        lambda part: labels.join_labels(F.lit("a"), part), "string", "b", None
    ) == ["a :: b", "a :: NA"]


def test_if_else_returns_null_for_null_condition(apply):
    assert apply(
        lambda x: columns.if_else(x, F.lit(1), F.lit(2)), "boolean", True, False, None
    ) == [1, 2, None]


def test_prefix_filter_is_literal_and_case_insensitive():
    assert columns.filter_by_prefix(
        ["var_a", "VARIAVEL_b", "Var_C", "varx"], ["VAR_"]
    ) == ["var_a", "Var_C"]


def test_array_literal_preserves_precision_and_empty_array_type(spark):
    numbers = np.array([[0.1, -1e-300], [1 / 3, 1e22]])
    literals = [
        columns.array_literal(values)
        for values in (numbers, np.array([2**62]), np.zeros(0))
    ]
    df = spark.range(1).select(*literals)
    assert tuple(df.first()) == (numbers.tolist(), [2**62], [])
    assert df.dtypes[2][1] == "array<double>"


def test_month_keys_and_bounds(apply):
    assert apply(
        dates.month_key, "date", dt.date(2012, 1, 31), dt.date(987, 12, 1), None
    ) == ["201201", "098712", None]
    end_dates = apply(
        lambda key: dates.month_bounds(key)[1], "string", "201602", "201704", "201713"
    )
    assert end_dates == [dt.date(2016, 2, 29), dt.date(2017, 4, 30), None]
    next_keys = apply(
        lambda key: dates.ordinal_to_month_key(dates.month_ordinal(key) + 1),
        "string",
        "201211",
        "201212",
    )
    assert next_keys == ["201212", "201301"]


def test_month_sequence_is_inclusive_and_empty_for_reversed_range(apply):
    end_dates = (dt.date(2013, 1, 2), dt.date(2012, 12, 1), dt.date(2012, 11, 30), None)
    actual = apply(
        lambda end: dates.month_sequence(F.lit(dt.date(2012, 12, 31)), end),
        "date",
        *end_dates,
    )
    assert actual == [
        [dt.date(2012, 12, 1), dt.date(2013, 1, 1)],
        [dt.date(2012, 12, 1)],
        [],
        None,
    ]
    assert dates.month_keys("201211", "201302") == [
        "201211",
        "201212",
        "201301",
        "201302",
    ]


def test_age_years_uses_365_day_year(apply):
    assert apply(
        lambda day: dates.age_years(F.lit(dt.date(2000, 1, 1)), day),
        "date",
        dt.date(2000, 12, 31),
    ) == [1.0]


def test_argmax_returns_first_index_on_ties(apply):
    assert apply(
        arrays.argmax, "array<double>", [1.0, 3.0, 3.0], [None, 2.0], [], None
    ) == [1, 1, None, None]


def test_one_hot_encode_returns_null_for_invalid_labels(apply):
    assert apply(lambda x: arrays.one_hot_encode(x, 4), "int", 2, 4, -1, None) == [
        [0, 0, 1, 0],
        None,
        None,
        None,
    ]


def test_binary_search_matches_linear_count(table):
    cases = [
        (list(range(0, 2 * size, 2)), bound)
        for size in range(18)
        for bound in range(-1, 2 * size + 1)
    ]
    count_expr = arrays.count_below(F.col("ordered"), F.col("bound"))
    actual = table("ordered array<int>, bound int", *cases).select(count_expr).collect()
    assert [row[0] for row in actual] == [
        sum(value < bound for value in values) for values, bound in cases
    ]


def test_image_reshape_and_crop(apply):
    flat = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    assert apply(
        lambda p: images.reshape_image(p, 2, 3, True), "array<float>", flat, None
    ) == [
        [[[1, 2, 3], [4, 5, 6]]],
        None,
    ]
    assert apply(lambda p: images.reshape_image(p, 2, 3), "array<float>", flat) == [
        [[[1], [2], [3]], [[4], [5], [6]]]
    ]
    assert apply(
        lambda p: images.crop_image(p, 3, range(2), range(1, 3)), "array<float>", flat
    ) == [[2, 3, 5, 6]]
    with pytest.raises(SparkRuntimeException, match="needs 4 pixels"):
        apply(lambda p: images.pixel_rows(p, 2, 2), "array<float>", flat)


def test_kolmogorov_tail_matches_published_values(apply):
    actual = apply(
        metrics.kolmogorov_tail,
        "double",
        0.0,
        1e-4,
        0.5,
        0.999999999,
        1.0,
        1.3580986,
        None,
    )
    assert actual == pytest.approx(
        [1.0, 1.0, 0.9639452, 0.2699997, 0.2699997, 0.05, None], abs=1e-7
    )
