"""Unit tests for the selection, join, aggregation, reshaping, cleaning and scaling operators."""

import math
import random
import statistics
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_executed_plan
from tillwise.operators import (
    aggregates,
    blocks,
    cleaning,
    joins,
    ordering,
    reshape,
    scaling,
    selection,
)
from tillwise.operators.features import (
    Feature,
    features_to_df,
    assemble_feature_vector,
    load_features,
)
from tillwise.operators.reshape import CategoryLevel

NAN = math.nan


def test_select_columns_skips_unknown_columns_with_warning(table, caplog):
    assert selection.select_columns(table("a int, b int"), ["b", "c", "a"]).columns == [
        "b",
        "a",
    ]
    assert "left out: c" in caplog.text


def test_natural_join_requires_common_column(table):
    with pytest.raises(ValueError, match="no column"):
        joins.natural_join(table("a int", (1,)), table("b int", (1,)))


def test_full_join_preserves_all_keys(table):
    dfs = [
        table(f"key int, {name} int", (key, 1), (9, 2))
        for key, name in enumerate("abc")
    ]
    expected = [
        (0, 1, None, None),
        (1, None, 1, None),
        (2, None, None, 1),
        (9, 2, 2, 2),
    ]
    assert_rows_equal(joins.full_join_all(dfs), expected)


def test_join_lookup_matches_int_and_bigint_keys(table):
    int_df = table("key int", (1,), (None,))
    bigint_df = table("key bigint, note string", (1, "a"), (2**40, "b"), (None, "c"))
    assert_rows_equal(
        joins.join_lookup(int_df, bigint_df, ["key"]), [(1, "a"), (None, None)]
    )


def test_broadcast_hint_applies_only_within_size_limit(spark):
    summary_df = spark.range(10)
    assert joins.broadcast_if_small(summary_df, max_cells=9) is summary_df
    assert (
        "broadcast"
        in joins.broadcast_if_small(summary_df, max_cells=10)
        ._jdf.queryExecution()
        .logical()
        .toString()
    )


def test_group_aggregate_propagates_missing_values(table):
    df = table(
        "key int, x double", (1, 1.0), (1, 3.0), (2, 1.0), (2, None), (3, 1.0), (3, NAN)
    )
    result_df = aggregates.group_aggregate(
        df, ["key"], {"x": lambda x: F.max(x) - F.min(x)}
    )
    assert_rows_equal(result_df, [(1, 2.0), (2, None), (3, None)])


def test_group_aggregate_supports_pandas_udf(table):
    @F.pandas_udf("double")
    def product(values: pd.Series) -> float:
        return values.prod()

    df = table(
        "key int, x double, y double",
        (1, 2.0, 1.0),
        (1, 3.0, 5.0),
        (None, 4.0, 1.0),
        (2, None, 1.0),
    )
    result_df = aggregates.group_aggregate(
        df, ["key"], {"x": product, "y": F.sum}, large_group_rows=1
    )
    assert_rows_equal(result_df, [(1, 6.0, 6.0), (None, 4.0, 1.0), (2, None, 1.0)])


def test_skewed_group_aggregation_is_split_across_tasks(spark):
    @F.pandas_udf("array<double>")
    def top_three(values: pd.Series) -> list:
        assert len(values) <= aggregates.LARGE_GROUP_ROWS
        return values.nlargest(3).tolist()

    @F.pandas_udf("double")
    def third_largest(partials: pd.Series) -> float:
        return np.sort(np.concatenate(partials))[-3]

    df = spark.range(330_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 7) AS key",
        "double(id) AS x",
        "double(id) AS y",
        "double(id) AS z",
        "'a' AS answer",
    )
    custom_aggs = {
        "x": aggregates.TwoPhaseAggregate(top_three, third_largest),
        "y": aggregates.Quantile(0.9),
    }
    custom_aggs["z"] = lambda column: F.median(column)
    ids = np.arange(330_000.0)
    groups = [ids[np.where(ids % 3 == 0, 0, 1 + ids % 7) == key] for key in range(8)]
    expected = [
        (key, len(g), [len(g)], g[-3], np.quantile(g, 0.9), np.median(g))
        for key, g in enumerate(groups)
    ]
    profile_df = reshape.build_entity_profile(
        df, "key", [CategoryLevel("answer", "a")], custom_aggs
    )
    assert_rows_equal(profile_df, expected)
    assert "percentile" not in get_executed_plan(profile_df)
    assert_rows_equal(
        aggregates.group_aggregate(df, ["key"], custom_aggs),
        [(row[0], *row[3:]) for row in expected],
    )


@pytest.mark.parametrize("share", [0, 0.37, 1])
def test_quantiles_match_numpy_for_small_and_large_groups(table, share):
    groups = {1: [3.0, 1.0, 4.0], 2: [1.0, 5.0, 9.0, 2.0, 6.0, 5.0]}
    df = table(
        "key int, x double",
        *((key, value) for key, values in groups.items() for value in values),
    )
    result_df = aggregates.group_aggregate(
        df, ["key"], {"x": aggregates.Quantile(share)}, large_group_rows=4
    )
    assert_rows_equal(
        result_df,
        [(key, float(np.quantile(values, share))) for key, values in groups.items()],
    )


@pytest.mark.parametrize("large_group_rows", [0, 5, 1000])
def test_medians_are_exact_for_small_and_large_groups(table, large_group_rows):
    rng = random.Random(1)
    sizes = {None: 200, 1: 201, 2: 1, 3: 2, 4: 6}
    groups = {
        key: [(rng.random(), float(rng.randrange(3))) for _ in range(size)]
        for key, size in sizes.items()
    }
    nan_group = [(5, 1.0, 1.0)] * 7 + [(5, NAN, 3.0)]
    df = table(
        "key int, x double, y double",
        *((k, *row) for k, rows in groups.items() for row in rows),
        *nan_group,
    )
    result_df = aggregates.group_aggregate(
        df, ["key"], {"x": F.median, "y": F.median}, large_group_rows
    )
    expected = [
        (key, *map(statistics.median, zip(*rows))) for key, rows in groups.items()
    ]
    assert_rows_equal(result_df, [*expected, (5, None, 1.0)])


def test_constant_column_has_exactly_zero_variance(spark):
    df = spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert_rows_equal(
        aggregates.column_statistics(df, ["x"]),
        [("x", 1000, 0.1, 0.1, 0.1, 0.0, 0.0)],
        tolerance=0,
    )


def test_missing_values_sort_last_in_both_directions(table):
    df = table("x double", (NAN,), (1.0,), (None,), (2.0,))
    assert [row.x for row in ordering.sort_rows(df, ["x"]).take(2)] == [1.0, 2.0]
    assert [
        row.x for row in ordering.sort_rows(df, ["x"], descending=["x"]).take(2)
    ] == [2.0, 1.0]


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ordering.add_row_numbers(
        spark.range(1000).repartition(5).orderBy(F.desc("id")), "place"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [(999 - i, i + 1) for i in range(1000)]


def test_get_rows_at_positions_does_not_checkpoint(spark, monkeypatch):
    monkeypatch.delattr(ordering, "checkpoint")
    df = spark.range(0, 100, 10).repartition(3)
    assert_rows_equal(
        ordering.get_rows_at_positions(df, "id", [0, 7, 10]), [(0, 0), (70, 7)]
    )


@pytest.mark.parametrize("edges", [[], [3.0], [-5.0, 2.0, 2.0, 2.5, 7.0, 99.0]])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_are_independent_of_range_boundaries(table, edges, descending):
    steps = sorted(range(10), reverse=descending)
    df = table(
        "key int, step double, n bigint",
        *((key, float(n), n) for key in (None, 1) for n in steps),
    )
    result_df = ordering.add_running_totals(
        df, ["key"], "step", ["n"], edges, descending
    )
    expected_per_key = [
        (float(n), n, running_total, 45)
        for n, running_total in zip(steps, accumulate(steps))
    ]
    assert_rows_equal(
        result_df, [(key, *row) for key in (None, 1) for row in expected_per_key]
    )


def test_pivot_level_counts_ignores_nulls(table):
    df = table("id int, answer string", (1, "a"), (1, "a"), (2, "b"), (3, None))
    counts_df = reshape.pivot_level_counts(
        df, "id", reshape.collect_levels(df, ["answer"])
    )
    assert counts_df.columns == ["id", "answer_a", "answer_b"]
    assert_rows_equal(counts_df, [(1, 2, 0), (2, 0, 1), (3, 0, 0)])


def test_one_hot_encode_is_case_sensitive_and_ignores_unseen_levels(
    spark, table, tmp_path
):
    train_df = table("c string", ("card",), ("Card",), ("card_2",), ("a.b`",), (None,))
    levels = reshape.collect_levels(train_df, ["c"], keep_missing=True)
    encoded_df = reshape.one_hot_encode(
        table("id int, c string", (1, "card"), (2, "new"), (3, None)), levels
    )
    encoded_df.write.parquet(f"{tmp_path}/encoded")
    reloaded_df = spark.read.parquet(f"{tmp_path}/encoded")
    assert reloaded_df.columns == [
        "id",
        "c_Card",
        "c_NA",
        "c_a.b`",
        "c_card_3",
        "c_card_2",
    ]
    assert_rows_equal(
        reloaded_df, [(1, 0, 0, 0, 1, 0), (2, 0, 0, 0, 0, 0), (3, 0, 1, 0, 0, 0)]
    )


def test_crosstab_infers_columns_and_resolves_name_collisions(table):
    values = ["sim", "Sim", "Sim", None, "NA", "null", "", "a.`b"]
    df = table(
        "town string, v string", ("x", "sim"), *((None, value) for value in values)
    )
    wide_df = reshape.crosstab(df, ["town"], "v")
    assert wide_df.columns == [
        "town",
        "v_",
        "v_NA",
        "v_Sim",
        "v_a.`b",
        "v_null",
        "v_sim_2",
        "v_NA_2",
    ]
    assert_rows_equal(
        wide_df, [(None, 1, 1, 2, 1, 1, 1, 1), ("x", 0, 0, 0, 0, 0, 1, 0)]
    )
    long_df = (
        reshape.unpivot_crosstab(wide_df, "answer")
        .where("town IS NULL")
        .orderBy("column_no")
    )
    assert [row.answer for row in long_df.collect()] == [
        "",
        "NA",
        "Sim",
        "a.`b",
        "null",
        "sim",
        None,
    ]


def test_crosstab_rejects_unlisted_pivot_value(table):
    df = table("month int, label int", (1, 0), (1, 1), (1, 9))
    with pytest.raises(Exception, match="no cell lists"):
        reshape.crosstab(df, ["month"], "label", {"good": 0, "bad": 1}).collect()


def test_collect_levels_raises_above_max_levels(spark):
    with pytest.raises(ValueError, match="more than 5 levels"):
        reshape.collect_levels(spark.range(6), ["id"], max_levels=5)


def test_missing_values_are_imputed_with_group_mean(table):
    df = table(
        "label int, x double",
        (1, 1.0),
        (1, None),
        (1, 3.0),
        (None, 10.0),
        (None, NAN),
        (2, None),
    )
    expected = [(1, 1.0), (1, 2.0), (1, 3.0), (None, 10.0), (None, 10.0), (2, 0.0)]
    assert_rows_equal(cleaning.impute_group_mean(df, ["label"], ["x"]), expected)


def test_scaling_maps_constants_to_zero(table):
    df = table(
        "x double, same double, note string",
        (1.0, 7.0, "a"),
        (2.0, 7.0, "a"),
        (3.0, NAN, "a"),
    )
    assert scaling.find_constant_columns(df) == ["same"]
    assert scaling.find_constant_columns(df, exclude=["same"]) == []
    assert_rows_equal(
        scaling.normalize(df, ["x", "same"]),
        [(-1.0, 0.0, "a"), (0.0, 0.0, "a"), (1.0, None, "a")],
    )
    assert_rows_equal(
        scaling.normalize(df, ["x"], "minmax").select("x"), [(0.0,), (0.5,), (1.0,)]
    )
    assert_rows_equal(
        scaling.normalize(df, ["x"], "none").select("x"), [(1.0,), (2.0,), (3.0,)]
    )
    assert_rows_equal(
        scaling.normalize(table("x double", (5.0,)), ["x"], fit_on=df), [(3.0,)]
    )


def test_features_round_trip_and_distinguish_null_from_na_string(spark, table):
    level_feature = Feature.of_level(CategoryLevel("c", "NA"))
    features = [
        level_feature,
        Feature("null", "c", marks_missing=True),
        Feature("text", "c", "NA"),
    ]
    assert load_features(features_to_df(spark, features)) == features
    df = table("c string", (None,), ("NA",), ("x",))
    assert [
        row.features
        for row in df.select(assemble_feature_vector(df, features)).collect()
    ] == [
        [1, 1, 0],
        [1, 0, 1],
        [0, 0, 0],
    ]
    with pytest.raises(ValueError, match="without gaps"):
        load_features(features_to_df(spark, features).where("slot <> 1"))


def test_missing_numeric_feature_is_zero_after_scaling(table):
    df = table("INCOME string", (None,))
    vector = assemble_feature_vector(
        df, [Feature("income", "income", scale=scaling.Scale(3000.0, 10.0))]
    )
    assert df.select(vector).first().features == [0]


@pytest.mark.parametrize("partitions", [1, 3, 2 * blocks.MAX_COLLECTED_PARTIALS])
def test_sum_batches_with_direct_and_tree_aggregation(spark, partitions):
    vector = np.arange(2.5 * blocks.CHUNK_SIZE)
    df = spark.range(20, numPartitions=partitions)
    total = blocks.sum_batches(df, lambda batch: vector * batch["id"].sum().as_py())
    np.testing.assert_array_equal(total, 190 * vector)
