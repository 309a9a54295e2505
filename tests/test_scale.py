"""Scalability tests for query plans: predicate pushdown, skew handling and single-scan execution."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_sorted_rows
from tillwise.operators.joins import join_lookup, prevent_broadcast
from tillwise.operators.ordering import estimate_range_boundaries, add_range_bucket
from tillwise.plans.customers import persons
from tillwise.plans.digits import queries as digits
from tillwise.plans.retention import queries as retention
from tillwise.plans.retention.audits import compute_cohort_sizes
from tillwise.plans.retention.cohorts import cohort_accounts, build_cohort_members
from tillwise.plans.scores import queries as scores

# Lower the AQE thresholds so that small test partitions can be detected as skewed.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def test_cohort_filters_are_pushed_down_and_unused_columns_pruned(
    spark, small_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(retention.cohort_members(spark, small_dir))
    assert "GreaterThanOrEqual(opened_on,2012-01-01)" in plan
    assert "EqualTo(person_type,1)" in plan
    assert "reason:string" not in plan
    assert plan.count("FileScan") == 3


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, settings):
    settings(AGGRESSIVE_SKEW_JOIN_CONF)
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS note"
    )
    lookup_df = prevent_broadcast(df.groupBy("key").count())
    assert "skew=true" not in get_executed_plan(df.join(lookup_df, "key", "left"))
    assert "skew=true" in get_executed_plan(
        join_lookup(df, lookup_df, ["key"], salt=False)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salting_distributes_duplicate_rows_and_preserves_results(spark, settings, how):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    df = spark.range(30_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = prevent_broadcast(
        spark.range(20_000).selectExpr("id DIV 2 AS key", "id AS note")
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    rows_per_task = Counter(
        task
        for key, task in joined_df.select("key", F.spark_partition_id()).collect()
        if key == 0
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_hot_account_in_both_tables_does_not_cause_join_explosion(spark, awkward_dir):
    inputs = retention.load_retention_inputs(spark, awkward_dir)
    hot_key_df = spark.range(200_000).selectExpr(
        "1L AS account_id", "'01' AS branch", "id"
    )
    accounts_df = hot_key_df.selectExpr(
        "*",
        "id AS person_id",
        "1 AS person_type",
        "DATE '1980-01-01' AS born_on",
        "DATE '2013-01-01' AS opened_on",
    ).withColumn("unit_code", F.lit("03"))
    closures_df = hot_key_df.selectExpr(
        "*", "date_add('2010-01-01', int(id % 3000)) AS closed_on"
    )
    inputs = inputs._replace(accounts=accounts_df, closures=closures_df)
    members_df = build_cohort_members(inputs, retention.STUDY)
    assert members_df.groupBy("closed_month", "age_band").count().collect() == [
        ("201704", "25-50 anos", 200_000)
    ]

    valid_closure_count = closures_df.filter(
        "closed_on BETWEEN '2013-01-01' AND '2017-04-30'"
    ).count()
    sizes_df = compute_cohort_sizes(inputs, retention.STUDY).filter("n_rows > 0")
    assert sizes_df.collect() == [
        ("201301", 200_000 * valid_closure_count * 3, 1, 200_000)
    ]


def test_skewed_account_closures_are_distributed_across_tasks(
    spark, awkward_dir, settings
):
    settings({"spark.sql.shuffle.partitions": "32"})
    account_exprs = [
        "1 AS person_type",
        "DATE '1980-01-01' AS born_on",
        "DATE '2013-01-01' AS opened_on",
        "'03' AS unit_code",
    ]
    accounts_df = spark.range(1000).selectExpr(
        "id AS account_id", "'01' AS branch", "id AS person_id", *account_exprs
    )
    closures_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS account_id",
        "'01' AS branch",
        "date_add('2014-01-01', int(id % 2)) AS closed_on",
    )
    inputs = retention.load_retention_inputs(spark, awkward_dir)._replace(
        accounts=accounts_df, closures=closures_df
    )
    result_df = cohort_accounts(inputs, retention.STUDY)
    expected_df = (
        accounts_df.join(closures_df, "account_id", "left")
        .groupBy("account_id", "closed_on")
        .agg(3 * F.count("*"))
    )
    assert collect_sorted_rows(
        result_df.groupBy("account_id", "closed_on").count()
    ) == collect_sorted_rows(expected_df)
    rows_per_task = [
        count
        for _, count in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 8


def test_partition_count_scales_with_accounts_and_loans(spark, monkeypatch):
    monkeypatch.setattr(persons, "ITEMS_PER_TASK", 100)
    df = spark.range(1000).selectExpr(
        "id % 2 AS person_id", "id % 500 AS account_id", "id % 100 AS loan_id"
    )
    df = df.selectExpr(
        "*", "'01' AS branch", "date(NULL) AS opened_on", "int(person_id) AS defaulted"
    )
    summary_df = persons.summarize_persons(df, df, df)
    assert re.search(
        r"hashpartitioning\(.*loan_id#\w+, 20\)", get_executed_plan(summary_df)
    )
    assert collect_sorted_rows(summary_df) == [
        (0, 250, None, 500, 50, 0, True),
        (1, 250, None, 500, 50, 50, True),
    ]


def test_range_buckets_are_balanced_for_skewed_scores(spark):
    df = spark.range(50_000).select(F.pow(F.rand(1), 30).alias("score"))
    sizes_df = (
        add_range_bucket(df, "score", estimate_range_boundaries(df, "score"), "range")
        .groupBy("range")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 50_000 / 6


@pytest.mark.parametrize("report", [scores.score_monthly_quality])
def test_score_reports_scan_input_once(spark, small_dir, report):
    assert get_executed_plan(report(spark, small_dir)).count("FileScan") == 1


def test_approximate_auc_plan_has_no_join(spark, small_dir):
    assert "Join" not in get_executed_plan(scores.score_auc_ks_approx(spark, small_dir))
