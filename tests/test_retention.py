"""Tests for the retention rules and for resuming backfills and refreshing the retention table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tillwise.plans.customers.branches import estimate_distinct_persons
from tillwise.plans.customers.queries import branch_persons_approx
from tillwise.plans.retention import sql
from tillwise.plans.retention.audits import audit_exclusions
from tillwise.plans.retention.cohorts import Ledger, StudyConfig, build_cohort_members
from tillwise.plans.retention.curves import (
    compute_monthly_retention,
    compute_retention_curve,
)
from tillwise.plans.retention.history import RetentionTable
from tillwise.plans.retention.queries import STUDY, load_retention_inputs
from tillwise.sources.store import read_versioned_table


def test_open_account_retains_person_and_closure_after_study_end_excludes_them(table):
    closure_months = [
        ("A", None),
        ("B", 2),
        ("C", 1),
        ("C", None),
        ("D", 1),
        ("D", 3),
        ("E", 5),
    ]
    born_on = dt.date(1980, 1, 1)
    opened_on = dt.date(2012, 1, 20)
    inputs = Ledger(
        table(
            "account_id int, branch string, person_id string, person_type int, born_on date, opened_on date, "
            "unit_code string",
            *(
                (key, "1", person, 1, born_on, opened_on, "015")
                for key, (person, _) in enumerate(closure_months)
            ),
        ),
        table(
            "account_id int, branch string, closed_on date",
            *(
                (key, "1", dt.date(2012, month, 5))
                for key, (_, month) in enumerate(closure_months)
                if month
            ),
        ),
        table("unit string, branch string, population double", ("01", "1", 400_000.0)),
    )
    study = StudyConfig("201201", "201201", "201204")
    members_df = build_cohort_members(inputs, study)
    expected_churn_months = {"A": None, "B": "201202", "C": None, "D": "201203"}
    assert_rows_equal(
        members_df.select("person_id", "closed_month"), expected_churn_months.items()
    )
    retention_df = compute_monthly_retention(members_df, study)
    assert_rows_equal(
        retention_df.select("num_mes", "active_share"),
        [(1, 1.0), (2, 0.75), (3, 0.5), (4, 0.5)],
    )
    group = "25-50 anos :: 400k-12M hab"
    assert_rows_equal(
        compute_retention_curve(retention_df),
        [(group, 1, 100.0), (group, 2, 75.0), (group, 3, 50.0)],
    )


@pytest.mark.parametrize(
    "months",
    [("2012", "201201", "201201"), ("201213",), ("201601",), ("201201", "201801")],
)
def test_study_config_rejects_invalid_months(months):
    with pytest.raises(ValueError):
        StudyConfig(*months)


def test_interrupted_backfill_resumes_with_missing_cohorts(
    spark, small_dir, tmp_path, monkeypatch
):
    inputs = load_retention_inputs(spark, small_dir)
    retention_table = RetentionTable(spark, str(tmp_path))
    write_marker = retention_table.table.folder.write_text

    def interrupt_on_second_marker(name: str, text: str) -> None:
        if retention_table.end_months():
            raise KeyboardInterrupt
        write_marker(name, text)

    monkeypatch.setattr(
        retention_table.table.folder, "write_text", interrupt_on_second_marker
    )
    with pytest.raises(KeyboardInterrupt):
        retention_table.backfill(inputs, STUDY, cohorts_per_step=20)

    reopened_table = RetentionTable(spark, str(tmp_path))
    assert_matches_sql(
        reopened_table.backfill(inputs, STUDY), sql.COHORT_RETENTION, small_dir
    )
    reopened_table.backfill(inputs, STUDY)
    assert [
        len(version.labels["cohorts"]) for version in reopened_table.table.versions()
    ] == [4, 24, 20]


def test_rebuild_overwrites_only_target_cohort_even_with_empty_input(
    spark, awkward_dir, tmp_path
):
    inputs = load_retention_inputs(spark, awkward_dir)
    retention_table = RetentionTable(spark, str(tmp_path))
    all_rows = collect_sorted_rows(retention_table.backfill(inputs, STUDY))
    retention_table.rebuild(
        inputs._replace(accounts=inputs.accounts.limit(0)), STUDY, ["201406"]
    )
    assert (
        collect_sorted_rows(retention_table.read())
        == [row for row in all_rows if row[0] != "201406"]
        != all_rows
    )
    retention_table.rebuild(inputs, STUDY, ["201406"])
    assert collect_sorted_rows(retention_table.read()) == all_rows


def test_refresh_deletes_stale_groups_and_is_idempotent(spark, awkward_dir, tmp_path):
    inputs = load_retention_inputs(spark, awkward_dir)
    retention_table = RetentionTable(spark, str(tmp_path))
    all_rows = collect_sorted_rows(retention_table.backfill(inputs, STUDY))
    filtered_inputs = inputs._replace(
        accounts=inputs.accounts.filter(F.year("opened_on") > 2012)
    )
    for _ in range(2):
        assert_rows_equal(
            retention_table.refresh(filtered_inputs, STUDY),
            [(*row, "unchanged") for row in all_rows if row[0] > "201212"],
        )


def test_excluded_rows_are_quarantined_with_all_columns(spark, awkward_dir, tmp_path):
    inputs = load_retention_inputs(spark, awkward_dir)
    counts_df = audit_exclusions(inputs, STUDY, str(tmp_path))
    excluded_df = read_versioned_table(spark, str(tmp_path))
    assert excluded_df.columns == [*inputs.accounts.columns, "reason"]
    assert excluded_df.select("reason").distinct().count() == 6
    assert_rows_equal(
        excluded_df.groupBy("branch", "reason").count(),
        collect_sorted_rows(counts_df.filter("reason <> 'kept'")),
    )


def test_distinct_person_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = """
    SELECT branch, count(*), count(DISTINCT person_id) FROM bank_accounts WHERE person_type = 1 GROUP BY ROLLUP (1)
    """
    estimates = {
        row.branch: row for row in branch_persons_approx(spark, data_dir).collect()
    }
    for branch, row_count, person_count in query_duckdb(exact_sql, data_dir):
        assert estimates.pop(branch)[1:] == (
            row_count,
            pytest.approx(person_count, rel=0.02, abs=1),
        )
    assert not estimates


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    accounts_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS person_id", "1 AS person_type", "'1' AS branch"
    )
    baseline = collect_sorted_rows(
        estimate_distinct_persons(accounts_df).select("persons")
    )
    assert baseline == collect_sorted_rows(
        estimate_distinct_persons(accounts_df.union(accounts_df).repartition(5)).select(
            "persons"
        )
    )
    assert baseline[0][0] == pytest.approx(200_000, rel=0.02)
