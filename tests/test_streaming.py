"""Tests that streaming results match batch results across restarts and micro-batch replays."""

import os
import time
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    query_duckdb,
    assert_rows_equal,
    drain_streams,
    collect_sorted_rows,
)
from tillwise.plans.credit.queries import credit_batch_scores, load_model
from tillwise.plans.retention import cohorts
from tillwise.plans.retention.queries import (
    STUDY,
    cohort_members,
    load_retention_inputs,
)
from tillwise.plans.scores.queries import load_outcomes
from tillwise.sources.tables import SCHEMAS, get_table_path
from tillwise.streaming import cohort_status, decisions, monitors
from tillwise.streaming.buckets import BucketedTable
from tillwise.streaming.sinks import LARGE_STATE_SETTINGS, LiveTable, read_file_stream

NUM_INPUT_BATCHES = 3
MONTH_SECONDS = 30 * 24 * 3600


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Stream a table as files with decreasing mtimes, deleting each batch's commit marker to force a replay."""

    def run(
        table_name: str,
        start_stream: Callable[[DataFrame, str], LiveTable],
        text_col: str | None = None,
    ) -> DataFrame:
        rows = pq.read_table(get_table_path(awkward_dir, table_name))
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "stream"
        input_dir.mkdir()
        for batch_id in range(NUM_INPUT_BATCHES):
            batch = rows.take(list(range(batch_id, len(rows), NUM_INPUT_BATCHES)))
            file_path = input_dir / f"delivery-{batch_id}"
            if text_col:
                file_path.write_text("\n".join(batch[text_col].to_pylist()))
            else:
                pq.write_table(batch, file_path)
            os.utime(file_path, (0, time.time() - batch_id * MONTH_SECONDS))
            schema_and_format = (
                ("value string", "text")
                if text_col
                else (SCHEMAS[table_name], "parquet")
            )
            result_df = start_stream(
                read_file_stream(spark, str(input_dir), *schema_and_format),
                str(output_dir),
            ).wait()
            _delete_batch_commit(output_dir, batch_id)
        return result_df

    return run


def _delete_batch_commit(output_dir: Path, batch_id: int) -> None:
    (output_dir / "progress" / "commits" / str(batch_id)).unlink()
    (output_dir / "progress" / "commits" / f".{batch_id}.crc").unlink(missing_ok=True)


def test_closures_are_counted_exactly_once(spark, deliver, awkward_dir):
    closures = query_duckdb(
        "SELECT DISTINCT account_id, branch, closed_on FROM account_closures",
        awkward_dir,
    )
    counts = Counter((branch, f"{day:%Y%m}") for _, branch, day in closures if day)
    assert_rows_equal(
        deliver("account_closures", monitors.track_closure_counts),
        [(*key, n) for key, n in counts.items()],
    )
    assert all(spark.conf.get(key, None) is None for key in LARGE_STATE_SETTINGS)


def test_most_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    duplicates_df = spark.range(100_000, numPartitions=2).selectExpr(
        "1L account_id", "'01' branch", "current_date closed_on"
    )
    duplicates_df.write.parquet(f"{tmp_path}/inbox")
    closures_df = read_file_stream(
        spark, f"{tmp_path}/inbox", SCHEMAS["account_closures"]
    )
    stream = monitors.track_closure_counts(closures_df, f"{tmp_path}/stream")
    assert [row.closures for row in stream.wait().collect()] == [1]
    state_operators = stream.query.lastProgress.stateOperators
    assert (
        0
        < sum(
            op.customMetrics.get("numDroppedDuplicateRows", 0) for op in state_operators
        )
        < 20
    )


def collect_cohort_status(members_df: DataFrame) -> list[tuple]:
    active_count = F.count_if(F.col("closed_month").isNull())
    return collect_sorted_rows(
        members_df.groupBy(*cohort_status.GROUP).agg(
            F.count("*"), active_count, active_count / F.count("*")
        )
    )


@pytest.mark.parametrize("buckets", [1, None])
def test_cohort_status_matches_batch_result(spark, deliver, awkward_dir, buckets):
    def start_stream(closures_df: DataFrame, output_dir: str) -> LiveTable:
        inputs = load_retention_inputs(spark, awkward_dir)._replace(
            closures=closures_df
        )
        return cohort_status.track_cohort_status(
            inputs, STUDY, output_dir, buckets=buckets
        )

    assert_rows_equal(
        deliver("account_closures", start_stream),
        collect_cohort_status(cohort_members(spark, awkward_dir)),
    )


def test_backlog_skips_lookups_and_later_small_batches_use_them(
    spark, deliver, awkward_dir, monkeypatch
):
    original_lookup = cohort_status._look_up
    limits = iter([0, 0, 1_000_000])
    lookup_used = []

    def spy_lookup(*args):
        lookup_used[-1] = True
        return original_lookup(*args)

    def start_stream(closures_df: DataFrame, output_dir: str) -> LiveTable:
        monkeypatch.setattr(cohort_status, "LOOK_UPS_PER_BUCKET", next(limits))
        lookup_used.append(False)
        inputs = load_retention_inputs(spark, awkward_dir)._replace(
            closures=closures_df
        )
        return cohort_status.track_cohort_status(inputs, STUDY, output_dir)

    monkeypatch.setattr(cohort_status, "_look_up", spy_lookup)
    assert_rows_equal(
        deliver("account_closures", start_stream),
        collect_cohort_status(cohort_members(spark, awkward_dir)),
    )
    assert lookup_used == [False, False, True]


def test_small_batch_reads_only_affected_buckets_and_prunes_old_versions(
    spark, small_dir, tmp_path, monkeypatch
):
    inputs = load_retention_inputs(spark, small_dir)
    original_read = BucketedTable.read
    buckets_read = []
    account_df = (
        cohorts.filter_candidate_accounts(inputs.accounts, STUDY)
        .dropna()
        .orderBy("account_id", "branch")
        .limit(1)
    )
    for day in ("2016-01-05", "2016-02-05", "2016-03-05"):
        closure_df = account_df.select(
            "account_id", "branch", F.to_date(F.lit(day)).alias("closed_on")
        )
        closure_df.write.parquet(f"{tmp_path}/inbox", mode="append")

    def spy_read(table, layout, buckets):
        buckets_read.append(len(buckets))
        return original_read(table, layout, buckets)

    monkeypatch.setattr(BucketedTable, "read", spy_read)
    monkeypatch.setattr(cohort_status, "KEPT_VERSIONS", 2)
    source_df = read_file_stream(
        spark, f"{tmp_path}/inbox", SCHEMAS["account_closures"], files_per_batch=1
    )
    stream = cohort_status.track_cohort_status(
        inputs._replace(closures=source_df), STUDY, f"{tmp_path}/live", buckets=32
    )
    batch_inputs = inputs._replace(closures=spark.read.parquet(f"{tmp_path}/inbox"))
    assert_rows_equal(
        stream.wait(),
        collect_cohort_status(cohorts.build_cohort_members(batch_inputs, STUDY)),
    )
    assert 0 < max(buckets_read) <= 3
    assert [
        len(list((tmp_path / "live").glob(pattern)))
        for pattern in ("table/v*", "closures/*")
    ] == [2, 1]


def test_each_application_gets_exactly_one_decision(spark, deliver, awkward_dir):
    model = load_model(spark, awkward_dir)
    decisions_df = deliver(
        "credit_test",
        lambda df, output_dir: decisions.decide_applications(df, model, output_dir),
    )
    expected = {
        row.row_id: (row.prev_prob, "approved" if row.approved else "declined")
        for row in credit_batch_scores(spark, awkward_dir).collect()
    }
    applications = query_duckdb(
        "SELECT row_id, person_id FROM credit_test", awkward_dir
    )
    assert_rows_equal(
        decisions_df,
        [(*row, *expected.get(row[0], (None, "incomplete"))) for row in applications],
        tolerance=0,
    )


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    closures_df = read_file_stream(spark, str(input_dir), SCHEMAS["account_closures"])
    stream = monitors.track_closure_counts(
        closures_df, f"{tmp_path}/stream", trigger="100 milliseconds"
    )
    try:
        assert stream.read().isEmpty()
        (input_dir / "first.parquet").symlink_to(
            get_table_path(awkward_dir, "account_closures")
        )
        drain_streams(stream.query)
        assert not stream.read().isEmpty()
    finally:
        stream.query.stop()
