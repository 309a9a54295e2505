"""End-to-end tests for batch jobs, reports and streams, from the CLI to the output tables."""

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    drain_streams,
    collect_sorted_rows,
)
from tillwise.cli import main
from tillwise.plans.retention.history import RetentionTable
from tillwise.plans.retention.sql import COHORT_EXCLUSION_AUDIT, RETENTION_CURVE
from tillwise.plans.sql_text import build_null_propagating_aggs
from tillwise.plans.survey.questionnaire import FEE_COLS, USAGE_COLS
from tillwise.plans.survey.sql import (
    PARSED_LINES,
    SURVEY_ANSWER_COUNTS,
    SURVEY_PARSE_PROBLEMS,
)
from tillwise.sources.store import VersionedTable, read_versioned_table
from tillwise.sources.tables import get_table_path
from tillwise.streaming.jobs import scan_outcomes


def test_retention_job(spark, awkward_dir, tmp_path):
    towns_csv = f"{tmp_path}/towns.csv"
    output = f"{tmp_path}/out"
    population_sql = "SELECT * REPLACE (if(isfinite(population), population, NULL) AS population) FROM unit_population"
    query_duckdb(
        f"COPY ({population_sql}) TO '{towns_csv}' (DELIMITER ';', NULLSTR 'NA')",
        awkward_dir,
    )
    spark.sql("CREATE DATABASE bank")
    spark.catalog.createTable(
        "bank.accounts", get_table_path(awkward_dir, "bank_accounts")
    )
    command = [
        "retention",
        "bank.accounts",
        f"parquet.`{get_table_path(awkward_dir, 'account_closures')}`",
        towns_csv,
        output,
    ]

    main([*command, "--first-cohort", "201512", "--end-month", "201603"])
    assert {
        row.num_mes for row in read_versioned_table(spark, f"{output}/curve").collect()
    } == {1, 2, 3}
    main(command)
    assert_matches_sql(
        read_versioned_table(spark, f"{output}/curve"), RETENTION_CURVE, awkward_dir
    )

    for end_month in ("201703", "201704"):
        main([*command, "--keep-months", "--end-month", end_month])
    assert_matches_sql(
        read_versioned_table(spark, f"{output}/curve"), RETENTION_CURVE, awkward_dir
    )
    april_df = (
        RetentionTable(spark, f"{output}/months").read().filter("month = '201704'")
    )
    assert {row.change for row in april_df.collect()} == {"inserted"}


def test_credit_job_and_scoring_with_saved_model(spark, medium_dir, tmp_path):
    train_csv, test_csv, output = (
        f"{tmp_path}/{name}" for name in ("train.csv", "test.csv", "out")
    )
    custom_schema_sql = "SELECT * EXCLUDE (row_id) RENAME (defaulted AS BAD, vlr_debt AS VLR_DEBT) FROM credit_train"
    query_duckdb(
        f"COPY ({custom_schema_sql}) TO '{train_csv}' (NULLSTR 'NA'); COPY credit_test TO '{test_csv}'",
        medium_dir,
    )
    main(
        [
            "credit",
            train_csv,
            test_csv,
            output,
            "--epochs",
            "20",
            "--cutoff",
            "0.2",
            "--seed",
            "3",
            "--renames=BAD=defaulted",
        ]
    )

    def read_output(name: str) -> list:
        return read_versioned_table(spark, f"{output}/{name}").collect()

    scores = read_output("scores")
    auc = brute_force.roc_auc([(row.defaulted, row.prev_prob) for row in scores])
    assert auc > 0.75
    assert read_output("auc_ks")[0].auc == pytest.approx(auc)
    assert all(row.approved == (row.prev_prob <= 0.2) for row in scores)
    assert read_output("cutoff_report")[0].tn == sum(
        row.approved and row.defaulted == 0 for row in scores
    )
    assert max(read_output("roc_curve"))[-2:] == (1.0, 1.0)
    assert {row.cuts for row in read_output("cutoff_sweep")} == set(range(101))
    assert sorted(row.epoch for row in read_output("history")) == list(range(1, 21))
    assert {row.variavel for row in read_output("sensitivity")} == {
        row.feature for row in read_output("model/inputs")
    }

    main(["score", f"{output}/model", test_csv, output])
    scores_by_id = {
        row.row_id: row.prev_prob
        for row in read_output("decisions")
        if row.decision != "incomplete"
    }
    assert set(scores_by_id) == {row.row_id for row in scores}
    assert (
        brute_force.roc_auc(
            [(row.defaulted, scores_by_id[row.row_id]) for row in scores]
        )
        > 0.75
    )


@pytest.mark.parametrize("scaling", ["none", "minmax"])
def test_segmentation_job(spark, awkward_dir, tmp_path, scaling):
    export_path = tmp_path / "export.txt"
    output = f"{tmp_path}/out"
    export_path.write_text(
        "\n".join(
            text
            for (text,) in query_duckdb(
                "SELECT raw_text FROM survey_lines", awkward_dir
            )
        )
    )
    main(
        [
            "segments",
            str(export_path),
            output,
            "--clusters",
            "3",
            "--questions",
            "p1",
            "p9",
            "--scaling",
            scaling,
        ]
    )

    files = sorted(
        Path(VersionedTable(spark, f"{output}/segments").latest().path).glob("part-*")
    )
    csv_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    responses = query_duckdb(PARSED_LINES, awkward_dir)
    assert [int(row["ID"]) for row in csv_rows] == sorted(
        {row[0] for row in responses} - {None}
    )
    assert {row["CLUSTER"] for row in csv_rows} == {"1", "2", "3"}
    malformed_lines = {
        row[0] for row in query_duckdb(SURVEY_PARSE_PROBLEMS, awkward_dir)
    }
    assert collect_sorted_rows(read_versioned_table(spark, f"{output}/parsing")) == [
        (len(responses), len(malformed_lines))
    ]
    row_counts = [
        read_versioned_table(spark, f"{output}/{name}").count()
        for name in ("elbow", "map", "ellipsoids")
    ]
    assert row_counts == [15, len(csv_rows), 3]

    main(
        [
            "assign",
            f"{output}/centres",
            str(export_path),
            output,
            "--questions",
            "p1",
            "p9",
        ]
    )
    assigned_df = read_versioned_table(spark, f"{output}/assigned").select(
        "respondent_id", "cluster"
    )
    assert collect_sorted_rows(assigned_df) == [
        (int(row["ID"]), int(row["CLUSTER"])) for row in csv_rows
    ]


def test_mixed_feature_segments_are_saved_when_cluster_map_fails(
    spark, data_dir, tmp_path
):
    export_path = tmp_path / "export.txt"
    output = f"{tmp_path}/out"
    export_path.write_text(
        "\n".join(
            text
            for (text,) in query_duckdb("SELECT raw_text FROM survey_lines", data_dir)
        )
    )
    feature_args = [
        "--usage",
        *USAGE_COLS,
        "--usage-aggregate",
        "median",
        "--fees",
        *FEE_COLS,
        "--fees-aggregate",
        "max",
    ]
    with pytest.raises(ValueError, match="too wide to map"):
        main(
            [
                "segments",
                str(export_path),
                output,
                "--scaling",
                "zscore",
                "--max-map-width",
                "3",
                *feature_args,
            ]
        )

    answer_counts = sorted(
        query_duckdb(
            SURVEY_ANSWER_COUNTS.replace("survey_responses", f"({PARSED_LINES})"),
            data_dir,
        )
    )
    aggregate_sql = f"""
    SELECT {build_null_propagating_aggs("median", USAGE_COLS)}, {build_null_propagating_aggs("max", FEE_COLS)} FROM ({PARSED_LINES})
    WHERE respondent_id IS NOT NULL GROUP BY respondent_id ORDER BY respondent_id
    """
    numeric_features = np.array(query_duckdb(aggregate_sql, data_dir), float)
    unscaled = np.ma.masked_invalid(
        np.hstack([[vector for _, vector in answer_counts], numeric_features])
    )
    vectors = (
        (unscaled - unscaled.mean(axis=0)) / unscaled.std(axis=0, ddof=1)
    ).filled(0)
    respondent_rows = sorted(
        read_versioned_table(spark, f"{output}/respondents").collect()
    )
    ids, features, clusters, distances = map(np.array, zip(*respondent_rows))
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(1, 6)]
    )
    assert ids.tolist() == [key for key, _ in answer_counts]
    np.testing.assert_allclose(features, vectors, atol=1e-9)
    np.testing.assert_allclose(
        distances,
        brute_force.squared_distances(vectors, centroids).min(axis=1),
        atol=1e-9,
    )
    assert distances.sum() <= 1.02 * brute_force.best_kmeans_cost(vectors, 5)

    missing_counts = dict(
        read_versioned_table(spark, f"{output}/missing")
        .select("column_name", "lacking")
        .collect()
    )
    assert missing_counts == dict(
        zip(USAGE_COLS + FEE_COLS, np.isnan(numeric_features).sum(axis=0))
    )
    [centroid] = (
        read_versioned_table(spark, f"{output}/centres")
        .filter("cluster = 1 AND feature = 'pg_outros'")
        .collect()
    )
    assert (centroid.members, centroid.centre) == (
        (clusters == 1).sum(),
        pytest.approx(centroids[0, -1]),
    )
    assert read_versioned_table(spark, f"{output}/segments").count() == len(ids)


def test_digit_job(spark, awkward_dir, tmp_path):
    (scans_dir := tmp_path / "scans").mkdir()
    for name, content in query_duckdb(
        "SELECT file_name, file_bytes FROM digit_files", awkward_dir
    ):
        (scans_dir / name).write_bytes(content)
    output = f"{tmp_path}/out"
    main(
        [
            "digits",
            get_table_path(awkward_dir, "digit_images"),
            str(scans_dir),
            output,
            "--epochs",
            "2",
            "--batch-size",
            "4",
        ]
    )

    def read_output(name: str) -> list:
        return read_versioned_table(spark, f"{output}/{name}").collect()

    last_epoch, [evaluation] = max(read_output("history")), read_output("evaluation")
    assert (last_epoch.epoch, len(read_output("predictions"))) == (2, 8)
    assert tuple(evaluation) == pytest.approx(
        (last_epoch.val_images, last_epoch.val_loss, last_epoch.val_accuracy), rel=1e-4
    )
    assert sum(sum(row[1:]) for row in read_output("confusion")) == evaluation.n
    assert len(read_output("rejected_images")) == sum(
        row.n for row in read_output("image_counts") if row.status != "ok"
    )
    assert (
        sorted(row.status for row in read_output("scans"))
        == ["ok"] * 4 + ["unreadable"] * 4 + ["wrong_size"] * 2
    )


def test_report_writes_auxiliary_tables_alongside_result(spark, awkward_dir, tmp_path):
    main(["report", "cohort_exclusion_audit", awkward_dir, str(tmp_path)])
    report_dir = f"{tmp_path}/cohort_exclusion_audit"
    assert_matches_sql(
        read_versioned_table(spark, f"{report_dir}/result"),
        COHORT_EXCLUSION_AUDIT,
        awkward_dir,
    )
    assert "born_on" in read_versioned_table(spark, f"{report_dir}/tables").columns


def test_help_includes_report_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert "score_roc_curve\n    The exact ROC curve" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "source", "column"),
    [
        ("closure_counts", "account_closures", "closures"),
        ("cohort_status", "account_closures", "active_share"),
        ("credit_decisions", "credit_test", "decision"),
        ("score_monitor", "loan_outcomes", "inadimplencia"),
        ("answer_counts", None, "answer"),
        ("scan_outcomes", "digit_files", "outcome"),
    ],
)
def test_streams_process_available_input_files(
    awkward_dir, tmp_path, capsys, name, source, column
):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "first").write_bytes(
        Path(get_table_path(awkward_dir, source)).read_bytes()
        if source
        else b"1;yes;no"
    )
    main(["stream", name, str(input_dir), awkward_dir, str(tmp_path)])
    header, *rows = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    assert column in header
    assert rows


def test_chained_streams_run_concurrently(spark, awkward_dir, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    stream = scan_outcomes(
        spark, str(input_dir), awkward_dir, f"{tmp_path}/stream", "100 milliseconds"
    )
    try:
        (input_dir / "first").symlink_to(get_table_path(awkward_dir, "digit_files"))
        drain_streams(stream.feeder, stream.query)
        assert sum(row.files for row in stream.read().collect()) == 10
    finally:
        stream.feeder.stop()
        stream.query.stop()


def test_upstream_failure_stops_downstream_query(spark, awkward_dir, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    # Simulate a corrupt input file.
    (input_dir / "first").write_text("no Parquet file at all")
    stream = scan_outcomes(
        spark, str(input_dir), awkward_dir, f"{tmp_path}/stream", "100 milliseconds"
    )
    with pytest.raises(StreamingQueryException):
        stream.wait()
    assert not stream.query.isActive
