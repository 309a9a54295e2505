"""Tests for CSV I/O, catalog tables and versioned result tables."""

import datetime as dt
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType
from tests.support import assert_rows_equal, collect_sorted_rows
from tillwise.sources.csv_files import read_csv_inferred, read_csv_typed, write_csv
from tillwise.sources.folders import Folder
from tillwise.sources.store import (
    VersionedTable,
    publish,
    publish_reports,
    read_versioned_table,
)
from tillwise.sources.tables import register_view, query_view, scan_table

GREYSCALE_IMAGE = np.arange(6).reshape(2, 3, 1) * 50


def test_typed_csv_round_trip_preserves_values(spark, table, tmp_path):
    rows = [
        ("04", 1e-7),
        (" 4 ", None),
        ("", 0.1),
        (None, 4e5),
        ('a;"b"\\', -0.5),
        ("two\nlines", 1.0),
        ("#1", 2.0),
    ]
    write_csv(table("code string, size double", *rows), f"{tmp_path}/file", ";")
    df = read_csv_typed(
        spark, f"{tmp_path}/file", [StringType(), DoubleType()], multiline=True
    )
    assert df.columns == ["code", "size"]
    assert_rows_equal(df, rows, tolerance=0)
    with pytest.raises(ValueError, match="2 columns"):
        read_csv_typed(spark, f"{tmp_path}/file", [StringType()])


def test_declared_types_override_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'N,CODE,unused,rate,note\n1,007,NA,0.5," a, ""b""\t"\n2,08,,NA, NA \n'
    )
    df = read_csv_inferred(spark, str(tmp_path), known="code string, unused double")
    assert (
        df.schema.simpleString()
        == "struct<N:int,code:string,unused:double,rate:double,note:string>"
    )
    assert_rows_equal(
        df, [(1, "007", None, 0.5, 'a, "b"'), (2, "08", None, None, None)]
    )


def test_parses_padded_values_and_decimal_formatted_integers(spark, tmp_path):
    lines = [
        "BAD,size,big,day,flag,word",
        "1.0, NA,1,2017-04-30,true,1d",
        " 1,2.5 ,9007199254740993,, FALSE,2017",
    ]
    lines.append("0,3,,,,")
    (tmp_path / "a.csv").write_text("\n".join(lines))
    df = read_csv_inferred(
        spark, str(tmp_path), known="label int", renames={"BAD": "label"}
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "double",
        "bigint",
        "date",
        "boolean",
        "string",
    ]
    first = (1, None, 1, dt.date(2017, 4, 30), True, "1d")
    second = (1, 2.5, 9007199254740993, None, False, "2017")
    assert_rows_equal(df, [first, second, (0, 3.0, None, None, None, None)])


@pytest.mark.parametrize("value", ["1.5", "yes", "3000000000"])
def test_type_mismatch_error_reports_invalid_value(spark, tmp_path, value):
    (tmp_path / "a.csv").write_text(f"label\n1\n{value}\n")
    with pytest.raises(Exception, match=f"label must be int, but holds {value}"):
        read_csv_inferred(spark, str(tmp_path), known="label int").collect()


def test_catalog_tables_and_views(spark, table):
    spark.sql("CREATE DATABASE IF NOT EXISTS ledger")
    table("n int", (1,), (2,)).write.saveAsTable("ledger.numbers")
    numbers_df = scan_table(spark, "ledger.numbers", cache=True)
    assert spark.catalog.isCached("ledger.numbers")
    assert_rows_equal(
        query_view(
            numbers_df, "shown", "SELECT n FROM shown WHERE n > :least", least=1
        ),
        [(2,)],
    )
    register_view(table("n int", (9,)), "shown")
    assert_rows_equal(spark.table("shown"), [(9,)])


def test_failed_write_preserves_previous_version(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    first_df = versioned_table.publish(table("n int", (1,)), note="first")
    with pytest.raises(Exception, match="stopped"):
        versioned_table.publish(
            spark.range(4).selectExpr("if(id = 3, raise_error('stopped'), 0) AS n")
        )
    assert versioned_table.latest().labels == {"note": "first"}
    assert_rows_equal(
        versioned_table.publish(first_df.union(table("n int", (2,)))), [(1,), (2,)]
    )
    assert_rows_equal(first_df, [(1,)])


def test_write_local_creates_versions_and_skips_partial_write(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), keep=2)
    versioned_table.write(table("state binary", (b"old",)), epoch=1)
    versioned_table.folder.write_bytes("v00000002/part-00000.parquet", b"cut off")
    for epoch in (2, 3):
        versioned_table.write_local(
            pa.table({"state": [bytes([epoch, 0, 255])]}), epoch=epoch
        )
    assert [version.labels["epoch"] for version in versioned_table.versions()] == [3, 2]
    assert [
        row.state for row in read_versioned_table(spark, str(tmp_path)).collect()
    ] == [bytes([3, 0, 255])]


def test_writer_prunes_only_own_versions_and_finds_latest_without_listing(
    spark, tmp_path, monkeypatch
):
    publish(spark.range(1), str(tmp_path), number=0)
    versioned_table = VersionedTable(spark, str(tmp_path), keep=2)
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        for number in range(1, 6):
            versioned_table.write(spark.range(1), number=number)
        assert VersionedTable(spark, str(tmp_path)).latest().labels == {"number": 5}
    assert [version.labels["number"] for version in versioned_table.versions()] == [
        5,
        4,
        0,
    ]


@pytest.mark.parametrize("pointer", ["", "v0000", "v00000001", "v00000099"])
def test_reads_latest_version_despite_stale_or_corrupt_pointer(
    spark, tmp_path, pointer
):
    for num_rows in (1, 2, 3):
        publish(spark.range(num_rows), str(tmp_path))
    Folder(spark, str(tmp_path)).write_hint("_latest_version", pointer)
    assert read_versioned_table(spark, str(tmp_path)).count() == 3


def test_publish_preserves_unrelated_files(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    publish(table("n int", (1,)), str(tmp_path))
    publish(table("n int"), str(tmp_path), "csv")
    assert collect_sorted_rows(read_versioned_table(spark, str(tmp_path))) == []
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_publish_reports_raises_if_any_report_fails(spark, tmp_path):
    reports = {
        "fine": spark.range(1),
        "broken": spark.range(1).select(F.raise_error("stopped").cast("int")),
    }
    with pytest.raises(Exception, match="stopped"):
        publish_reports(spark, reports, str(tmp_path))
