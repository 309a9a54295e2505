"""Versioned result tables, where each write creates a new snapshot.

An in-place overwrite deletes the directory before writing, so a job that fails in between loses the
table, and a merge cannot safely read the table it replaces. Instead, each write goes to a new numbered
subdirectory and is committed once its marker file exists. Data from earlier runs is never deleted.
"""

import json
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.csv_files import CSV_OPTIONS
from tillwise.sources.folders import Folder

COMMIT_MARKER_FILE = "_published.json"
LATEST_VERSION_FILE = "_latest_version"
FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. `labels` holds writer-defined metadata, such as the epoch or batch ID."""

    path: str
    file_format: str
    schema: StructType
    labels: dict


class VersionedTable:
    """A table stored as version directories `v00000001`, `v00000002`, ...; the latest committed one is current.

    Writers that publish repeatedly can set `keep` to limit how many of their own versions are retained.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("at least one version must be kept")
        self.spark = spark
        self.folder = Folder(spark, path)
        self._keep = keep
        self._published = []

    def versions(self) -> Iterator[TableVersion]:
        """Yield committed versions, newest first, skipping partial writes from interrupted jobs."""
        for name in map(_format_version_name, self._numbers()):
            if marker := self.folder.read_text(f"{name}/{COMMIT_MARKER_FILE}"):
                metadata = json.loads(marker)
                schema = StructType.fromJson(metadata["schema"])
                yield TableVersion(
                    self.folder.child(name),
                    metadata["format"],
                    schema,
                    metadata["labels"],
                )

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(), None)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read `version`, defaulting to the latest."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        options = FORMAT_OPTIONS[version.file_format]
        return self.spark.read.load(
            version.path, version.file_format, version.schema, **options
        )

    def publish(
        self, df: DataFrame, file_format: str = "parquet", **labels
    ) -> DataFrame:
        """Commit `df` as a new version and read it back."""
        return self.read(self.write(df, file_format, **labels))

    def write(
        self, df: DataFrame, file_format: str = "parquet", **labels
    ) -> TableVersion:
        """Commit `df` as a new version and return that version."""
        name = self._next_name()
        df.write.save(
            self.folder.child(name), file_format, **FORMAT_OPTIONS[file_format]
        )
        return self._complete(name, file_format, df.schema, labels)

    def write_local(self, table: pa.Table, **labels) -> TableVersion:
        """Commit a small Arrow table, such as model weights, from the driver without running a Spark job."""
        name = self._next_name()
        buffer = pa.BufferOutputStream()
        pq.write_table(
            table,
            buffer,
            compression="none",
            use_dictionary=False,
            write_statistics=False,
        )
        self.folder.write_bytes(
            f"{name}/part-00000.parquet", buffer.getvalue().to_pybytes()
        )
        return self._complete(name, "parquet", from_arrow_schema(table.schema), labels)

    def _next_name(self) -> str:
        return _format_version_name(next(self._numbers(), 0) + 1)

    def _complete(
        self, name: str, file_format: str, schema: StructType, labels: dict
    ) -> TableVersion:
        """Commit a written version and delete this writer's oldest one if the retention limit is exceeded."""
        metadata = {
            "format": file_format,
            "schema": schema.jsonValue(),
            "labels": labels,
        }
        self.folder.write_text(f"{name}/{COMMIT_MARKER_FILE}", json.dumps(metadata))
        self.folder.write_hint(LATEST_VERSION_FILE, name)
        if self._keep:
            self._published.append(name)
            if len(self._published) > self._keep:
                self.folder.remove(self._published.pop(0))
        return TableVersion(self.folder.child(name), file_format, schema, labels)

    def _numbers(self) -> Iterator[int]:
        """Yield version numbers, newest first. With a valid version hint, only older ones need a directory listing."""
        hinted_version = latest_version = self._pointed_at()
        if hinted_version:
            while self.folder.has(_format_version_name(latest_version + 1)):
                latest_version += 1
            yield from range(latest_version, hinted_version - 1, -1)
        listed_versions = filter(
            None, map(_parse_version_number, reversed(self.folder.names()))
        )
        yield from (
            number
            for number in listed_versions
            if not hinted_version or number < hinted_version
        )

    def _pointed_at(self) -> int | None:
        """Read the version hint; return None if it is missing, partially written or names a nonexistent version."""
        with suppress(Py4JJavaError):
            name = self.folder.read_text(LATEST_VERSION_FILE) or ""
            if _parse_version_number(name) and self.folder.has(name):
                return _parse_version_number(name)
        return None


def _format_version_name(number: int) -> str:
    return f"v{number:08d}"


def _parse_version_number(name: str) -> int | None:
    return int(name[1:]) if re.fullmatch(r"v\d{8}", name) else None


def publish(
    df: DataFrame, path: str, file_format: str = "parquet", **labels
) -> DataFrame:
    """Commit `df` as a new version of the table at `path` and read it back."""
    return VersionedTable(df.sparkSession, path).publish(df, file_format, **labels)


def publish_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Publish reports to `<output_dir>/<name>` concurrently, since no single report saturates the cluster."""

    @inheritable_thread_target(spark)
    def publish_report(name: str) -> None:
        publish(reports[name], f"{output_dir}/{name}")

    with ThreadPoolExecutor() as pool:
        list(pool.map(publish_report, reports))


def read_versioned_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of the table at `path`."""
    return VersionedTable(spark, path).read()
