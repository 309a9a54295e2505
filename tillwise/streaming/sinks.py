"""Streaming file source, append sink and aggregate sink.

Each stream has its own `folder`, with output in `table` and checkpoints in `progress`. Restarting on the
same folder resumes with exactly-once semantics. With a `trigger` such as "1 minute" it keeps running;
without one it processes all available data and stops.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.sources.store import VersionedTable

# By default Spark silently skips late-arriving files modified more than a week before the newest file.
UNLIMITED_FILE_AGE = "36500d"

# Number of table versions to retain. A reader has this many micro-batches to finish before its version is deleted.
KEPT_VERSIONS = 10

# Duplicates can arrive arbitrarily late, so no watermark can expire the deduplication state. RocksDB stores it
# on disk instead of the heap, and changelog checkpointing uploads only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query, a `read` callable for its current output, and an optional upstream query (`feeder`)."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    feeder: StreamingQuery | None = None

    def wait(self) -> DataFrame:
        """Block until the query terminates and return the table. Raise if it or the upstream query fails."""
        while not self.query.awaitTermination(timeout=1):
            if self.feeder and (upstream_error := self.feeder.exception()):
                self.query.stop()
                raise upstream_error
        return self.read()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the files arriving in `folder` as a streaming DataFrame, oldest file first."""
    return spark.readStream.load(
        folder,
        file_format,
        schema,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )


def start(writer: DataStreamWriter, folder: str, trigger: str | None) -> StreamingQuery:
    """Start a streaming query that checkpoints to `<folder>/progress`."""
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger_options)
        .start()
    )


def start_append_sink(
    df: DataFrame, folder: str, trigger: str | None = None
) -> LiveTable:
    """Append each row to Parquet exactly once. Spark's file sink hides files from uncommitted batches."""
    path = f"{folder}/table"
    query = start(
        df.writeStream.format("parquet").option("path", path), folder, trigger
    )
    return LiveTable(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def start_aggregate_sink(
    aggregate_df: DataFrame,
    folder: str,
    trigger: str | None = None,
    large_state: bool = False,
) -> LiveTable:
    """Write a full snapshot of a low-cardinality streaming aggregate after each batch. Replays are idempotent."""
    spark = aggregate_df.sparkSession
    table = VersionedTable(spark, f"{folder}/table", keep=KEPT_VERSIONS)
    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.write(batch_df)
    )
    with _apply_default_settings(spark, LARGE_STATE_SETTINGS if large_state else {}):
        query = start(writer, folder, trigger)
    return LiveTable(
        query,
        lambda: (
            table.read()
            if table.latest()
            else spark.createDataFrame([], aggregate_df.schema)
        ),
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A streaming query copies them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
