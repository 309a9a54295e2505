"""Tables hash-partitioned by key, so that each batch reads and rewrites only the affected buckets."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.folders import Folder

# For each bucket, the ID of the write that holds its current rows, or None if the bucket is empty.
BucketManifest = list[str | None]


class BucketedTable:
    """A copy-on-write table with the schema of `template_df`. Each write stores its buckets in a new subdirectory.

    A `BucketManifest` tracks the current write for each bucket. The caller commits it together with its own
    output, so partial or uncommitted writes from an interrupted job are never read.
    """

    def __init__(
        self, template_df: DataFrame, key_cols: Sequence[str], path: str, buckets: int
    ):
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._folder = Folder(self._spark, path)
        # Cast keys to string so that equal values of different widths (e.g. int and bigint) hash to the same bucket.
        self._bucket = F.pmod(
            F.xxhash64(*(F.col(key).cast("string") for key in key_cols)), buckets
        ).alias("bucket")
        self._written = set()

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in `rows` hash to."""
        return [bucket for (bucket,) in rows.select(self._bucket).distinct().collect()]

    def read(self, manifest: BucketManifest, buckets: Iterable[int]) -> DataFrame:
        """Read the given buckets without listing the files of any others."""
        paths = [
            self._folder.child(f"{manifest[bucket]}/bucket={bucket}")
            for bucket in buckets
            if manifest[bucket]
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(self, manifest: BucketManifest, rows: DataFrame) -> BucketManifest:
        """Write `rows` and return an updated manifest in which they fully replace the affected buckets."""
        write_id = uuid.uuid4().hex[:12]
        bucketed_df = rows.select(*self._schema.names, self._bucket).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.parquet(self._folder.child(write_id), partitionBy="bucket")
        self._written.add(write_id)
        written_partitions = set(
            Folder(self._spark, self._folder.child(write_id)).names()
        )
        return [
            write_id if f"bucket={bucket}" in written_partitions else previous_id
            for bucket, previous_id in enumerate(manifest)
        ]

    def tidy(self, manifest: BucketManifest) -> None:
        """Delete writes created by this instance that `manifest` no longer references."""
        for write_id in self._written - set(manifest):
            self._folder.remove(write_id)
        self._written &= set(manifest)
