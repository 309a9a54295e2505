"""Read and write small metadata files through the session's Hadoop FileSystem."""

import re

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of the entry `name` in this directory."""
        return f"{self.path}/{name}"

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and path, since Python workers cannot access the Hadoop FileSystem."""
        uri = (
            self._system.makeQualified(self._new_path(self.path))
            .toUri()
            .toASCIIString()
        )
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    def has(self, name: str) -> bool:
        """Return whether the entry `name` exists."""
        return self._system.exists(self._new_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        root = self._new_path(self.path)
        if not self._system.exists(root):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(root)
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        file_path = self._new_path(self.child(name))
        if not self._system.exists(file_path):
            return None
        stream = self._system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Encode `text` as UTF-8 and write it with `write_bytes`."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        self._write(f"{name}.draft", content, replace=False)
        if not self._system.rename(
            self._new_path(self.child(f"{name}.draft")),
            self._new_path(self.child(name)),
        ):
            raise OSError(f"could not add {self.child(name)}")

    def write_hint(self, name: str, text: str) -> None:
        """Overwrite a small file non-atomically. Readers may see a partial write and must treat it only as a hint."""
        self._write(name, text.encode(), replace=True)

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries they created in the current run."""
        self._system.delete(self._new_path(self.child(name)), True)

    def _write(self, name: str, content: bytes, replace: bool) -> None:
        stream = self._system.create(self._new_path(self.child(name)), replace)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
