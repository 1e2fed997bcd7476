"""Helpers for metadata operations on any Hadoop file system and for streaming file sources."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


class FileSystem:
    """Wrapper around the Hadoop file system for `root`: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def folders(self, pattern: str) -> list[str]:
        """List the folders that match the glob `pattern`."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches if match.isDirectory()]

    def files(self, pattern: str) -> list[str]:
        """List the files that match the glob `pattern`."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches if match.isFile()]

    def names(self, folder: str) -> list[str]:
        """List the names of all entries directly inside `folder`."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a fully written file or folder to `path`, which must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._fs.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"could not rename {staging_path} to {path}")

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_path = f"{path}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in `parent` that is removed when the application ends."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in `parent`, and remove it when the context exits."""
        path = self.make_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)


def create_file_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age, with at most `max_files` per micro-batch."""
    # By default Spark ignores files that are a week older than the newest, such as restored ones.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )
