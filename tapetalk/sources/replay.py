"""Replay captured tables to simulate the original live inputs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.sources.archive import DEFAULT_FILE_PREFIX, NumberedArchive
from tapetalk.sources.filesystem import FileSystem
from tapetalk.sources.scratch import create_scratch_folder
from tapetalk.sources.topics import FolderTopic, read_parquet_stream
from tapetalk.tasks.text_files import write_text_files


class Replay:
    """Split `df` into `batches` ranges of the `order` column and publish them in sequence."""

    def __init__(self, df: DataFrame, order: str = "seq", batches: int = 3) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        root = create_scratch_folder(self._spark)
        self._files = FileSystem(self._spark, root)
        self._delivered = f"{root}/delivered"
        self._files.make_folder(self._delivered)

        position = F.col(order).cast("double")
        low, high = df.agg(F.min(position), F.max(position)).first()
        normalized_position = (
            (position - low) / (high - low) if low != high else F.lit(0.0)
        )
        batch_col = F.least(F.floor(normalized_position * batches), F.lit(batches - 1))
        df.withColumn("batch", batch_col).write.parquet(
            f"{root}/waiting", partitionBy="batch"
        )
        folders = (f"{root}/waiting/batch={batch_id}" for batch_id in range(batches))
        self._waiting = [folder for folder in folders if self._files.exists(folder)]

    @property
    def exhausted(self) -> bool:
        """Whether every batch has been published."""
        return not self._waiting

    def deliver(self) -> None:
        """Publish the next pending batch, if any, making it visible to readers."""
        if self._waiting:
            folder = self._waiting.pop(0)
            self._files.publish(
                folder, f"{self._delivered}/{folder.rsplit('=', 1)[-1]}"
            )

    def topic(self) -> FolderTopic:
        """Return the published rows as a topic. They must match the topic record schema."""
        return FolderTopic(self._delivered)

    def stream(self) -> DataFrame:
        """Read the published rows as a stream."""
        return read_parquet_stream(self._spark, self._delivered, self._schema)


def unpack_archive(
    lines: DataFrame, prefix: str = DEFAULT_FILE_PREFIX, folder: str | None = None
) -> tuple[NumberedArchive, int]:
    """Restore a captured archive (one row per line) to files in `folder` or a scratch folder.

    Returns the archive and its file count. Paths come from the data, so only safe file names four
    levels below the archive root are written; no other path could be an archive file.
    """
    spark = lines.sparkSession
    root = folder or create_scratch_folder(spark)
    fs = FileSystem(spark, root)
    fs.make_folder(f"{root}/{prefix}")
    uri = fs.uri(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"files": [write_text_files(uri, batches)]})

    safe_path_pattern = rf"\A/\Q{prefix}\E(/[0-9]{{1,9}}){{3}}/\w[\w.-]{{0,99}}\z"
    partition_counts = (
        lines.filter(F.col("file_path").rlike(safe_path_pattern))
        .repartition("file_path")
        .sortWithinPartitions("file_path", "line_no")
        .select("file_path", "line_text")
        .mapInArrow(write_partition, "files bigint")
    )
    file_count = partition_counts.agg(F.sum("files")).first()[0] or 0
    return NumberedArchive(f"{root}/{prefix}", prefix), file_count
