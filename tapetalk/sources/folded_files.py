"""Track which files of a numbered archive have been ingested into a candle table.

Batch and streaming jobs share this log, so they can alternate as a table's writer, and files may
arrive in any order. Before adding candles, a job writes a numbered Parquet list of all files that
the table will have ingested for the affected days. The candle commit then references that list in
the table's progress. This keeps the log consistent with the candles: a list written by a failed
job is never referenced.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.sources.archive import (
    FILE_KEY,
    NO_HIGH_WATER_MARK,
    FileRange,
    compute_file_ranges,
    next_mark,
)
from tapetalk.sources.filesystem import FileSystem
from tapetalk.sources.keyed_table import Progress
from tapetalk.sources.tables import AdditiveTable

_DAY_LIST_KEY_PREFIX = "archive-list/"
_HANDOFF_MARK_KEY = "archive-mark"
_LATEST_FILE_KEY = "archive-newest"
_LIST_SCHEMA = "arrival_date date, file_epoch bigint, is_new boolean"


@dataclass(frozen=True)
class FileBatch:
    """Unprocessed `files`, the `ranges` covering them, and the `progress` to commit with them."""

    files: DataFrame
    ranges: list[FileRange]
    progress: Progress


class ProcessedFileLog:
    """A snapshot of the processed-file log for `table`."""

    def __init__(self, table: AdditiveTable) -> None:
        self._spark = table.spark
        self._folder = f"{table.path}/folded_files"
        self._progress = table.progress()
        self._lists = {
            key.removeprefix(_DAY_LIST_KEY_PREFIX): list_id
            for key, list_id in self._progress.items()
            if key.startswith(_DAY_LIST_KEY_PREFIX)
        }

    def next_mark(self) -> int | None:
        """Return the greater of the highest processed file number and the handoff mark, if any."""
        marks = (
            self._progress[key]
            for key in (_HANDOFF_MARK_KEY, _LATEST_FILE_KEY)
            if key in self._progress
        )
        return max(marks, default=None)

    def prepare(
        self, candidates: DataFrame, handoff_mark: int | None = None
    ) -> FileBatch:
        """Stage a batch of the files in `candidates` that have not been processed yet.

        Files numbered up to `handoff_mark` are treated as processed by the table's previous writer.
        The mark is included in the progress, so later runs need not pass it again.
        """
        progress = {} if handoff_mark is None else {_HANDOFF_MARK_KEY: handoff_mark}
        cutoff = max(
            [
                self._progress.get(_HANDOFF_MARK_KEY, NO_HIGH_WATER_MARK),
                *progress.values(),
            ]
        )
        candidates = candidates.filter(F.col("file_epoch") > cutoff).select(*FILE_KEY)
        processed = self._known_around(candidates)
        new_files = candidates.join(processed, FILE_KEY, "left_anti")
        ranges = compute_file_ranges(new_files)
        if not ranges:
            return FileBatch(new_files, ranges, progress)

        retained = processed.filter(F.col("arrival_date").isin([r.day for r in ranges]))
        added = new_files.withColumn("is_new", F.lit(True))
        list_id = self._write(
            added.union(retained.distinct().withColumn("is_new", F.lit(False)))
        )
        progress |= {f"{_DAY_LIST_KEY_PREFIX}{r.day}": list_id for r in ranges}
        progress[_LATEST_FILE_KEY] = next_mark(ranges)
        return FileBatch(self._read([list_id]).filter("is_new"), ranges, progress)

    def _known_around(self, files: DataFrame) -> DataFrame:
        """Return the processed files for the days in `files`. May include other days too."""
        days = files.select("arrival_date").distinct().collect() if self._lists else []
        list_ids = {self._lists.get(str(day)) for (day,) in days} - {None}
        return self._read(list_ids).select(*FILE_KEY) if list_ids else files.limit(0)

    def _read(self, list_ids: Iterable[int]) -> DataFrame:
        folders = (f"{self._folder}/{list_id}" for list_id in list_ids)
        return self._spark.read.schema(_LIST_SCHEMA).parquet(*folders)

    def _write(self, entries: DataFrame) -> int:
        fs = FileSystem(self._spark, self._folder)
        candidate_ids = count(max(self._lists.values(), default=0) + 1)
        list_id = next(n for n in candidate_ids if not fs.exists(f"{self._folder}/{n}"))
        entries.hint("rebalance").write.parquet(f"{self._folder}/{list_id}")
        return list_id
