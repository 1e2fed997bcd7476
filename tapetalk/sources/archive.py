"""The trade archive: CSV files with headers, partitioned by arrival date.

There are two layouts. `PartitionedArchive` is what the archive job writes. `NumberedArchive` is
the layout of archives that were written file by file, where each file name encodes its close
time. Both are read as `arrival_date`, `source_file` and the four trade fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tapetalk.functions.grains import utc_date
from tapetalk.functions.text import decode_utf8
from tapetalk.operators.ingest import accepted, validate_trade_lines, parse_trade_fields
from tapetalk.schemas import TRADE_FIELDS
from tapetalk.sources.filesystem import FileSystem, create_file_stream_reader

# The header line of every archive file.
HEADER = ("Symbol", "Price", "Quantity", "Trade time")
DEFAULT_FILE_PREFIX = "tradeData"

# Fields are read as strings and parsed with the same rules as the trade topic.
_TEXT_COLUMNS = ("symbol_text", "price_text", "quantity_text", "time_text")
_CSV_SCHEMA = ", ".join(f"{name} string" for name in _TEXT_COLUMNS)
_LINE_SCHEMA = "line_text string"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Malformed lines are dropped, but an unreadable file must fail the job: it may contain trades.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
_DATE_PARTS = ("year", "month", "day")
_FILE_PATH = "_metadata.file_path"
_DAY_FOLDER_PATTERN = r"([1-9][0-9]{0,3})/([1-9][0-9]?)/([1-9][0-9]?)"

# File numbers are never negative, so every file is above this sentinel.
NO_HIGH_WATER_MARK = -1
# Uniquely identifies a file in a numbered archive, regardless of where the archive is mounted.
FILE_KEY = ["arrival_date", "file_epoch"]


class Archive(Protocol):
    """Archive interface used by the candle jobs."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read trades from all complete files."""

    def stream(
        self, spark: SparkSession, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream trades from complete files as they arrive."""


def is_numbered_file(path_col: str, prefix: str = DEFAULT_FILE_PREFIX) -> Column:
    """Check whether `path_col` ends in `/Y/M/D/<prefix>.N` with a valid date."""
    pattern = rf"\A{_DAY_FOLDER_PATTERN}/\Q{prefix}\E\.[0-9]{{1,18}}\z"
    has_valid_date = numbered_file_columns(path_col)["arrival_date"].isNotNull()
    return F.substring_index(path_col, "/", -4).rlike(pattern) & has_valid_date


def numbered_file_columns(path_col: str) -> dict[str, Column]:
    """Extract `arrival_date` and `file_epoch` from paths that satisfy `is_numbered_file`.

    Spark evaluates these columns for every line of a file, so they avoid regular expressions.
    """
    date_path = f"substring_index(substring_index({path_col}, '/', -4), '/', 3)"
    return {
        "arrival_date": F.expr(
            f"try_cast('000' || replace({date_path}, '/', '-') AS date)"
        ),
        "file_epoch": F.expr(
            f"try_cast(substring_index({path_col}, '.', -1) AS bigint)"
        ),
    }


def get_high_water_mark(marks: Mapping[date, int], day_col: Column) -> Column:
    """Look up the high-water mark for `day_col`, defaulting to `NO_HIGH_WATER_MARK`."""
    if not marks:
        return F.lit(NO_HIGH_WATER_MARK)
    entries = ", ".join(f"DATE'{day}', {mark}L" for day, mark in marks.items())
    return F.coalesce(
        F.try_element_at(F.expr(f"map({entries})"), day_col), F.lit(NO_HIGH_WATER_MARK)
    )


@dataclass(frozen=True)
class FileRange:
    """A range of one day's file numbers, from `after` (exclusive) to `last` (inclusive)."""

    day: date
    after: int
    last: int


def compute_file_ranges(files: DataFrame) -> list[FileRange]:
    """Return the smallest range covering each day's files in the `files` listing."""
    daily_bounds = files.groupBy("arrival_date").agg(
        F.min("file_epoch") - 1, F.max("file_epoch")
    )
    return [FileRange(*row) for row in sorted(daily_bounds.collect())]


def next_mark(ranges: list[FileRange]) -> int | None:
    """Return the highest file number in `ranges`, the high-water mark for the next scan."""
    return max((file_range.last for file_range in ranges), default=None)


@dataclass(frozen=True)
class NumberedArchive:
    """An archive of `<root>/Y/M/D/<prefix>.N` files.

    The date is unpadded and N is the file's close time in epoch seconds. Files with other names,
    such as incomplete `.tmp` copies, are never opened. Fields are unquoted, so each line is read as
    text and validated like a trade topic line; a CSV parser would fail on a line with too many
    commas. Headers fail validation, including those in the middle of concatenated files.
    """

    root: str
    prefix: str = DEFAULT_FILE_PREFIX
    line_end: str = "\n"

    def days(self, spark: SparkSession) -> list[date]:
        """Return the dates that have a folder, in ascending order."""
        fs = FileSystem(spark, self.root)
        if not fs.exists(self.root):
            raise FileNotFoundError(f"there is no archive at {self.root}")
        folder_dates = (
            _parse_folder_date(folder) for folder in fs.folders(f"{self.root}/*/*/*")
        )
        return sorted(day for day in folder_dates if day is not None)

    def listing(self, spark: SparkSession, days: Iterable[date]) -> DataFrame:
        """List the `FILE_KEY` of each file currently present for `days`, without opening any."""
        folders = [
            self._folder(day) for day in sorted(set(days) & set(self.days(spark)))
        ]
        files = spark.read.format("binaryFile").schema(_LISTING_SCHEMA).load(folders)
        # Spark sizes partitions by file size, which would otherwise create one task per file name.
        return self._names(files).coalesce(spark.sparkContext.defaultParallelism)

    def arrivals(
        self, spark: SparkSession, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the `listing` for all days, emitting each file once as it arrives."""
        reader = create_file_stream_reader(
            spark, _LISTING_SCHEMA, max_files_per_batch
        ).format("binaryFile")
        return self._names(reader.options(**self._options()).load(self._any_folder()))

    def new_files(
        self, spark: SparkSession, marks: Mapping[date, int]
    ) -> list[FileRange]:
        """Return the range of files above each day's high-water mark, omitting days with none.

        Only file names are listed. Pinning the upper bound here defers any file that arrives
        mid-run to the next run, so it is not counted twice.
        """
        return [
            FileRange(file_range.day, marks[file_range.day], file_range.last)
            for file_range in compute_file_ranges(self.listing(spark, marks))
            if file_range.last > marks[file_range.day]
        ]

    def read_files(self, spark: SparkSession, ranges: list[FileRange]) -> DataFrame:
        """Read trades from the files in `ranges`. Others are pruned by name and never opened."""
        columns = numbered_file_columns(_FILE_PATH)
        day = columns["arrival_date"]
        epoch = columns["file_epoch"]
        lines = self._read_days(spark, [file_range.day for file_range in ranges])
        if any(file_range.after != NO_HIGH_WATER_MARK for file_range in ranges):
            lines = lines.filter(
                epoch > get_high_water_mark({r.day: r.after for r in ranges}, day)
            )
        if ranges:
            lines = lines.filter(
                epoch <= get_high_water_mark({r.day: r.last for r in ranges}, day)
            )
        return self._trades(lines)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._trades(self._read_days(spark, self.days(spark)))

    def stream(
        self, spark: SparkSession, max_files_per_batch: int | None = None
    ) -> DataFrame:
        reader = create_file_stream_reader(spark, _LINE_SCHEMA, max_files_per_batch)
        lines = reader.options(**self._options()).text(self._any_folder())
        return self._trades(lines).filter("arrival_date IS NOT NULL")

    def _names(self, files: DataFrame) -> DataFrame:
        numbered_files = files.select("path").filter(
            is_numbered_file("path", self.prefix)
        )
        return numbered_files.withColumns(numbered_file_columns("path")).select(
            *FILE_KEY
        )

    def _any_folder(self) -> str:
        return "/".join(
            [self.root, *(_digits_glob(width, first="[1-9]") for width in (4, 2, 2))]
        )

    def _folder(self, day: date) -> str:
        return f"{self.root}/{day.year}/{day.month}/{day.day}"

    def _options(self) -> dict[str, object]:
        return _STRICT_READ_OPTIONS | {
            "lineSep": self.line_end,
            "pathGlobFilter": f"{self.prefix}.{_digits_glob(18)}",
        }

    def _read_days(self, spark: SparkSession, days: list[date]) -> DataFrame:
        reader = spark.read.schema(_LINE_SCHEMA).options(**self._options())
        return reader.text([self._folder(day) for day in days])

    @staticmethod
    def _trades(lines: DataFrame) -> DataFrame:
        columns = {
            "source_file": F.col(_FILE_PATH),
            **numbered_file_columns(_FILE_PATH),
        }
        decoded = lines.withColumns(
            columns | {"line_text": decode_utf8(F.col("line_text"))}
        )
        return accepted(validate_trade_lines(decoded)).select(*columns, *TRADE_FIELDS)


@dataclass(frozen=True)
class PartitionedArchive:
    """An archive partitioned as `<root>/year=Y/month=M/day=D`, written by Spark's file sink.

    The sink commits a batch's files to its log once all are complete, and readers see only
    committed files. Every line read therefore has the four fields that the sink wrote.
    """

    root: str
    max_trades_per_file: int = 5_000_000

    def writer(self, trades: DataFrame) -> DataStreamWriter:
        """Build a stream writer that partitions trades by the UTC date of `record_time`."""
        arrival_date = utc_date("record_time")
        output_df = trades.select(
            "symbol",
            "price",
            "quantity",
            F.unix_millis("trade_time"),
            F.year(arrival_date),
            F.month(arrival_date),
            F.day(arrival_date),
        ).toDF(*HEADER, *_DATE_PARTS)
        return (
            output_df.writeStream.format("csv")
            .partitionBy(*_DATE_PARTS)
            .options(
                **self._options(),
                path=self.root,
                maxRecordsPerFile=self.max_trades_per_file,
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        lines = spark.read.schema(_CSV_SCHEMA).options(**self._options()).csv(self.root)
        if "year" not in lines.columns:
            # Partition discovery finds no date columns when the archive is empty.
            lines = lines.withColumns(
                dict.fromkeys(_DATE_PARTS, F.lit(None).cast("int"))
            )
        return self._trades(lines)

    def stream(
        self, spark: SparkSession, max_files_per_batch: int | None = None
    ) -> DataFrame:
        schema = ", ".join([_CSV_SCHEMA, *(f"{part} int" for part in _DATE_PARTS)])
        reader = create_file_stream_reader(spark, schema, max_files_per_batch)
        return self._trades(reader.options(**self._options()).csv(self.root))

    @staticmethod
    def _options() -> dict[str, object]:
        # Symbols may contain spaces, quotes or line breaks, and must round-trip unchanged.
        return _STRICT_READ_OPTIONS | {
            "mode": "DROPMALFORMED",
            "header": True,
            "escape": '"',
            "multiLine": True,
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    @staticmethod
    def _trades(lines: DataFrame) -> DataFrame:
        columns = {
            "source_file": F.col(_FILE_PATH),
            "arrival_date": F.make_date(*_DATE_PARTS),
        }
        parsed = parse_trade_fields(
            lines.withColumns(columns), [*map(F.col, _TEXT_COLUMNS)]
        )
        return accepted(parsed).select(*columns, *TRADE_FIELDS)


def _digits_glob(max_digits: int, first: str = "[0-9]") -> str:
    """Build a glob for 1 to `max_digits` digits. Globs run per file; filters run per line."""
    return "{" + ",".join(first + "[0-9]" * n for n in range(max_digits)) + "}"


def _parse_folder_date(folder: str) -> date | None:
    match = re.search(rf"/{_DAY_FOLDER_PATTERN}\Z", folder)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None
