"""Batch jobs that maintain the candle table.

Jobs that read a numbered archive commit the processed file names together with the candles. This
prevents double counting, whichever job runs next and wherever the last failed; see `folded_files`.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.grains import DAY, FIXED_WIDTHS, utc_date
from tapetalk.functions.instants import parse_day
from tapetalk.operators.candles import fold_candles, ohlcv_all_grains
from tapetalk.operators.ingest import trades_between
from tapetalk.schemas import CANDLE_SCHEMA, ROLLUP_ORDER
from tapetalk.sources.archive import FILE_KEY, FileRange, NumberedArchive
from tapetalk.sources.folded_files import ProcessedFileLog
from tapetalk.sources.keyed_table import KeyedTable, Progress
from tapetalk.sources.tables import AdditiveTable


def backfill_candles(
    archive: NumberedArchive,
    table: AdditiveTable,
    start_day: str | date | None,
    mark: int | None = None,
) -> list[FileRange]:
    """Merge all unprocessed files from `get_scan_start_date` onwards and return their ranges.

    `mark` is the high-water mark of a previous load: files numbered up to it are skipped.
    """
    scan_start = get_scan_start_date(start_day, mark)
    days = [day for day in archive.days(table.spark) if day >= scan_start]
    return merge_new_files(archive, table, archive.listing(table.spark, days), mark)


def resume_candles(
    archive: NumberedArchive,
    table: AdditiveTable,
    current_day: str | date,
    mark: int | None = None,
) -> list[FileRange]:
    """Like `backfill_candles`, but scan only `current_day` and the previous day."""
    run_date = parse_day(current_day)
    return merge_new_files(
        archive, table, archive.listing(table.spark, [run_date - DAY, run_date]), mark
    )


def get_scan_start_date(start_day: str | date | None, mark: int | None) -> date:
    """Return `start_day`, or the previous day if `mark` is set, as it may have files past `mark`."""
    return parse_day(start_day) if mark is None else parse_day(start_day) - DAY


def merge_new_files(
    archive: NumberedArchive,
    table: AdditiveTable,
    listing: DataFrame,
    mark: int | None = None,
    progress: Progress | None = None,
) -> list[FileRange]:
    """Merge the unprocessed files in `listing` and record `progress` in the same commit.

    Only the ranges covering those files are read, and these are returned. The file list is
    materialized, so Spark can broadcast it in the join with the trades when it is small enough.
    """
    batch = ProcessedFileLog(table).prepare(listing, mark)
    if progress := {**batch.progress, **(progress or {})}:
        candidate_trades = archive.read_files(table.spark, batch.ranges)
        table.add(
            ohlcv_all_grains(candidate_trades.join(batch.files, FILE_KEY, "left_semi")),
            progress,
        )
    return batch.ranges


def repair_candles(
    raw_trades: DataFrame,
    table: KeyedTable,
    first_day: str | date,
    last_day: str | date,
) -> None:
    """Recompute candles from trades for an inclusive range of UTC days and upsert them.

    Weeks, months and years extend beyond the range, so only minutes, hours and days are replaced.
    """
    start_date = parse_day(first_day)
    end_date = parse_day(last_day)
    if end_date < start_date:
        raise ValueError(f"the last day {last_day} is before the first day {first_day}")
    start_time, end_time = (
        datetime.combine(day, time(), UTC) for day in (start_date, end_date + DAY)
    )
    table.upsert(
        ohlcv_all_grains(trades_between(raw_trades, start_time, end_time), FIXED_WIDTHS)
    )


def daily_run_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of partial candles, partitioned by `run_date`, the trades' arrival date."""
    key_cols = ["run_date", *ROLLUP_ORDER]
    return KeyedTable(
        spark,
        path,
        f"run_date date, {CANDLE_SCHEMA}",
        key_cols,
        partition_by=["run_date"],
    )


def compacted_candle_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of merged candles, where `partials` counts the daily partials in each."""
    return KeyedTable(spark, path, f"{CANDLE_SCHEMA}, partials bigint", ROLLUP_ORDER)


def store_daily_runs(trades: DataFrame, runs_table: KeyedTable) -> None:
    """Upsert partial candles per arrival date. `trades` must be complete for each date it covers."""
    dated_trades = trades.withColumn("run_date", utc_date("arrived_at"))
    runs_table.upsert(
        ohlcv_all_grains(dated_trades, by=["run_date"]).hint("rebalance", "run_date")
    )


def compact_daily_runs(runs_table: KeyedTable, totals_table: KeyedTable) -> None:
    """Overwrite `totals_table` with the merged daily partials, leaving `runs_table` intact."""
    partials = runs_table.read().withColumn("partials", F.lit(1))
    totals_table.replace(fold_candles(partials, counts=["trade_count", "partials"]))
