"""Streaming jobs that keep candles up to date without dropping late trades."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapetalk.functions.grains import (
    GRAINS,
    MINUTE,
    validate_grains,
    floor_time,
    to_micros,
)
from tapetalk.jobs.candles import get_scan_start_date, merge_new_files
from tapetalk.operators.candles import (
    SERIES_KEY,
    fold_candles,
    ohlcv_all_grains,
    partial_candles,
)
from tapetalk.operators.ingest import parse_trade_records
from tapetalk.schemas import CANDLE_VALUES_SCHEMA, TRADE_SCHEMA, TRADE_FIELDS
from tapetalk.sources.archive import Archive, NumberedArchive, compute_file_ranges
from tapetalk.sources.keyed_table import KeyedTable, Progress, is_committed
from tapetalk.sources.tables import AdditiveTable
from tapetalk.sources.topics import Topic
from tapetalk.streaming.runner import StreamRun

_ARRIVAL_CLOCK_KEY = "arrival_clock_micros"
_MIN_TIMESTAMP_MICROS = -(2**63) + 1


def start_archive_candles(
    spark: SparkSession,
    archive: Archive,
    table: AdditiveTable,
    run: StreamRun,
    start_day: str | date | None = None,
    max_files_per_batch: int | None = None,
    mark: int | None = None,
) -> StreamingQuery:
    """Merge each archive file from `start_day` onward into the candle table, exactly once.

    The job is stateless and never reads the table's rows: each batch adds its own partial candles.
    On a numbered archive it can alternate with `backfill_candles`, sharing its high-water `mark`.
    In that case each batch checks its file names first to avoid rereading backfilled history.
    """
    date_filter = F.lit(True)
    if start_day is not None:
        date_filter = F.col("arrival_date") >= get_scan_start_date(start_day, mark)
    if not isinstance(archive, NumberedArchive):
        if mark is not None:
            raise ValueError(
                "only the files of a numbered archive can be compared with a mark"
            )
        return run.for_each_batch(
            archive.stream(spark, max_files_per_batch)
            .filter(date_filter)
            .select(*TRADE_FIELDS),
            lambda batch, progress: table.add(ohlcv_all_grains(batch), progress),
        )

    def merge_batch(files: DataFrame, progress: Progress) -> None:
        if is_committed(table.progress(), progress):
            # The table skips a retried batch, but its mirror may still be missing those candles.
            table.add(
                ohlcv_all_grains(archive.read_files(spark, compute_file_ranges(files))),
                progress,
            )
        else:
            merge_new_files(archive, table, files, mark, progress)

    return run.for_each_batch(
        archive.arrivals(spark, max_files_per_batch).filter(date_filter), merge_batch
    )


def start_live_candles(
    spark: SparkSession,
    source: Topic,
    table: AdditiveTable,
    run: StreamRun,
    grains: Iterable[str] = GRAINS,
) -> StreamingQuery:
    """Build candles directly from the trade topic, publishing updates as each batch commits.

    Any candle can still receive a late trade, so a state store could never evict one. The table
    holds all the state instead.
    """
    trades = parse_trade_records(source.stream(spark, run.checkpoint))
    grains = validate_grains(grains)
    return run.for_each_batch(
        trades.select("seq", *TRADE_FIELDS),
        lambda batch, progress: table.add(ohlcv_all_grains(batch, grains), progress),
    )


@dataclass(frozen=True)
class CandleFinalizer:
    """Publishes each minute candle once, `grace` after it ends, and stores late trades separately.

    The clock is the latest `arrived_at` seen, so trades should be in arrival order. An event-time
    watermark is unsuitable: one future-dated trade would close every candle early, and Spark would
    drop late trades instead of retaining them for correction.
    """

    published: KeyedTable
    pending: KeyedTable
    late: KeyedTable
    grace: timedelta = 10 * MINUTE

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, grace: timedelta = 10 * MINUTE
    ) -> CandleFinalizer:
        """Create a finalizer with its three tables under `root`."""
        candle_schema = (
            f"symbol string, recorded_time timestamp, {CANDLE_VALUES_SCHEMA}"
        )
        return cls(
            KeyedTable(spark, f"{root}/published", candle_schema, SERIES_KEY),
            KeyedTable(spark, f"{root}/pending", candle_schema, SERIES_KEY),
            KeyedTable(
                spark, f"{root}/late", f"{TRADE_SCHEMA}, arrived_at timestamp", ["seq"]
            ),
            grace,
        )

    def start(self, trades: DataFrame, run: StreamRun) -> StreamingQuery:
        """Process a stream of valid trades."""
        return run.for_each_batch(trades, self._process)

    def finish(self) -> None:
        """Publish all remaining open candles. Call this only when no more input will arrive."""
        open_candles = self.pending.read().filter(
            self._deadline("recorded_time") > self._clock()
        )
        last_deadline = open_candles.agg(
            F.max(self._deadline("recorded_time"))
        ).first()[0]
        if last_deadline is not None:
            self.published.insert(open_candles, {_ARRIVAL_CLOCK_KEY: last_deadline})

    def _process(self, batch: DataFrame, progress: Progress) -> None:
        # The clock advances with the last of the three writes, so a retry sees the same value.
        clock = self._clock()
        deadline = self._deadline("recorded_time")
        # An out-of-order trade is also late if its candle has already been published.
        effective_arrival = F.greatest(F.unix_micros("arrived_at"), F.lit(clock))
        is_on_time = effective_arrival < self._deadline("trade_time")
        next_clock = batch.agg(
            F.coalesce(F.max(effective_arrival), F.lit(clock))
        ).first()[0]

        self.late.insert(batch.filter(~is_on_time), progress)
        open_candles = self.pending.read().filter(deadline > clock)
        candles = partial_candles(batch.filter(is_on_time), MINUTE).unionByName(
            open_candles
        )
        self.pending.replace(fold_candles(candles, SERIES_KEY), progress)
        self.published.insert(
            self.pending.read().filter(deadline <= next_clock),
            {**progress, _ARRIVAL_CLOCK_KEY: next_clock},
        )

    def _clock(self) -> int:
        """Return the time, in epoch microseconds, up to which candles have been published."""
        return self.published.progress().get(_ARRIVAL_CLOCK_KEY, _MIN_TIMESTAMP_MICROS)

    def _deadline(self, time_col: str) -> Column:
        return F.unix_micros(floor_time(time_col, MINUTE)) + to_micros(
            MINUTE + self.grace
        )
