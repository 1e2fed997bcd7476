"""Run the batch jobs against scratch tables initialised from the captured tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.grains import explode_grains
from tapetalk.jobs import candles, posts, trades
from tapetalk.operators.mentions import mention_stats_all_grains
from tapetalk.schemas import OHLCV, ROLLUP_KEY
from tapetalk.sources.archive import next_mark
from tapetalk.sources.capture import Capture
from tapetalk.sources.replay import unpack_archive
from tapetalk.sources.scratch import create_scratch_folder
from tapetalk.sources.tables import mention_table


def candle_backfill_job(
    spark: SparkSession, data_dir: str, start_day: str = "2024/12/20"
) -> DataFrame:
    """Backfill candles from the archive starting at `start_day` and return the updated table."""
    capture = Capture(spark, data_dir)
    archive, _ = unpack_archive(capture.table("archive_lines"))
    table = capture.restore_candles(create_scratch_folder(spark))
    candles.backfill_candles(archive, table, start_day)
    return table.read().select(*ROLLUP_KEY, *OHLCV)


def candle_resume_job(
    spark: SparkSession,
    data_dir: str,
    current_day: str = "2025/1/10",
    mark: int | None = 1736424000,
) -> DataFrame:
    """Resume the job from `mark` and return the affected candles with the next high-water mark."""
    capture = Capture(spark, data_dir)
    archive, _ = unpack_archive(capture.table("archive_lines"))
    table = capture.restore_candles(create_scratch_folder(spark))
    file_ranges = candles.resume_candles(archive, table, current_day, mark)
    affected_df = explode_grains(
        archive.read_files(spark, file_ranges), time="trade_time"
    )
    return (
        table.read()
        .join(affected_df.select(*ROLLUP_KEY).distinct(), list(ROLLUP_KEY), "semi")
        .select(
            *ROLLUP_KEY,
            *OHLCV,
            F.lit(next_mark(file_ranges)).cast("long").alias("next_mark"),
        )
    )


def rollup_table_upsert(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024/12/30",
    last_day: str = "2025/1/2",
) -> DataFrame:
    """Recompute candles from trades for a date range and return the updated table."""
    capture = Capture(spark, data_dir)
    table = capture.restore_candles(create_scratch_folder(spark))
    candles.repair_candles(capture.table("trades"), table, first_day, last_day)
    return table.read().select(*ROLLUP_KEY, *OHLCV)


def rollup_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mention table after appending the new posts' totals as an uncompacted layer."""
    capture = Capture(spark, data_dir)
    table = capture.restore_mentions(create_scratch_folder(spark))
    table.add(mention_stats_all_grains(capture.scored_posts()))
    return table.read()


def rollup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partial candles in one run per arrival date and return the compacted totals."""
    root = create_scratch_folder(spark)
    runs = candles.daily_run_table(spark, f"{root}/runs")
    totals = candles.compacted_candle_table(spark, f"{root}/totals")
    candles.store_daily_runs(Capture(spark, data_dir).trades(), runs)
    candles.compact_daily_runs(runs, totals)
    return totals.read().select(*ROLLUP_KEY, *OHLCV, "open_ms", "close_ms", "partials")


def recent_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert posts from the post topic and return the updated table."""
    capture = Capture(spark, data_dir)
    table = capture.restore_posts(create_scratch_folder(spark))
    posts.upsert_posts(capture.topic("post_records"), table)
    return table.read().drop("seq")


def mention_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the historical mention table from the entire post topic and return it."""
    table = mention_table(spark, create_scratch_folder(spark))
    posts.rebuild_mention_history(Capture(spark, data_dir).topic("post_records"), table)
    return table.read()


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trade topic records and return them with their rejection reasons."""
    root = create_scratch_folder(spark)
    accepted = trades.accepted_trade_table(spark, f"{root}/accepted")
    quarantine = trades.quarantine_table(spark, f"{root}/quarantine")
    trades.quarantine_trades(
        Capture(spark, data_dir).topic("trade_records"), accepted, quarantine
    )
    return quarantine.read().select("seq", "record_time", "reason", "line_text")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into Parquet partitioned by trade date and return its manifest."""
    archive, _ = unpack_archive(Capture(spark, data_dir).table("archive_lines"))
    history = trades.trade_history_table(spark, create_scratch_folder(spark))
    trades.compact_archive(archive, history)
    return trades.build_history_manifest(history.read())
