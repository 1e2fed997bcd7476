"""Queries that parse and validate the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.grains import MINUTE
from tapetalk.functions.instants import parse_day
from tapetalk.operators import distributions, feed_health, ingest
from tapetalk.schemas import TRADE_FIELDS
from tapetalk.sources.archive import NO_HIGH_WATER_MARK, next_mark
from tapetalk.sources.capture import Capture
from tapetalk.sources.replay import unpack_archive


def trade_feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed trades from the raw exchange messages."""
    trades = ingest.parse_feed_messages(Capture(spark, data_dir).feed_records())
    return trades.select("seq", *TRADE_FIELDS)


def trade_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trade topic records into typed trades."""
    trades = ingest.parse_trade_records(Capture(spark, data_dir).table("trade_records"))
    return trades.select("seq", *TRADE_FIELDS)


def post_envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse post topic records into posts."""
    return ingest.parse_post_records(Capture(spark, data_dir).table("post_records"))


def drop_incomplete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed posts that have a symbol, a timestamp and content."""
    return Capture(spark, data_dir).posts().drop("rating")


def watchlist_filter(spark: SparkSession, data_dir: str, pairs: int = 5) -> DataFrame:
    """Filter valid trades to the first `pairs` entries of the watchlist."""
    capture = Capture(spark, data_dir)
    filtered_df = ingest.filter_by_watchlist(
        capture.trades(), capture.table("watchlist"), pairs
    )
    return filtered_df.select("seq", *TRADE_FIELDS)


def trade_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trades from the CSV archive, with the arrival date and epoch of their source file."""
    archive, _ = unpack_archive(Capture(spark, data_dir).table("archive_lines"))
    return archive.read(spark).select("arrival_date", "file_epoch", *TRADE_FIELDS)


def new_files_scan(
    spark: SparkSession,
    data_dir: str,
    day: str = "2025/1/9",
    mark: int | None = 1736424000,
) -> DataFrame:
    """Read trades from one day's archive files above the high-water mark `mark`.

    Each row includes the high-water mark for the next run.
    """
    high_water_marks = {parse_day(day): NO_HIGH_WATER_MARK if mark is None else mark}
    archive, _ = unpack_archive(Capture(spark, data_dir).table("archive_lines"))
    file_ranges = archive.new_files(spark, high_water_marks)
    return archive.read_files(spark, file_ranges).select(
        "file_epoch",
        *TRADE_FIELDS,
        F.lit(next_mark(file_ranges)).cast("long").alias("next_mark"),
    )


def archive_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each archive file that duplicate trades from earlier files."""
    return feed_health.count_archive_redeliveries(
        Capture(spark, data_dir).table("archive_lines")
    )


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing exchange trade numbers that need to be refetched."""
    trades = ingest.parse_feed_messages(Capture(spark, data_dir).feed_records())
    return feed_health.find_feed_gaps(trades)


def feed_outage_report(
    spark: SparkSession, data_dir: str, minutes: int = 30
) -> DataFrame:
    """Find intervals longer than `minutes` with no trades for any symbol."""
    return feed_health.find_feed_outages(
        Capture(spark, data_dir).trades(), minutes * MINUTE
    )


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving trades and the candles they reopened, per arrival date and grain."""
    return feed_health.late_trades(Capture(spark, data_dir).trades())


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed latency quantiles per arrival hour."""
    return distributions.arrival_delay_quantiles(Capture(spark, data_dir).trades())


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade and post coverage for each watchlist pair."""
    capture = Capture(spark, data_dir)
    watchlist = capture.table("watchlist")
    return feed_health.watchlist_coverage(watchlist, capture.trades(), capture.posts())
