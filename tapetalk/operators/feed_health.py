"""Data quality checks for incoming feeds: sequence gaps, duplicates, outages and late arrivals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.grains import (
    GRAINS,
    HOUR,
    MINUTE,
    bucket_start,
    floor_time,
    to_micros,
    period_number,
    utc_date,
)
from tapetalk.operators.ingest import (
    validate_trade_lines,
    filter_by_watchlist,
    watched_symbols,
)
from tapetalk.operators.running import running_max, with_running_aggregates
from tapetalk.schemas import TRADE_FIELDS
from tapetalk.sources.archive import (
    DEFAULT_FILE_PREFIX,
    is_numbered_file,
    numbered_file_columns,
)
from tapetalk.sources.scratch import materialize

_GAP_BUCKET_WIDTH = 10 * MINUTE


def find_feed_gaps(feed_trades: DataFrame) -> DataFrame:
    """Find the ranges of trade numbers missing between received trades for each symbol."""
    trade_numbers = feed_trades.filter("trade_number IS NOT NULL").select(
        "symbol", "trade_number"
    )
    with_previous = with_running_aggregates(
        materialize(trade_numbers.distinct()),
        ["symbol"],
        ["trade_number"],
        below=running_max("trade_number"),
    )
    return with_previous.filter("trade_number - below > 1").selectExpr(
        "symbol",
        "below + 1 AS first_missing",
        "trade_number - 1 AS last_missing",
        "trade_number - below - 1 AS missing_count",
    )


def find_feed_outages(
    trades: DataFrame, threshold: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find gaps longer than `threshold` between consecutive trades across all symbols.

    Such a gap cannot fit inside a time bucket of width `threshold`, so only the first and last
    trade of each bucket are needed.
    """
    buckets = trades.groupBy(period_number("trade_time", threshold).alias("cell")).agg(
        F.min("trade_time").alias("resumed_at"), F.max("trade_time").alias("last")
    )
    return (
        with_running_aggregates(
            materialize(buckets), [], ["cell"], stopped_at=running_max("last")
        )
        .withColumn(
            "silence_ms", F.unix_millis("resumed_at") - F.unix_millis("stopped_at")
        )
        .filter(F.col("silence_ms") * 1000 > to_micros(threshold))
        .select("stopped_at", "resumed_at", "silence_ms")
    )


def count_archive_redeliveries(
    lines: DataFrame, prefix: str = DEFAULT_FILE_PREFIX
) -> DataFrame:
    """Count each archive file's valid lines and those that duplicate a trade in an earlier file.

    To avoid a self-join, each distinct trade's lines count as originals in the earliest file that
    contains it. A file's remaining valid lines are redeliveries.
    """
    expected_path = F.concat(
        F.lit(f"/{prefix}/"), F.substring_index("file_path", "/", -4)
    )
    is_valid = F.isnull("reason")
    line_counts = materialize(
        validate_trade_lines(lines.select("file_path", "line_text"))
        .groupBy(
            "file_path",
            *(F.when(is_valid, F.col(name)).alias(name) for name in TRADE_FIELDS),
        )
        .agg(F.count_if(is_valid).alias("lines"))
        .filter(
            is_numbered_file("file_path", prefix)
            & (F.col("file_path") == expected_path)
        )
        .withColumns(numbered_file_columns("file_path"))
    )
    originals = (
        line_counts.filter("lines > 0")
        .groupBy(*TRADE_FIELDS)
        .agg(F.min(F.struct("file_epoch", "file_path", "lines")).alias("earliest"))
        .selectExpr(
            "earliest.file_path", "0L AS lines", "earliest.lines AS original_lines"
        )
    )
    return (
        line_counts.selectExpr("file_path", "lines", "0L AS original_lines")
        .unionByName(originals)
        .groupBy("file_path")
        .agg(
            F.sum("lines").alias("trade_lines"),
            F.expr("sum(lines - original_lines)").alias("redelivered_lines"),
        )
    )


def late_trades(trades: DataFrame) -> DataFrame:
    """Count trades that arrived after their bucket ended, per arrival date and grain."""
    # A trade can only be late at any grain if it is late at the minute grain. On-time trades are
    # aggregated to one row per date before exploding by grain.
    minute = floor_time("trade_time", MINUTE)
    is_late = floor_time("arrived_at", MINUTE) > minute
    trade_counts = trades.groupBy(
        utc_date("arrived_at").alias("arrival_date"),
        F.when(is_late, F.col("symbol")).alias("symbol"),
        F.when(is_late, minute).alias("minute"),
        F.when(is_late, floor_time("arrived_at", HOUR)).alias("arrival_hour"),
    ).agg(F.count("*").alias("trades"))

    late_buckets = []
    for grain in GRAINS:
        bucket = bucket_start("minute", grain)
        if grain != "minute":
            bucket = F.when(bucket_start("arrival_hour", grain) > bucket, bucket)
        late_buckets.append(
            F.struct(F.lit(grain).alias("frequency"), bucket.alias("reopened"))
        )
    return (
        trade_counts.select("*", F.inline(F.array(*late_buckets)))
        .groupBy("arrival_date", "frequency")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.expr("sum(if(reopened IS NULL, 0, trades))").alias("late_trades"),
            F.count_distinct("symbol", "reopened").alias("reopened_candles"),
        )
    )


def watchlist_coverage(
    watchlist: DataFrame, trades: DataFrame, posts: DataFrame
) -> DataFrame:
    """Report trade and post counts and the longest gap between trades per watchlist symbol."""
    trade_stats = _summarise_trades_and_gaps(filter_by_watchlist(trades, watchlist))
    post_counts = posts.groupBy(F.upper("symbol").alias("symbol")).agg(
        F.count("*").alias("post_count")
    )
    return (
        watched_symbols(watchlist)
        .join(trade_stats, "symbol", "left")
        .join(post_counts, "symbol", "left")
        .fillna(0, ["trade_count", "post_count"])
        .select(
            "symbol",
            "list_no",
            "trade_count",
            "post_count",
            "last_trade_time",
            "longest_silence_ms",
        )
    )


def _summarise_trades_and_gaps(trades: DataFrame) -> DataFrame:
    """Compute each symbol's trade count, last trade time and longest gap between trades.

    Gaps between time buckets are derived from each bucket's first and last trade. A longer gap can
    only occur in a bucket whose trades span more than the longest of those gaps, so only such
    buckets are sorted.
    """
    bucketed_trades = trades.withColumns(
        {
            "cell": period_number("trade_time", _GAP_BUCKET_WIDTH),
            "millis": F.unix_millis("trade_time"),
        }
    )
    symbol_window = Window.partitionBy("symbol").orderBy("cell")
    bucket_stats = materialize(
        bucketed_trades.groupBy("symbol", "cell")
        .agg(
            *map(
                F.expr,
                ["count(*) AS trades", "min(millis) AS first", "max(millis) AS last"],
            )
        )
        .withColumn("pause", F.col("first") - F.lag("last").over(symbol_window))
        .withColumn("longest", F.max("pause").over(Window.partitionBy("symbol")))
    )
    key = ["symbol", "cell"]
    candidates = bucket_stats.filter("last - first > coalesce(longest, 0)")
    timestamps = materialize(
        bucketed_trades.join(candidates, key, "semi").select(*key, "millis").distinct()
    )
    with_previous = with_running_aggregates(
        timestamps, key, ["millis"], previous=running_max("millis")
    )
    return (
        with_previous.selectExpr("symbol", "millis - previous AS pause")
        .unionByName(bucket_stats, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.expr("sum(trades) AS trade_count"),
            F.expr("timestamp_millis(max(last)) AS last_trade_time"),
            F.expr(
                "if(sum(trades) > 1, coalesce(max(pause), 0), NULL) AS longest_silence_ms"
            ),
        )
    )
