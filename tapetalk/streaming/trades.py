"""Streaming jobs that publish exchange trades to the trade topic and write them to storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapetalk.operators.ingest import (
    accepted,
    encode_trade_records,
    filter_by_watchlist,
    parse_feed_messages,
    parse_trade_records,
)
from tapetalk.schemas import TRADE_SCHEMA, TRADE_FIELDS
from tapetalk.sources.archive import PartitionedArchive
from tapetalk.sources.keyed_table import KeyedTable, Progress
from tapetalk.sources.scratch import cached
from tapetalk.sources.topics import Topic
from tapetalk.streaming.runner import StreamRun


def read_watchlist_trades(
    spark: SparkSession,
    feed: Topic,
    watchlist: DataFrame,
    run: StreamRun,
    pairs: int = 5,
) -> DataFrame:
    """Stream trades from the feed, filtered to the first `pairs` watchlist entries."""
    return filter_by_watchlist(
        parse_feed_messages(feed.stream(spark, run.checkpoint)), watchlist, pairs
    )


def start_feed_publisher(
    spark: SparkSession,
    feed: Topic,
    watchlist: DataFrame,
    target: Topic,
    run: StreamRun,
    pairs: int = 5,
) -> StreamingQuery:
    """Publish feed trades for the first `pairs` watchlist entries to the trade topic."""
    trades = read_watchlist_trades(spark, feed, watchlist, run, pairs)
    return start_trade_publisher(trades, target, run)


def start_trade_publisher(
    trades: DataFrame, target: Topic, run: StreamRun
) -> StreamingQuery:
    """Publish a stream of trades as unkeyed `symbol,price,quantity,epoch_ms` records.

    Trades that cannot be encoded in this format are skipped; see `start_publisher_quarantine`.
    """
    return run.start(accepted(encode_trade_records(trades)), target.writer)


def start_publisher_quarantine(
    trades: DataFrame, quarantine: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Quarantine exactly the trades that `start_trade_publisher` rejects, each with its reason."""
    rejected_df = encode_trade_records(trades).filter("reason IS NOT NULL")
    quarantine_df = rejected_df.withColumn("line_text", F.col("payload").cast("string"))
    return run.for_each_batch(quarantine_df, quarantine.insert)


def start_trade_archiver(
    spark: SparkSession, source: Topic, archive: PartitionedArchive, run: StreamRun
) -> StreamingQuery:
    """Archive valid trades, partitioned by arrival date, from the topic's earliest offset."""
    records = source.stream(spark, run.checkpoint, "earliest")
    return run.start(parse_trade_records(records), archive.writer)


def deduplicated_trade_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for `start_trade_deduplication`, keyed by `seq`, one block per day."""
    return KeyedTable(
        spark, path, TRADE_SCHEMA, ["seq"], block="unix_seconds(trade_time) div 86400"
    )


def start_trade_deduplication(
    trades: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Append each trade of an at-least-once stream to `table` exactly once.

    Duplicates can arrive arbitrarily late, so a state store would have to retain every `seq`
    forever. Each batch is instead anti-joined against the table, which already has them. Duplicates
    share the original's trade time, so the scan is pruned to the days present in the batch. It
    reads only the `seq` column, restricted to the batch's `seq` range.
    """

    def append_new_trades(batch_df: DataFrame, progress: Progress) -> None:
        with cached(batch_df):
            existing_keys = table.read_near(batch_df, "seq")
            table.insert(
                batch_df.distinct().join(existing_keys, "seq", "anti"), progress
            )

    return run.for_each_batch(trades.select("seq", *TRADE_FIELDS), append_new_trades)
