"""Run the streaming jobs on replayed capture data, restarting them between replay batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.grains import utc_date
from tapetalk.functions.instants import parse_day, parse_instant
from tapetalk.jobs.candles import backfill_candles
from tapetalk.jobs.rollover import PostTables, roll_over
from tapetalk.jobs.system import Pipeline
from tapetalk.jobs.trades import quarantine_table
from tapetalk.operators import ingest
from tapetalk.operators.candles import SERIES_KEY, union_rollups
from tapetalk.operators.dashboard import candles_with_mentions
from tapetalk.operators.mentions import union_posts_and_mentions, score_posts
from tapetalk.schemas import OHLCV, POST_SCHEMA, ROLLUP_KEY, TRADE_SCHEMA, TRADE_FIELDS
from tapetalk.sources.archive import PartitionedArchive, numbered_file_columns
from tapetalk.sources.capture import Capture
from tapetalk.sources.folded_files import ProcessedFileLog
from tapetalk.sources.keyed_table import KeyedTable
from tapetalk.sources.replay import Replay, unpack_archive
from tapetalk.sources.scratch import create_scratch_folder
from tapetalk.sources.stores import MirroredTable, ServingStore, StoreBackedTable
from tapetalk.sources.tables import (
    LAYOUTS,
    candle_table,
    mention_table,
    open_table,
    post_table,
)
from tapetalk.sources.topics import FolderTopic
from tapetalk.streaming import candles, live_views, posts, trades
from tapetalk.streaming.drills import FaultInjectingTable, run_replay, run_with_restarts
from tapetalk.streaming.runner import StreamRun


def feed_publish_job(spark: SparkSession, data_dir: str, pairs: int = 5) -> DataFrame:
    """Return the trade lines published by the feed job for the first `pairs` watchlist pairs."""
    capture, (root, config) = Capture(spark, data_dir), _create_workspace(spark)
    feed = Replay(capture.feed_records())
    target = FolderTopic(f"{root}/trade_topic")
    watchlist = capture.table("watchlist")
    job = partial(
        trades.start_feed_publisher,
        spark,
        feed.topic(),
        watchlist,
        target,
        config,
        pairs,
    )
    run_replay(job, feed)
    return _read_published_lines(spark, target)


def trade_topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned, typed trades, quarantine rejects and return the trade topic's contents."""
    root, config = _create_workspace(spark)
    source = Replay(Capture(spark, data_dir).table("trades"))
    target = FolderTopic(f"{root}/topic")
    valid_trades = ingest.clean_trades(source.stream()).withColumnRenamed(
        "arrived_at", "record_time"
    )
    run_replay(
        partial(trades.start_trade_publisher, valid_trades, target, config), source
    )
    quarantine = quarantine_table(spark, f"{root}/quarantine")
    quarantine_config = StreamRun(f"{root}/rejects")
    trades.start_publisher_quarantine(
        valid_trades, quarantine, quarantine_config
    ).awaitTermination()
    return _read_published_lines(spark, target)


def trade_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades consumed from the trade topic across restarts."""
    records = Capture(spark, data_dir).table("trade_records")
    return _subscribe(records, ingest.parse_trade_records, TRADE_SCHEMA)


def post_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts consumed from the post topic across restarts."""
    records = Capture(spark, data_dir).table("post_records")
    return _subscribe(records, ingest.parse_post_records, POST_SCHEMA)


def trade_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive job on the trade topic and return the archived trades."""
    root, config = _create_workspace(spark)
    source = Replay(Capture(spark, data_dir).table("trade_records"), batches=2)
    archive = PartitionedArchive(f"{root}/archive")
    run_replay(
        partial(trades.start_trade_archiver, spark, source.topic(), archive, config),
        source,
    )
    partition_exprs = (
        f"{part}(arrival_date) AS {part}" for part in ("year", "month", "day")
    )
    return archive.read(spark).selectExpr(*partition_exprs, *TRADE_FIELDS)


def incremental_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candle table incrementally from archive files, with one injected failure.

    The failure occurs after the first batch is written but before Spark commits it.
    """
    root, config = _create_workspace(spark)
    archive, file_count = unpack_archive(
        Capture(spark, data_dir).table("archive_lines")
    )
    table = candle_table(spark, f"{root}/candles")
    faulty_sink = FaultInjectingTable(table, after={1})
    batch_size = max(1, math.ceil(file_count / 3))
    job = partial(
        candles.start_archive_candles,
        spark,
        archive,
        faulty_sink,
        config,
        None,
        batch_size,
    )
    faulty_sink.verify(run_with_restarts(job))
    return table.read().select(*ROLLUP_KEY, *OHLCV)


def candle_follow_job(
    spark: SparkSession,
    data_dir: str,
    start_day: str = "2025/1/10",
    mark: int | None = 1736424000,
    stages: Sequence[str] = ("2025/1/11", "2025/1/12", "2025/1/13"),
) -> DataFrame:
    """Return the candles and next high-water mark after alternating backfill and streaming.

    The archive is extended through each day in `stages` in turn. A backfill processes the first
    stage, the stream processes the rest, and a second backfill processes any remaining files.
    """
    capture, (root, config) = Capture(spark, data_dir), _create_workspace(spark)
    table = capture.restore_candles(f"{root}/candles")
    pending_lines = capture.table("archive_lines")
    partition_date = numbered_file_columns("file_path")["arrival_date"]
    for stage, last_day in enumerate(stages):
        in_stage = (partition_date <= parse_day(last_day)).eqNullSafe(True)
        archive, _ = unpack_archive(pending_lines.filter(in_stage), folder=root)
        pending_lines = pending_lines.filter(~in_stage)
        if stage == 0:
            backfill_candles(archive, table, start_day, mark)
        else:
            query = candles.start_archive_candles(
                spark, archive, table, config, start_day, mark=mark
            )
            query.awaitTermination()
    archive, _ = unpack_archive(pending_lines, folder=root)
    backfill_candles(archive, table, start_day, mark)
    next_mark = F.lit(ProcessedFileLog(table).next_mark()).cast("long")
    return table.read().select(*ROLLUP_KEY, *OHLCV, next_mark.alias("next_mark"))


def post_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention table after the post job has consumed the topic."""
    capture, (root, config) = Capture(spark, data_dir), _create_workspace(spark)
    source = Replay(capture.table("post_records"))
    post_sink = capture.restore_posts(f"{root}/posts")
    mention_sink = capture.restore_mentions(f"{root}/mentions")
    job = partial(
        posts.start_post_job,
        spark,
        source.topic(),
        post_sink,
        mention_sink,
        config,
        "earliest",
    )
    run_replay(job, source)
    return mention_sink.read()


def post_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored post counts to mention totals per symbol and day after two injected failures.

    The first failure occurs between a batch's two writes. The second occurs after both writes
    of the next batch but before Spark commits it.
    """
    root, config = _create_workspace(spark)
    source = Replay(Capture(spark, data_dir).table("post_records"))
    post_sink = post_table(spark, f"{root}/posts")
    mention_sink = mention_table(spark, f"{root}/mentions")
    faulty_sink = FaultInjectingTable(mention_sink, before={1}, after={3})
    job = partial(
        posts.start_post_job,
        spark,
        source.topic(),
        post_sink,
        faulty_sink,
        config,
        "earliest",
    )
    faulty_sink.verify(run_replay(job, source))
    day = utc_date("recorded_time").alias("day")
    post_counts = (
        post_sink.read().groupBy("symbol", day).agg(F.count("*").alias("kept_posts"))
    )
    daily_mentions = mention_sink.read().filter("frequency = 'day'")
    mention_totals = daily_mentions.select("symbol", day, "tweet_count", "sentiment")
    return post_counts.join(mention_totals, ["symbol", "day"], "full")


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, grain: str = "hour"
) -> DataFrame:
    """Run the pipeline end to end on the raw inputs and return prices with mention counts."""
    capture = Capture(spark, data_dir)
    feed_source = Replay(capture.feed_records(), batches=1)
    post_source = Replay(capture.table("post_records"), batches=1)
    feed_source.deliver()
    post_source.deliver()
    pipeline = Pipeline(spark, create_scratch_folder(spark))
    pipeline.catch_up(
        feed_source.topic(), post_source.topic(), capture.table("watchlist")
    )
    return pipeline.chart(grain)


def serving_store_chart(
    spark: SparkSession,
    data_dir: str,
    store_format: str = "orc",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the minute chart from a serving store updated by the candle and post jobs."""
    capture = Capture(spark, data_dir)
    root = create_scratch_folder(spark)
    store = ServingStore(store_format, options or {"path": f"{root}/store/{{table}}"})
    trade_source, post_source = (
        Replay(capture.table(f"{name}_records"), batches=2)
        for name in ("trade", "post")
    )
    candle_sink, post_sink, mention_sink = (
        MirroredTable(
            open_table(spark, kind, f"{root}/{kind}"), store.table(spark, kind)
        )
        for kind in ("candles", "posts", "mentions")
    )
    for sink in (candle_sink, post_sink, mention_sink):
        sink.store.upsert(sink.table.read())
    config = StreamRun(f"{root}/progress/candles")
    run_replay(
        partial(
            candles.start_live_candles, spark, trade_source.topic(), candle_sink, config
        ),
        trade_source,
    )
    config = StreamRun(f"{root}/progress/posts")
    job = partial(
        posts.start_post_job,
        spark,
        post_source.topic(),
        post_sink,
        mention_sink,
        config,
        "earliest",
    )
    run_replay(job, post_source)
    minute_rollups = (
        sink.store.read().filter("frequency = 'minute'")
        for sink in (candle_sink, mention_sink)
    )
    return candles_with_mentions(*minute_rollups).select(
        *SERIES_KEY, *OHLCV, "tweet_count"
    )


def connector_store_job(
    spark: SparkSession,
    data_dir: str,
    start_day: str = "2024/12/20",
    store_format: str = "parquet",
    table_options: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Run the candle and post jobs against an external store and union its three tables."""
    capture, (root, config) = Capture(spark, data_dir), _create_workspace(spark)
    default_options = {kind: {"path": f"{root}/store/{kind}"} for kind in LAYOUTS}
    store = ServingStore(store_format, table_options=table_options or default_options)
    for kind in LAYOUTS:
        store.load(kind, capture.table(f"stored_{kind}"))
    candle_sink, post_sink, mention_sink = (
        StoreBackedTable(spark, store, kind, f"{root}/journal/{kind}")
        for kind in ("candles", "posts", "mentions")
    )
    archive, _ = unpack_archive(capture.table("archive_lines"))
    backfill_candles(archive, candle_sink, start_day)
    source = Replay(capture.table("post_records"))
    job = partial(
        posts.start_post_job,
        spark,
        source.topic(),
        post_sink,
        mention_sink,
        config,
        "earliest",
    )
    run_replay(job, source)
    return union_rollups(
        candle_sink.store.read().selectExpr(
            "'candles' AS table_name", *ROLLUP_KEY, *OHLCV
        ),
        union_posts_and_mentions(post_sink.store.read(), mention_sink.store.read()),
    )


def live_table_rollover(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-08T00:00:00.000Z"
) -> DataFrame:
    """Return the post job's live and history tables, with a rollover before and after the job."""
    capture, (root, config) = Capture(spark, data_dir), _create_workspace(spark)
    post_sink = capture.restore_posts(f"{root}/live/posts")
    mention_sink = capture.restore_mentions(f"{root}/live/mentions")
    live = PostTables(post_sink, mention_sink)
    history_dir = f"{root}/history"
    history = PostTables(
        post_table(spark, f"{history_dir}/posts"),
        mention_table(spark, f"{history_dir}/mentions"),
    )
    source = Replay(capture.table("post_records"), batches=2)
    job = partial(
        posts.start_post_job,
        spark,
        source.topic(),
        post_sink,
        mention_sink,
        config,
        "earliest",
    )

    roll_over(live, history, parse_instant(cutoff))
    run_replay(job, source)
    roll_over(live, history, parse_instant(cutoff))

    def read_tier(tables: PostTables, tier: str) -> DataFrame:
        combined = union_posts_and_mentions(tables.posts.read(), tables.mentions.read())
        value_columns = "tweet_count", "sentiment", "content"
        return combined.select(
            "table_name", *ROLLUP_KEY, F.lit(tier).alias("place"), *value_columns
        )

    return read_tier(live, "live").union(read_tier(history, "history"))


def running_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mention totals at the end of the post stream."""
    root, config = _create_workspace(spark)
    source, scored_posts = _replay_posts(spark, data_dir)
    table = mention_table(spark, f"{root}/mentions")
    # Each state partition writes files in every batch, so cap partitions at the number of cores.
    num_cores = str(spark.sparkContext.defaultParallelism)
    config = StreamRun(
        config.checkpoint, settings={"spark.sql.shuffle.partitions": num_cores}
    )
    run_replay(
        partial(posts.start_running_mentions, scored_posts, table, config), source
    )
    return table.read()


def sliding_trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned symbols per 30-minute window, sliding every five minutes."""
    root, config = _create_workspace(spark)
    source, scored_posts = _replay_posts(spark, data_dir)
    trends = posts.SlidingTrends.at(spark, root)
    run_replay(partial(trends.start, scored_posts, config), source)
    return trends.rankings.read()


def mention_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the post stream into bursts of mentions per symbol."""
    root, config = _create_workspace(spark)
    source, scored_posts = _replay_posts(spark, data_dir)
    tracker = posts.BurstTracker(spark, f"{root}/bursts")
    run_replay(partial(tracker.start, scored_posts, config), source)
    return tracker.bursts.read()


def live_candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles directly from the trade topic."""
    root, config = _create_workspace(spark)
    source = Replay(Capture(spark, data_dir).table("trade_records"))
    table = candle_table(spark, f"{root}/candles")
    run_replay(
        partial(candles.start_live_candles, spark, source.topic(), table, config),
        source,
    )
    return table.read().select(*ROLLUP_KEY, *OHLCV)


def finalized_candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized minute candles, each published once and excluding late trades."""
    root, config = _create_workspace(spark)
    source = Replay(Capture(spark, data_dir).table("trades"), order="arrived_at")
    finalizer = candles.CandleFinalizer.at(spark, root)
    run_replay(
        partial(finalizer.start, ingest.clean_trades(source.stream()), config), source
    )
    finalizer.finish()
    return finalizer.published.read().select(*SERIES_KEY, *OHLCV, "trade_count")


def trade_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade stream by dropping redelivered records."""
    root, config = _create_workspace(spark)
    source = Replay(Capture(spark, data_dir).table("trades"), order="arrived_at")
    valid_trades = ingest.clean_trades(source.stream())
    table = trades.deduplicated_trade_table(spark, f"{root}/trades")
    run_replay(
        partial(trades.start_trade_deduplication, valid_trades, table, config), source
    )
    return table.read()


def latest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live ticker's latest price per symbol at the end of the trade stream."""
    root, config = _create_workspace(spark)
    source, priced_trades = _replay_priced_trades(spark, data_dir)
    ticker = live_views.LiveTicker(spark, f"{root}/ticker")
    run_replay(partial(ticker.start, priced_trades, config), source)
    return ticker.read()


def price_mentions_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live minute chart after consuming the trade and post topics."""
    capture, (root, config) = Capture(spark, data_dir), _create_workspace(spark)
    trade_source = Replay(capture.table("trade_records"))
    post_source = Replay(capture.table("post_records"))
    chart = live_views.LiveChart(spark, f"{root}/chart")
    run_replay(
        partial(chart.start, trade_source.topic(), post_source.topic(), config),
        trade_source,
        post_source,
    )
    return chart.read()


def breakout_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for trades priced outside the previous day's stored high-low range."""
    root, config = _create_workspace(spark)
    source, priced_trades = _replay_priced_trades(spark, data_dir)
    alerts = live_views.BreakoutAlerts(spark, f"{root}/alerts")
    stored_candles = Capture(spark, data_dir).table("stored_candles")
    run_replay(partial(alerts.start, priced_trades, stored_candles, config), source)
    return alerts.read()


def _create_workspace(spark: SparkSession) -> tuple[str, StreamRun]:
    root = create_scratch_folder(spark)
    return root, StreamRun(f"{root}/progress")


def _replay_posts(spark: SparkSession, data_dir: str) -> tuple[Replay, DataFrame]:
    source = Replay(Capture(spark, data_dir).table("posts"))
    return source, score_posts(ingest.clean_posts(source.stream()))


def _replay_priced_trades(
    spark: SparkSession, data_dir: str
) -> tuple[Replay, DataFrame]:
    source = Replay(Capture(spark, data_dir).table("trades"))
    return source, ingest.priced_trades(ingest.clean_trades(source.stream()))


def _read_published_lines(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    lines = ingest.validate_trade_records(topic.read(spark))
    trade_time_ms = F.unix_millis("trade_time").alias("trade_time_ms")
    return lines.select("symbol", "price", "quantity", trade_time_ms)


def _subscribe(
    records: DataFrame, parse: Callable[[DataFrame], DataFrame], schema: str
) -> DataFrame:
    spark = records.sparkSession
    root, config = _create_workspace(spark)
    source = Replay(records)
    sink = KeyedTable(spark, f"{root}/received", schema, ["seq"])
    parsed = parse(source.topic().stream(spark, config.checkpoint))
    run_replay(partial(config.for_each_batch, parsed, sink.insert), source)
    return sink.read()
