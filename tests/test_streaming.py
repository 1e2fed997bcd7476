"""Tests for streaming restarts, crash recovery, and late or duplicate records."""

from __future__ import annotations

import os
import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tapetalk.jobs.candles import backfill_candles, resume_candles
from tapetalk.jobs.system import Pipeline
from tapetalk.jobs.trades import quarantine_table
from tapetalk.operators.ingest import parse_trade_records
from tapetalk.operators.mentions import score_posts
from tapetalk.schemas import CAPTURE_SCHEMAS, POST_SCHEMA, RECORD_SCHEMA, TRADE_SCHEMA
from tapetalk.sources.archive import NumberedArchive, PartitionedArchive
from tapetalk.sources.folded_files import ProcessedFileLog
from tapetalk.sources.replay import Replay
from tapetalk.sources.stores import MirroredTable
from tapetalk.sources.tables import candle_table, mention_table, post_table
from tapetalk.sources.topics import FolderTopic, read_parquet_stream
from tapetalk.streaming import candles, live_views, posts, trades
from tapetalk.streaming.drills import FaultInjectingTable, run_replay, run_with_restarts
from tapetalk.streaming.runner import StreamRun
from tests.rows import (
    at,
    make_dataframe,
    millis,
    make_topic_records,
    sorted_values,
    make_trade_message,
    values,
    write_archive_file,
)


def minute(offset: float):
    return at("2025-01-09") + timedelta(minutes=offset)


class Feed:
    """A Parquet streaming source that tests append batches to."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.topic = FolderTopic(self.path)

    def send(self, *rows):
        make_dataframe(self.spark, self.schema, rows).coalesce(1).write.parquet(
            self.path, mode="append"
        )

    def stream(self):
        return read_parquet_stream(self.spark, self.path, self.schema)


@pytest.fixture
def feed(spark, tmp_path):
    return lambda schema, name="feed": Feed(spark, tmp_path / name, schema)


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


def test_replayed_batch_does_not_double_count_volume(spark, tmp_path, run):
    root = tmp_path / "archive"
    write_archive_file(root, "2025/1/8/tradeData.1", "AB,1,1000,5")
    write_archive_file(root, "2025/1/9/tradeData.2", "AB,3,1,5")
    table = candle_table(spark, str(tmp_path / "candles"))
    archive = NumberedArchive(str(root))
    failing_table = FaultInjectingTable(table, after={1, 3})
    start_query = partial(
        candles.start_archive_candles, spark, archive, failing_table, run, "2025/1/9"
    )
    assert run_with_restarts(start_query) == 1
    write_archive_file(root, "2025/1/10/tradeData.3", "AB,2,10,5")
    assert run_with_restarts(start_query) == 1
    assert values(table.read(), "open", "close", "volume") == [(2, 3, 11)] * 6


def test_alternating_batch_and_streaming_jobs_process_each_file_once(
    spark, tmp_path, run
):
    root = tmp_path / "archive"
    table = candle_table(spark, str(tmp_path / "candles"))
    archive = NumberedArchive(str(root))
    write_archive_file(root, "2025/1/9/tradeData.2", "AB,3,7,5")
    backfill_candles(archive, table, "2025/1/9")
    write_archive_file(root, "2025/1/9/tradeData.3", "AB,3,10,5")
    write_archive_file(root, "2025/1/10/tradeData.1", "AB,3,100,5")
    candles.start_archive_candles(
        spark, archive, table, run, "2025/1/9"
    ).awaitTermination()

    for batch_job in (backfill_candles, resume_candles):
        assert batch_job(archive, table, "2025/1/10") == []
    new_checkpoint_config = StreamRun(str(tmp_path / "another checkpoint"))
    candles.start_archive_candles(
        spark, archive, table, new_checkpoint_config
    ).awaitTermination()
    assert values(table.read(), "volume") == [(117,)] * 6

    # These two files are numbered before and after the day's already processed files.
    write_archive_file(root, "2025/1/9/tradeData.1", "AB,3,1000,5")
    write_archive_file(root, "2025/1/9/tradeData.4", "AB,3,10000,5")
    backfill_candles(archive, table, "2025/1/9")
    candles.start_archive_candles(
        spark, archive, table, run, "2025/1/9"
    ).awaitTermination()
    assert values(table.read(), "volume") == [(11117,)] * 6


def test_failed_batch_is_processed_by_next_job(spark, tmp_path, run):
    root = tmp_path / "archive"
    table = candle_table(spark, str(tmp_path / "candles"))
    archive = NumberedArchive(str(root))
    failing_table = FaultInjectingTable(table, before={1})
    for name, quantity in {
        "8/tradeData.9": 1,
        "9/tradeData.5": 10,
        "9/tradeData.6": 100,
    }.items():
        write_archive_file(root, f"2025/1/{name}", f"AB,3,{quantity},5")
    start_query = partial(
        candles.start_archive_candles, spark, archive, failing_table, run, "2025/1/10"
    )
    with pytest.raises(StreamingQueryException):
        start_query(mark=5).awaitTermination()
    assert ProcessedFileLog(table).next_mark() is None

    backfill_candles(archive, table, "2025/1/10", mark=5)
    write_archive_file(root, "2025/1/10/tradeData.7")
    start_query(mark=5).awaitTermination()
    assert values(table.read(), "volume") == [(100,)] * 6
    assert ProcessedFileLog(table).next_mark() == 7


def test_stream_does_not_open_backfilled_files(spark, tmp_path, run):
    root = tmp_path / "archive"
    table = candle_table(spark, str(tmp_path / "candles"))
    archive = NumberedArchive(str(root))
    write_archive_file(root, "2025/1/9/tradeData.1", "AB,3,1,5")
    backfill_candles(archive, table, "2025/1/9")
    # Write a mismatched checksum file so that reading the backfilled file would fail.
    (root / "2025/1/9/.tradeData.1.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    write_archive_file(root, "2025/1/9/tradeData.2", "AB,3,10,5")
    candles.start_archive_candles(spark, archive, table, run).awaitTermination()
    assert values(table.read(), "volume") == [(11,)] * 6


def test_replayed_archive_batch_completes_missing_mirror_write(spark, tmp_path, run):
    write_archive_file(tmp_path / "archive", "2025/1/9/tradeData.1", "AB,3,7,5")
    table, store = (
        candle_table(spark, str(tmp_path / name)) for name in ("table", "store")
    )
    start_query = partial(
        candles.start_archive_candles, spark, NumberedArchive(f"{tmp_path}/archive")
    )
    with pytest.raises(StreamingQueryException):
        start_query(FaultInjectingTable(table, after={1}), run).awaitTermination()
    start_query(MirroredTable(table, store), run).awaitTermination()
    assert values(store.read(), "volume") == [(7,)] * 6


def test_initial_high_water_mark_persists_across_restarts(spark, tmp_path, run):
    root = tmp_path / "archive"
    table = candle_table(spark, str(tmp_path / "candles"))
    start_query = partial(
        candles.start_archive_candles, spark, NumberedArchive(str(root)), table, run
    )
    for file_numbers, high_water_mark in [((9, 10), 9), ((8, 11), None)]:
        for file_number in file_numbers:
            write_archive_file(
                root, f"2025/1/9/tradeData.{file_number}", f"AB,1,{file_number},5"
            )
        start_query(mark=high_water_mark).awaitTermination()
    assert values(table.read(), "volume") == [(21,)] * 6


def test_oversized_malformed_line_is_skipped_without_losing_valid_rows(
    spark, tmp_path, run
):
    root = tmp_path / "archive"
    table = candle_table(spark, str(tmp_path / "candles"))
    write_archive_file(
        root, "2025/1/9/tradeData.1", "AB,1,1,5", "," * 10**6, "AB,1,2,5"
    )
    archive = NumberedArchive(str(root))
    assert values(archive.read(spark), "quantity") == [(1,), (2,)]
    candles.start_archive_candles(spark, archive, table, run).awaitTermination()
    assert values(table.read(), "volume") == [(3,)] * 6


def test_topic_file_with_month_old_mtime_is_consumed(spark, tmp_path, feed, run):
    source = feed(RECORD_SCHEMA)
    table = candle_table(spark, str(tmp_path / "candles"))
    for seq, age_seconds in enumerate([0, 30 * 86_400]):
        existing_files = set((tmp_path / "feed").iterdir())
        source.send((seq, minute(0), b"AB,1,1,5"))
        for file in set((tmp_path / "feed").iterdir()) - existing_files:
            os.utime(file, (time.time() - age_seconds,) * 2)
        candles.start_live_candles(
            spark, source.topic, table, run, ["day"]
        ).awaitTermination()
    assert values(table.read(), "volume") == [(2,)]


def test_every_trade_is_either_published_or_quarantined(spark, tmp_path, feed, run):
    source = feed(f"{TRADE_SCHEMA}, record_time timestamp")
    target = FolderTopic(str(tmp_path / "topic"))
    symbols = ["AB", "", "A,B", 'C"D']
    source.send(
        *(
            (seq, symbol, 1.0, 1.0, minute(0), minute(0))
            for seq, symbol in enumerate(symbols)
        )
    )
    quarantine = quarantine_table(spark, str(tmp_path / "rejects"))
    trades.start_trade_publisher(source.stream(), target, run).awaitTermination()
    quarantine_config = StreamRun(str(tmp_path / "rejects' progress"))
    trades.start_publisher_quarantine(
        source.stream(), quarantine, quarantine_config
    ).awaitTermination()
    assert (
        target.read(spark).count()
        == parse_trade_records(target.read(spark)).count()
        == 2
    )
    reasons = sorted_values(quarantine.read(), "seq", "reason")
    assert reasons == [(1, "empty_symbol"), (2, "comma_in_symbol")]


def corrupt_day_partition(table_dir, day: int) -> None:
    """Corrupt the files in one day's partition so that any read of them fails."""
    files = list(
        table_dir.rglob(f"block={millis(minute(day * 1440)) // 86_400_000}/*.parquet")
    )
    assert files
    for file in files:
        file.write_bytes(b"not to be read")


def test_very_late_duplicate_reads_only_its_day_partition(spark, tmp_path, feed, run):
    source = feed(TRADE_SCHEMA)
    table = trades.deduplicated_trade_table(spark, str(tmp_path / "trades"))
    for days in (range(9), [0, 9]):
        source.send(*((day, "AB", 1.0, 1.0, minute(day * 1440)) for day in days))
        trades.start_trade_deduplication(source.stream(), table, run).awaitTermination()
        corrupt_day_partition(tmp_path / "trades", 4)
    boundary_partitions = [millis(minute(day * 1440)) // 86_400_000 for day in (0, 9)]
    assert sorted_values(table.read(boundary_partitions), "seq") == [(0,), (9,)]


def test_very_late_post_reads_only_nearby_count_partitions(spark, tmp_path, feed, run):
    source = feed(POST_SCHEMA)
    trends = posts.SlidingTrends.at(spark, str(tmp_path))
    for days in (range(9), [0, 9]):
        source.send(*(("ab", minute(day * 1440 + 600), "", 0) for day in days))
        trends.start(score_posts(source.stream()), run).awaitTermination()
        corrupt_day_partition(tmp_path / "counts", 4)
    assert (
        sorted_values(trends.rankings.read(), "tweet_count") == [(1,)] * 54 + [(2,)] * 6
    )


def test_breakout_alerts_read_only_previous_day_candles(spark, tmp_path, feed, run):
    schema = "symbol string, frequency string, recorded_time timestamp, high double, low double"
    candles_df = make_dataframe(
        spark, schema, [("AB", "day", minute(day * 1440), 2.0, 1.0) for day in range(9)]
    )
    candles_df.write.parquet(str(tmp_path / "candles"), partitionBy="recorded_time")
    for file in tmp_path.glob("candles/*2025-01-13*/*.parquet"):
        file.write_bytes(b"corrupted on purpose")
    source = feed(TRADE_SCHEMA)
    alerts = live_views.BreakoutAlerts(spark, str(tmp_path / "alerts"))
    source.send(
        (0, "AB", 3.0, 1.0, minute(1440)), (1, "AB", 0.5, 1.0, minute(9 * 1440))
    )
    history_df = spark.read.schema(schema).parquet(str(tmp_path / "candles"))
    alerts.start(source.stream(), history_df, run).awaitTermination()
    assert sorted_values(alerts.read(), "direction", "level") == [
        ("down", 1),
        ("up", 2),
    ]


def test_fault_injection_verification_fails_without_crash(spark, tmp_path):
    failing_table = FaultInjectingTable(post_table(spark, str(tmp_path)), after={2})
    failing_table.add(make_dataframe(spark, POST_SCHEMA, []))
    with pytest.raises(RuntimeError, match="0 crashes"):
        failing_table.verify(0)


def test_post_tables_stay_consistent_with_crashes_before_and_after_write(
    spark, tmp_path, run
):
    replay = Replay(make_topic_records(spark, ['"ab","buy"'] * 4), batches=2)
    post_sink = post_table(spark, str(tmp_path / "posts"))
    mention_sink = mention_table(spark, str(tmp_path / "mentions"))
    failing_table = FaultInjectingTable(mention_sink, before={1}, after={3})
    start_query = partial(
        posts.start_post_job,
        spark,
        replay.topic(),
        post_sink,
        failing_table,
        run,
        "earliest",
    )
    assert run_replay(start_query, replay) == 2
    assert post_sink.read().count() == 4
    assert values(mention_sink.read(), "tweet_count") == [(4,)] * 6


def test_serving_store_receives_updated_totals(spark, tmp_path, feed, run):
    source = feed(RECORD_SCHEMA)
    table, store = (
        candle_table(spark, str(tmp_path / name)) for name in ("table", "store")
    )
    mirrored_table = MirroredTable(table, store)
    failing_table = FaultInjectingTable(mirrored_table, after={2})
    start_query = partial(
        candles.start_live_candles, spark, source.topic, failing_table, run, ["day"]
    )
    source.send((0, minute(0), b"AB,5,1,9"), (1, minute(0), b"CD,5,1,9"))
    run_with_restarts(start_query)
    source.send((2, minute(0), b"AB,4,2,8"))
    assert run_with_restarts(start_query) == 1
    assert sorted_values(store.read(), "symbol", "open", "volume") == [
        ("AB", 4, 3),
        ("CD", 5, 1),
    ]


def test_run_with_restarts_propagates_non_injected_failures(feed, run):
    source = feed("n int")
    source.send((1,))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_with_restarts(lambda: run.for_each_batch(source.stream(), lambda *_: 1 / 0))


def test_starting_from_latest_skips_only_initial_backlog(spark, tmp_path, feed, run):
    source = feed(RECORD_SCHEMA)
    post_sink = post_table(spark, str(tmp_path / "posts"))
    mention_sink = mention_table(spark, str(tmp_path / "mentions"))
    for seq, text in enumerate([b"backlog", b"sent while stopped"]):
        source.send((seq, minute(seq), b'"ab","%s"' % text))
        posts.start_post_job(
            spark, source.topic, post_sink, mention_sink, run, "latest"
        ).awaitTermination()
    assert values(post_sink.read(), "content") == [("sent while stopped",)]


def test_archiver_writes_no_duplicates_when_last_commit_is_lost(
    spark, tmp_path, feed, run
):
    source = feed(RECORD_SCHEMA)
    archive = PartitionedArchive(str(tmp_path / "archive"))
    source.send((0, minute(-1), b"ab,1,2,5"))
    trades.start_trade_archiver(spark, source.topic, archive, run).awaitTermination()
    for commit in (tmp_path / "progress/commits").iterdir():
        commit.unlink()
    source.send((1, minute(0), b"ab,1,2,5"))
    trades.start_trade_archiver(spark, source.topic, archive, run).awaitTermination()
    assert sorted_values(archive.read(spark).selectExpr("day(arrival_date)")) == [
        (8,),
        (9,),
    ]
    (file,) = (tmp_path / "archive/year=2025/month=1/day=8").glob("part-*.csv")
    assert file.read_text() == "Symbol,Price,Quantity,Trade time\nAB,1.0,2.0,5\n"


def test_running_mentions_publish_changed_totals_not_increments(feed, run):
    class RecordingSink(list):
        def upsert(self, totals, progress):
            self.append(sorted_values(totals, "symbol", "tweet_count"))

    source = feed(POST_SCHEMA)
    published = RecordingSink()
    for symbols in (["ab", "cd"], ["ab"]):
        source.send(*((symbol, minute(0), "buy", 0) for symbol in symbols))
        scored_df = score_posts(source.stream())
        posts.start_running_mentions(
            scored_df, published, run, ["day"]
        ).awaitTermination()
    assert published == [[("ab", 1), ("cd", 1)], [("ab", 2)]]


def test_finalizer_publishes_candle_once_and_stores_late_trades_separately(
    spark, tmp_path, feed, run
):
    source = feed(f"{TRADE_SCHEMA}, arrived_at timestamp")
    finalizer = candles.CandleFinalizer.at(spark, str(tmp_path))

    def process_batch(*timings):
        source.send(
            *(
                (seq, "AB", 1.0, 1.0, minute(event), minute(arrival))
                for seq, event, arrival in timings
            )
        )
        finalizer.start(source.stream(), run).awaitTermination()
        return sorted_values(finalizer.published.read(), "recorded_time", "trade_count")

    assert process_batch((0, 0, 0), (1, 5000, 1)) == []
    assert process_batch((2, 0.5, 10.99), (3, 0.5, 11)) == [(minute(0), 2)]
    assert process_batch((4, 0.5, 2)) == [(minute(0), 2)]
    finalizer.finish()
    finalizer.finish()
    assert sorted_values(finalizer.published.read(), "trade_count") == [(1,), (2,)]
    assert sorted_values(finalizer.late.read(), "seq") == [(3,), (4,)]


def test_removes_duplicates_regardless_of_lateness(spark, tmp_path, feed, run):
    source = feed(TRADE_SCHEMA)
    table = trades.deduplicated_trade_table(spark, str(tmp_path / "trades"))
    for batch in ([1, 1, 2], [10**12, 2], [1, 10**12, 0]):
        source.send(*((seq, "AB", 1.0, 1.0, minute(0)) for seq in batch))
        trades.start_trade_deduplication(source.stream(), table, run).awaitTermination()
    assert sorted_values(table.read(), "seq") == [(0,), (1,), (2,), (10**12,)]


def test_late_trade_updates_previous_price_but_not_last_price(
    spark, tmp_path, feed, run
):
    source = feed(TRADE_SCHEMA)
    ticker = live_views.LiveTicker(spark, str(tmp_path / "ticker"))
    latest_trade = (1, "AB", 5.0, 1.0, minute(9))
    for batch, expected in [
        ([latest_trade, latest_trade], (5, None, None)),
        ([(2, "AB", 4.0, 1.0, minute(1))], (5, 4, 1)),
        ([(3, "AB", 6.0, 1.0, minute(2)), latest_trade], (5, 6, -1)),
    ]:
        source.send(*batch)
        ticker.start(source.stream(), run).awaitTermination()
        assert values(ticker.read(), "last_price", "previous_price", "tick") == [
            expected
        ]


def test_late_post_merges_two_bursts(spark, tmp_path, feed, run):
    source = feed(POST_SCHEMA)
    tracker = posts.BurstTracker(spark, str(tmp_path / "bursts"))
    for minute_offsets, expected in [
        ([0, 20], [(0, 0, 1), (20, 20, 1)]),
        ([10], [(0, 20, 3)]),
    ]:
        source.send(*(("ab", minute(offset), "buy", 0) for offset in minute_offsets))
        tracker.start(score_posts(source.stream()), run).awaitTermination()
        tracker.bursts.compact()
        bursts = sorted_values(
            tracker.bursts.read(), "first_time", "last_time", "tweet_count"
        )
        assert bursts == [
            (minute(first), minute(last), count) for first, last, count in expected
        ]


def test_late_posts_update_rankings_of_past_windows(spark, tmp_path, feed, run):
    source = feed(POST_SCHEMA)
    trends = posts.SlidingTrends.at(spark, str(tmp_path), limit=1)
    for batch in ([("cd", 0), ("ef", 600)], [("ab", 29)]):
        source.send(*((symbol, minute(offset), "", 0) for symbol, offset in batch))
        trends.start(score_posts(source.stream()), run).awaitTermination()
    rankings = sorted_values(trends.rankings.read(), "window_end", "symbol")
    top_symbols = [symbol for _, symbol in rankings]
    assert top_symbols == ["cd"] * 5 + ["ab"] * 6 + ["ef"] * 6


def test_early_posts_are_joined_when_their_candle_arrives(spark, tmp_path, feed, run):
    trade_source = feed(RECORD_SCHEMA, "tape")
    post_source = feed(RECORD_SCHEMA, "talk")
    chart = live_views.LiveChart(spark, str(tmp_path / "chart"))
    post_source.send((0, minute(0), b'"ab","x"'), (1, minute(9000), b'"ab","x"'))
    chart.start(trade_source.topic, post_source.topic, run).awaitTermination()
    assert chart.read().isEmpty()
    trade_source.send((0, minute(9001), b"AB,2,1,%d" % millis(minute(0))))
    chart.start(trade_source.topic, post_source.topic, run).awaitTermination()
    assert values(chart.read(), "close", "tweet_count") == [(2, 1)]


def test_pipeline_resumes_from_checkpoint(spark, tmp_path, feed):
    exchange_source = feed(RECORD_SCHEMA, "exchange")
    post_source = feed(RECORD_SCHEMA, "talk")
    watchlist_df = make_dataframe(spark, CAPTURE_SCHEMAS["watchlist"], [(1, "ab")])
    pipeline = Pipeline(spark, str(tmp_path / "system"))
    pipeline.catch_up(exchange_source.topic, post_source.topic, watchlist_df)
    assert pipeline.chart("hour").isEmpty()
    for seq in (1, 2):
        exchange_source.send(
            (seq, minute(seq), make_trade_message(T=millis(minute(seq))).encode())
        )
        post_source.send((seq, minute(seq), b'"ab","buy"'))
        pipeline.catch_up(exchange_source.topic, post_source.topic, watchlist_df)
        assert values(pipeline.chart("hour"), "volume", "tweet_count") == [
            (2 * seq, seq)
        ]
