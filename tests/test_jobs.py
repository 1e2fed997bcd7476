"""Batch jobs are idempotent and can be rerun in any order without double counting."""

from __future__ import annotations

from datetime import date

import pytest

from tapetalk.jobs import candles, posts, trades
from tapetalk.operators.ingest import clean_trades
from tapetalk.schemas import CAPTURE_SCHEMAS
from tapetalk.sources.archive import NO_HIGH_WATER_MARK, NumberedArchive, next_mark
from tapetalk.sources.tables import candle_table, mention_table, post_table
from tapetalk.sources.topics import FolderTopic
from tests.rows import (
    at,
    make_dataframe,
    millis,
    make_topic_records,
    sorted_values,
    values,
    write_archive_file,
)

T = millis(at("2025-01-09"))


@pytest.fixture
def archive(tmp_path):
    root = tmp_path / "archive"
    write_archive_file(root, "2025/1/2/tradeData.9", f"AB,5,1,{T}")
    write_archive_file(root, "2025/1/9/tradeData.90", f"AB,6,10,{T + 1}", "not a trade")
    write_archive_file(root, "2025/1/9/tradeData.100", f"ab,7,100,{T + 2}")
    write_archive_file(root, "2025/1/9/tradeData.100.tmp", f"ab,7,100,{T + 2}")
    write_archive_file(root, "2025/1/10/tradeData.110")
    return NumberedArchive(str(root))


@pytest.fixture
def table(spark, tmp_path):
    return candle_table(spark, str(tmp_path / "candles"))


def read_yearly_candle(table):
    return values(table.read().filter("frequency = 'year'"), "open", "close", "volume")


def make_topic(spark, path, payloads):
    make_topic_records(spark, payloads).write.parquet(str(path))
    return FolderTopic(str(path))


def test_high_water_marks_are_compared_numerically(spark, archive):
    day = date(2025, 1, 9)
    for high_water_mark, quantities in [
        (NO_HIGH_WATER_MARK, [(10,), (100,)]),
        (90, [(100,)]),
        (100, []),
    ]:
        ranges = archive.new_files(spark, {day: high_water_mark})
        assert (
            sorted_values(archive.read_files(spark, ranges), "quantity") == quantities
        )


def test_file_arriving_mid_run_is_deferred(spark, tmp_path, archive):
    ranges = archive.new_files(spark, {date(2025, 1, 9): 90})
    write_archive_file(tmp_path / "archive", "2025/1/9/tradeData.101", f"AB,1,1,{T}")
    assert archive.read_files(spark, ranges).count() == 1


def test_backfill_and_resume_process_each_file_once(tmp_path, archive, table):
    assert next_mark(candles.backfill_candles(archive, table, "2025/1/3")) == 110
    assert candles.backfill_candles(archive, table, "2025/1/3") == []
    assert candles.resume_candles(archive, table, "2025/1/10", mark=0) == []
    assert read_yearly_candle(table) == [(6, 7, 110)]

    write_archive_file(
        tmp_path / "archive", "2025/1/9/tradeData.105", f"AB,4,1000,{T - 1}"
    )
    assert next_mark(candles.resume_candles(archive, table, "2025/1/10")) == 105
    assert read_yearly_candle(table) == [(4, 7, 1110)]


def test_explicit_high_water_mark_is_persisted_for_both_days(archive, table):
    assert (
        next_mark(candles.resume_candles(archive, table, "2025/1/10", mark=100)) == 110
    )
    assert candles.resume_candles(archive, table, "2025/1/10") == []
    assert read_yearly_candle(table) == []


def test_backfill_rejects_invalid_start_day_and_missing_archive(
    tmp_path, archive, table
):
    for day in (None, "yesterday"):
        with pytest.raises(ValueError):
            candles.backfill_candles(archive, table, day)
    with pytest.raises(FileNotFoundError):
        candles.backfill_candles(
            NumberedArchive(str(tmp_path / "nowhere")), table, "2025/1/1"
        )


def test_corrupt_file_fails_job_without_saving_high_water_mark(
    tmp_path, archive, table
):
    # Write a mismatched checksum file so that Hadoop reports the data as corrupt.
    checksum = tmp_path / "archive/2025/1/9/.tradeData.90.crc"
    checksum.write_bytes(b"crc\0" + (512).to_bytes(4) + bytes(4))
    with pytest.raises(Exception, match="tradeData.90"):
        candles.backfill_candles(archive, table, "2025/1/1")
    assert table.progress() == {}


def test_repairs_and_daily_runs_are_idempotent(spark, tmp_path, table):
    rows = [
        (1, "AB", 5.0, 1.0, T + 1, at("2025-01-09")),
        (2, "AB", 4.0, 2.0, T, at("2025-01-11")),
    ]
    raw = make_dataframe(spark, CAPTURE_SCHEMAS["trades"], rows)
    runs = candles.daily_run_table(spark, str(tmp_path / "runs"))
    totals = candles.compacted_candle_table(spark, str(tmp_path / "totals"))
    for _ in range(2):
        candles.repair_candles(raw, table, "2025/1/9", "2025/1/9")
        candles.store_daily_runs(clean_trades(raw), runs)
        candles.compact_daily_runs(runs, totals)
    assert values(table.read(), "open", "volume") == [(4, 3)] * 3
    assert values(totals.read(), "open", "volume", "partials") == [(4, 3, 2)] * 6
    assert runs.read().count() == 12


def test_post_jobs_are_idempotent(spark, tmp_path):
    topic = make_topic(spark, tmp_path / "topic", ['"ab","buy"', '"AB","buy"', "junk"])
    stored_posts = post_table(spark, str(tmp_path / "posts"))
    history = mention_table(spark, str(tmp_path / "history"))
    for _ in range(2):
        posts.upsert_posts(topic, stored_posts)
        posts.rebuild_mention_history(topic, history)
    assert stored_posts.read().count() == 2
    assert values(history.read(), "tweet_count", "sentiment") == [(2, 2)] * 6


def test_quarantine_preserves_original_bytes(spark, tmp_path):
    topic = make_topic(spark, tmp_path / "topic", ["AB,1,1,5", b"AB,\xff,1,5", None])
    accepted = trades.accepted_trade_table(spark, str(tmp_path / "accepted"))
    quarantine = trades.quarantine_table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        trades.quarantine_trades(topic, accepted, quarantine)
    assert values(accepted.read(), "seq") == [(0,)]
    assert sorted_values(quarantine.read(), "seq", "payload") == [
        (1, b"AB,\xff,1,5"),
        (2, None),
    ]


def test_rerunning_archive_compaction_overwrites_history(spark, tmp_path, archive):
    history = trades.trade_history_table(spark, str(tmp_path / "history"))
    for _ in range(2):
        trades.compact_archive(archive, history)
    manifest = trades.build_history_manifest(history.read())
    assert values(manifest) == [(date(2025, 1, 9), "AB", 3, 111, 3, 1)]
    assert len(history.read().inputFiles()) == 1
