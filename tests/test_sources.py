"""Tests for topics, replays, the watchlist file and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tapetalk.schemas import CAPTURE_SCHEMAS
from tapetalk.sources.archive import PartitionedArchive
from tapetalk.sources.replay import Replay, unpack_archive
from tapetalk.sources.scratch import materialize, scratch_table, shared_folder
from tapetalk.sources.topics import FolderTopic, KafkaTopic, kafka_records, open_topic
from tapetalk.sources.watchlist import read_watchlist
from tests.rows import at, make_dataframe, make_topic_records, sorted_values, values


def test_open_topic_parses_and_validates_location():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    assert open_topic("kafka://a:1,b:2/trades").source_options("earliest") == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "trades",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")
    with pytest.raises(ValueError):
        KafkaTopic("a:1", "trades").source_options("yesterday")


def test_kafka_sequence_numbers_are_unique_across_partitions(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    positions = [(0, 5), (1, 5), (0, 6)]
    df = make_dataframe(
        spark, schema, [(b"x", *position, at("2024-01-01")) for position in positions]
    )
    sequence_numbers = values(kafka_records(df), "seq")
    assert sequence_numbers == sorted(set(sequence_numbers))
    assert kafka_records(df).dtypes == make_topic_records(spark, []).dtypes


def test_replay_delivers_all_rows_in_order(spark):
    replay = Replay(make_topic_records(spark, "abcdef"), batches=3)
    snapshots = []
    while not replay.exhausted:
        replay.deliver()
        snapshots.append(sorted_values(replay.topic().read(spark), "seq"))
    assert snapshots == [[(seq,) for seq in range(count)] for count in (2, 4, 6)]


def test_unpack_archive_prevents_path_traversal(spark):
    paths = [
        f"/tradeData/{suffix}"
        for suffix in ["2025/1/9/tradeData.5", "../../../out", "1/1/1/.."]
    ]
    lines_df = make_dataframe(
        spark,
        CAPTURE_SCHEMAS["archive_lines"],
        [(path, 1, "AB,1,2,3") for path in paths],
    )
    archive, file_count = unpack_archive(lines_df)
    assert file_count == 1
    assert values(archive.read(spark), "file_epoch", "symbol") == [(5, "AB")]


def test_empty_archive_returns_no_trades(spark, tmp_path):
    assert PartitionedArchive(str(tmp_path)).read(spark).isEmpty()


def test_read_watchlist_preserves_line_order(spark, tmp_path):
    (tmp_path / "pairs.csv").write_bytes(b"cd\r\nab\n\nef")
    watchlist_df = read_watchlist(spark, str(tmp_path / "pairs.csv"))
    assert values(watchlist_df) == [(1, "cd"), (2, "ab"), (3, ""), (4, "ef")]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_table_deletes_only_its_own_files(spark):
    with scratch_table(spark.range(3)) as scratch_df:
        files = scratch_df.inputFiles()
        total_df = materialize(scratch_df.selectExpr("sum(id) AS total"))
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert values(total_df) == [(3,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
