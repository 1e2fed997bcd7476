"""Tests for moving old posts and closed time buckets from the live tables to history."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tapetalk.jobs.rollover import PostTables, roll_over
from tapetalk.schemas import MENTION_SCHEMA, POST_SCHEMA
from tapetalk.sources.filesystem import FileSystem
from tapetalk.sources.tables import mention_table, post_table
from tapetalk.streaming.drills import PlannedCrash
from tests.rows import at, make_dataframe, sorted_values, values

# A Wednesday.
CUTOFF = at("2025-01-08")
JUST_BEFORE_CUTOFF = CUTOFF - timedelta(microseconds=1)


def make_post_tables(spark, base_dir):
    return PostTables(
        post_table(spark, f"{base_dir}/p"), mention_table(spark, f"{base_dir}/m")
    )


@pytest.fixture
def live(spark, tmp_path):
    return make_post_tables(spark, tmp_path / "live")


@pytest.fixture
def history(spark, tmp_path):
    return make_post_tables(spark, tmp_path / "history")


def make_old_daily_mentions(spark, count, sentiment=None):
    return make_dataframe(
        spark, MENTION_SCHEMA, [("ab", "day", at("2025-01-01"), count, sentiment)]
    )


def test_rollover_moves_only_closed_buckets(spark, live, history):
    closed_buckets = [
        ("day", at("2025-01-07 05:00")),
        ("minute", JUST_BEFORE_CUTOFF),
        ("month", at("2024-12-01")),
        ("week", at("2025-01-05")),
        ("year", at("2024-01-01")),
    ]
    open_buckets = [
        ("Day", at("2020-01-01")),
        ("minute", CUTOFF),
        ("month", at("2025-01-01")),
        ("week", at("2025-01-06")),
        ("year", at("2025-01-01")),
    ]
    live.mentions.add(
        make_dataframe(
            spark,
            MENTION_SCHEMA,
            [("ab", *row, 1, 0) for row in closed_buckets + open_buckets],
        )
    )
    for _ in range(2):
        roll_over(live, history, CUTOFF)
    assert sorted_values(history.mentions.read()) == [
        ("ab", *row, 1, 0) for row in closed_buckets
    ]
    assert (
        sorted_values(live.mentions.read(), "frequency", "recorded_time")
        == open_buckets
    )


def test_late_post_is_upserted_into_history(spark, live, history):
    initial_rows = [
        ("ab", JUST_BEFORE_CUTOFF, "first", None),
        ("ab", CUTOFF, "stays", None),
    ]
    for rows in (initial_rows, [("ab", JUST_BEFORE_CUTOFF, "", 1)]):
        live.posts.add(make_dataframe(spark, POST_SCHEMA, rows))
        roll_over(live, history, CUTOFF)
    assert values(history.posts.read(), "content") == [("",)]
    assert values(live.posts.read(), "content") == [("stays",)]


@pytest.mark.parametrize("commits_made", [0, 1, 2])
def test_interrupted_rollover_with_late_rows_recovers_without_loss_or_duplicates(
    spark, monkeypatch, live, history, commits_made
):
    live.mentions.add(make_old_daily_mentions(spark, 5))
    original_publish = FileSystem.publish_text
    commits = []

    def commit_or_fail(fs, path, text):
        if len(commits) == commits_made:
            raise PlannedCrash
        commits.append(original_publish(fs, path, text))

    with monkeypatch.context() as patch, pytest.raises(PlannedCrash):
        patch.setattr(FileSystem, "publish_text", commit_or_fail)
        roll_over(live, history, CUTOFF)
    assert values(live.mentions.read(), "tweet_count") == [(5,)]
    live.mentions.add(make_old_daily_mentions(spark, 2, sentiment=-1))
    assert values(live.mentions.read_with(history.mentions), "tweet_count") == [(7,)]

    roll_over(live, history, CUTOFF)
    assert values(history.mentions.read(), "tweet_count", "sentiment") == [(7, -1)]
    assert live.mentions.read().isEmpty()


def test_history_merges_rows_from_multiple_live_tables(spark, tmp_path, history):
    for name in ("first", "second"):
        live = make_post_tables(spark, tmp_path / name)
        live.mentions.add(make_old_daily_mentions(spark, 1))
        roll_over(live, history, CUTOFF)
    assert values(history.mentions.read(), "tweet_count") == [(2,)]


def test_rollover_rejects_invalid_arguments(live, history):
    with pytest.raises(ValueError, match="time zone"):
        roll_over(live, history, CUTOFF.replace(tzinfo=None))
    with pytest.raises(ValueError, match="itself"):
        roll_over(live, live, CUTOFF)
