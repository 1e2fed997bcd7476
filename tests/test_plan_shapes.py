"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from tapetalk.operators.candles import ohlcv_all_grains
from tapetalk.operators.dashboard import mention_series
from tapetalk.operators.ingest import trades_between
from tapetalk.plans.catalog import all_plans
from tapetalk.sources.capture import Capture
from tests.rows import at


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture
def explain(capsys):
    def get_plan_text(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def plan_of(session, captures, explain):
    return lambda name: explain(all_plans()[name](session, f"{captures}/sf0.001"))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("post_sentiment", 0),
        ("trade_feed_normalize", 0),
        ("mention_stats_all_grains", 1),
        ("ohlcv_all_grains", 2),
        ("custom_interval_candles", 2),
        ("candles_gap_filled", 2),
        ("moving_average_bands", 2),
        ("realized_volatility", 2),
        ("rolling_day_ticker", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not any(node in plan for node in ("Python", "Arrow", "SinglePartition"))


def test_trades_are_hash_aggregated_before_any_sort_or_shuffle(plan_of):
    first_stage = plan_of("ohlcv_all_grains").rsplit("Exchange", 1)[-1]
    assert "HashAggregate" in first_stage
    assert "Sort" not in first_stage and "arrived_at" not in first_stage


def test_trades_without_seq_are_hash_aggregated(session, captures, explain):
    trades = Capture(session, f"{captures}/sf0.001").trades().drop("seq")
    assert "Sort" not in explain(ohlcv_all_grains(trades))


@pytest.mark.parametrize("name", ["merge_candles", "post_price_asof"])
def test_plan_has_no_sort_aggregate(plan_of, name):
    assert "SortAggregate" not in plan_of(name)


def test_price_swings_avoids_python_udfs_and_rescanning_trades(plan_of):
    assert not re.search("Python|Arrow|Pandas|trades.parquet", plan_of("price_swings"))


@pytest.mark.parametrize("name", ["pair_return_correlation", "trending_between"])
def test_plan_scans_only_capture_files_once_without_python_udfs(
    session, captures, explain, name
):
    result = all_plans()[name](session, f"{captures}/sf0.001")
    assert all("sf0.001" in file for file in result.inputFiles())
    result.collect()
    executed_plan = explain(result).split("Initial Plan")[0]
    assert executed_plan.count("FileScan") == len(result.inputFiles())
    assert not re.search("Python|Arrow|Pandas", executed_plan)


def test_trade_time_filter_is_pushed_down(session, captures, explain):
    raw = Capture(session, f"{captures}/sf0.001").table("trades")
    plan = explain(trades_between(raw, at("2025-01-01"), at("2025-01-02")))
    assert "GreaterThanOrEqual(trade_time_ms,1735689600000)" in plan


def test_messages_and_lines_are_parsed_once(plan_of):
    assert plan_of("trade_feed_normalize").count("from_json") == 1
    assert plan_of("trade_lines_parse").count("split(") == 1


@pytest.mark.parametrize(
    "name", ["latest_posts_per_symbol", "top_hashtags", "daily_top_movers"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    limits = [line for line in plan_of(name).splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


@pytest.mark.parametrize(
    "name", ["tick_bars", "post_price_asof", "trading_around_posts"]
)
def test_windows_are_partitioned_by_slice(plan_of, name):
    plan = plan_of(name)
    windows = [line for line in plan.splitlines() if "- Window [" in line]
    assert windows and all("_slice" in line for line in windows)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_lookup_filters_are_pushed_down_to_every_layer(
    session, captures, tmp_path, explain
):
    capture = Capture(session, f"{captures}/sf0.001")
    table = capture.restore_mentions(str(tmp_path))
    table.upsert(capture.stored_mentions())
    table.add(capture.stored_mentions())
    plan = explain(mention_series(table.read(), "AB", "hour"))
    assert "EqualTo(symbol,ab)" in plan and "EqualTo(frequency,hour)" in plan
