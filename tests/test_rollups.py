"""Tests for candles, mention totals and their dashboard views, using hand-computed cases."""

from __future__ import annotations

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapetalk.operators import dashboard
from tapetalk.operators.candles import merge_candles, ohlcv, ohlcv_all_grains
from tapetalk.operators.mentions import (
    mention_stats_all_grains,
    merge_mentions,
    surviving_posts,
)
from tapetalk.schemas import OHLCV, ROLLUP_KEY, TRADE_SCHEMA
from tests.rows import at, make_dataframe, posts, sorted_values, trades, values

MONDAY = at("2024-01-01")


def after(seconds: float):
    return MONDAY + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def traded(spark):
    return trades(
        spark,
        [
            ("AB", 100.0, 1.0, after(0.1)),
            ("AB", 105.0, 0.5, after(30)),
            ("AB", 95.0, 2.0, after(59.999)),
            ("AB", 99.0, 1.0, after(60)),
            ("AB", 98.0, 0.25, after(60)),
            ("CD", 0.05, 4.0, after(10)),
            ("AB", 90.0, 1.0, after(-1)),
            ("AB", 101.0, 0.5, after(0)),
        ],
    )


@pytest.fixture(scope="module")
def posted(spark):
    return posts(
        spark,
        [
            ("ab", after(5), "time to buy"),
            ("ab", after(10), "looks bearish"),
            ("ab", after(20), "buy the drop"),
            ("ab", after(20), "BUY NOW"),
            ("ab", after(120), "stop here"),
            ("cd", after(40), "new software"),
            ("cd", after(50), "nothing"),
            ("ef", after(55), ""),
        ],
    )


def test_candles_at_every_grain(traded):
    candles = ohlcv_all_grains(traded).filter("symbol = 'AB'")
    actual = {
        row[:2]: row[2:]
        for row in values(candles, "frequency", "recorded_time", *OHLCV)
    }
    assert len(actual) == 13
    assert actual["minute", MONDAY] == (101, 105, 95, 95, 4)
    assert actual["minute", after(60)] == (99, 99, 98, 98, 1.25)
    assert (
        actual["week", at("2023-12-25")]
        == actual["year", at("2023-01-01")]
        == (90, 90, 90, 90, 1)
    )
    for grain in ("hour", "day", "week", "month", "year"):
        assert actual[grain, MONDAY] == (101, 105, 95, 98, 5.25)


def test_price_breaks_ties_when_seq_is_missing(traded):
    candles = ohlcv(traded.drop("seq"), "minute")
    assert (after(60), 98, 99) in values(candles, "recorded_time", "open", "close")


def test_candles_at_single_coarse_grain(traded):
    weekly_candles = ohlcv(traded, "week").filter("symbol = 'AB'")
    assert dict(values(weekly_candles, "recorded_time", "volume")) == {
        at("2023-12-25"): 1,
        MONDAY: 5.25,
    }


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            st.integers(-5, 5),
            st.sampled_from([-0.001, 0, 0.001, 59.999, 60, 86_400]),
            st.booleans(),
        ),
        min_size=20,
        max_size=40,
        unique_by=lambda row: row[0],
    )
)
def test_merged_candles_match_single_pass_for_any_split(spark, rows):
    def aggregate_split(split):
        split_rows = [
            (seq, "AB", float(p), 0.25, after(t)) for seq, p, t, s in rows if s == split
        ]
        return ohlcv_all_grains(
            make_dataframe(spark, TRADE_SCHEMA, split_rows), ["minute", "day"]
        )

    prices = {}
    for _, price, seconds, _ in sorted(rows, key=lambda row: (row[2], row[0])):
        for grain, width in {"minute": 60, "day": 86_400}.items():
            prices.setdefault(
                ("AB", grain, after(seconds // width * width)), []
            ).append(price)
    expected = [
        (*key, p[0], max(p), min(p), p[-1], len(p) / 4) for key, p in prices.items()
    ]
    merged = merge_candles(aggregate_split(True), aggregate_split(False))
    assert sorted_values(merged, *ROLLUP_KEY, *OHLCV) == sorted(expected)


def test_merged_mentions_match_single_pass(posted):
    early, late = (
        mention_stats_all_grains(posted.filter(cond))
        for cond in ("seq < 3", "seq >= 3")
    )
    expected = mention_stats_all_grains(posted)
    assert sorted_values(merge_mentions(late, early)) == sorted_values(expected)


def test_deduplication_keeps_highest_seq_per_key(posted):
    deduplicated = surviving_posts(posted).filter("symbol = 'ab'")
    content_by_time = dict(values(deduplicated, "recorded_time", "content"))
    assert len(content_by_time) == 4
    assert content_by_time[after(20)] == "BUY NOW"


def test_trending_sorts_by_rank_and_filters_on_bucket_start(posted):
    mentions = mention_stats_all_grains(posted)
    assert values(dashboard.trending_between(mentions, MONDAY, after(120))) == [
        (1, "ab", 5, 2, "#5CFF5C"),
        (2, "cd", 2, -1, "#FF5C5C"),
        (3, "ef", 1, 0, "#5C5CFF"),
    ]
    assert values(dashboard.trending_between(mentions, after(1), after(120))) == [
        (1, "ab", 1, 1, "#5CFF5C")
    ]


def test_overview_applies_separate_symbol_and_tweet_limits(posted):
    mentions = mention_stats_all_grains(posted)
    report = dashboard.overview(
        mentions, posted, after(1800), symbol_limit=1, tweet_limit=2
    )
    assert values(report, "section", "rank", "symbol", "content") == [
        ("symbols", 1, "ab", None),
        ("tweets", 1, None, "stop here"),
        ("tweets", 2, None, ""),
    ]


def test_series_normalize_symbol_and_sort_chronologically(traded, posted):
    candles = ohlcv_all_grains(traded)
    mentions = mention_stats_all_grains(posted)
    series = dashboard.mention_series(mentions, " aB ", "minute")
    assert values(series) == [(MONDAY, 4, 1), (after(120), 1, 1)]
    chart = dashboard.price_and_mentions(candles, mentions, " aB ", "minute")
    counts = values(chart, "recorded_time", "tweet_count")
    assert counts == [(after(-60), 0), (MONDAY, 4), (after(60), 0)]
    assert dashboard.mention_series(mentions, "ab' OR '1'='1", "minute").isEmpty()


@pytest.mark.parametrize(
    "symbol, grain", [("  ", "day"), (None, "day"), ("ab", None), ("ab", "daily")]
)
def test_series_reject_invalid_arguments(posted, symbol, grain):
    mentions = mention_stats_all_grains(posted)
    with pytest.raises(ValueError):
        dashboard.mention_series(mentions, symbol, grain)
    with pytest.raises(ValueError):
        dashboard.price_and_mentions(mentions, mentions, symbol, grain)


@pytest.mark.parametrize("limit", ["10", 1.5, -1, True])
def test_limits_must_be_integers(posted, limit):
    with pytest.raises(ValueError, match="integer"):
        dashboard.latest_posts(posted, limit)
