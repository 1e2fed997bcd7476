"""Tests for calendar bucketing, argument parsing and lexicon-based sentiment scoring."""

from __future__ import annotations

import math
import sys
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapetalk.functions.grains import (
    GRAINS,
    bucket_start,
    validate_grains,
    local_day_start,
)
from tapetalk.functions.instants import parse_day, parse_instant, parse_range
from tapetalk.functions.numbers import double_to_sortable_long
from tapetalk.functions.sentiment import DEFAULT_LEXICON, Lexicon
from tests.rows import at, make_dataframe, values


def test_buckets_are_utc_and_weeks_start_on_monday(spark):
    instants = ["2025-01-01 00:00:59.999", "1969-12-31 23:59:30"]
    df = make_dataframe(spark, "t timestamp", [(at(instant),) for instant in instants])
    starts = values(
        df.select(*(bucket_start("t", grain).alias(grain) for grain in GRAINS))
    )
    assert starts[0] == (
        *[at("2025-01-01")] * 3,
        at("2024-12-30"),
        *[at("2025-01-01")] * 2,
    )
    pre_epoch_starts = [
        "12-31 23:59",
        "12-31 23:00",
        "12-31",
        "12-29",
        "12-01",
        "01-01",
    ]
    assert starts[1] == tuple(at(f"1969-{start}") for start in pre_epoch_starts)


def test_local_day_start_handles_dst_transitions(spark):
    instants = [
        "2025-03-09 05:00",
        "2025-03-10 03:59",
        "2025-03-10 04:00",
        "2025-11-03 04:59",
    ]
    df = make_dataframe(spark, "t timestamp", [(at(instant),) for instant in instants])
    expected_starts = [
        "2025-03-09 05:00",
        "2025-03-09 05:00",
        "2025-03-10 04:00",
        "2025-11-02 04:00",
    ]
    actual = values(df.select(local_day_start("t", "America/New_York")))
    assert actual == [(at(start),) for start in expected_starts]


def test_grains_are_ordered_and_deduplicated():
    assert validate_grains(["year", "minute", "year"]) == ("minute", "year")


@pytest.mark.parametrize("grains", [[], ["daily"], ["Hour"], [None], "hour"])
def test_rejects_invalid_grains(grains):
    with pytest.raises(ValueError, match="frequency"):
        validate_grains(grains)


def test_parse_instant_applies_utc_offset():
    assert parse_instant("2025-01-01T00:59:30.5+01:00") == at("2024-12-31 23:59:30.5")


@pytest.mark.parametrize(
    "value",
    [
        None,
        "",
        "2025-01-01T00:00:00Z",
        "2025-01-01T00:00:00.0",
        "2025-02-30T00:00:00.0Z",
        "2025-01-01T00:00:00.0+19:00",
        datetime(2025, 1, 1),
    ],
)
def test_rejects_malformed_timestamps(value):
    with pytest.raises(ValueError):
        parse_instant(value)


def test_parse_range_compares_bounds_in_utc():
    assert (
        len(set(parse_range("2025-01-01T01:00:00.0+01:00", "2025-01-01T00:00:00.0Z")))
        == 1
    )
    with pytest.raises(ValueError, match="before the start"):
        parse_range("2025-01-01T00:00:00.0Z", "2025-01-01T00:30:00.0+01:00")


def test_parse_day_does_not_require_zero_padding():
    assert parse_day("2025/1/9") == parse_day("2025/01/09") == date(2025, 1, 9)


@pytest.mark.parametrize("value", [None, "", "2025-01-09", "2025/13/1", "2025/1"])
def test_rejects_malformed_dates(value):
    with pytest.raises(ValueError, match="expected a day"):
        parse_day(value)


def scores(spark, lexicon, contents):
    df = make_dataframe(spark, "content string", [(content,) for content in contents])
    return [score for (score,) in values(df.select(lexicon.score(F.col("content"))))]


def test_default_lexicon_scores(spark):
    expected = {"time to buy": 1, "looks bearish": -1, "buy the drop": 1, "BUY NOW": 0}
    expected |= {"stop here": 1, "new software": -1, "": 0, None: None}
    assert scores(spark, DEFAULT_LEXICON, expected) == list(expected.values())


_SPECIAL_CHARS = "ab+(\\]^-.\n\N{ROCKET}"
_WORDS = st.lists(st.text(_SPECIAL_CHARS, min_size=1, max_size=3), max_size=4)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    _WORDS,
    _WORDS,
    st.lists(st.text(_SPECIAL_CHARS, max_size=10), min_size=20, max_size=40),
)
def test_lexicon_entries_are_matched_literally(spark, positive, negative, contents):
    expected = [
        (
            1
            if any(word in text for word in positive)
            else -any(word in text for word in negative)
        )
        for text in contents
    ]
    assert scores(spark, Lexicon(positive, negative), contents) == expected


@pytest.mark.parametrize("words", ["buy", ["buy", ""]])
def test_rejects_word_lists_that_would_match_everything(words):
    with pytest.raises(ValueError):
        Lexicon(positive=words)


def test_sortable_long_preserves_double_order_across_powers_of_two(spark):
    magnitudes = {sys.float_info.max, 0.1, math.nextafter(0.1, 1)}
    for power in (2.0**exponent for exponent in range(-1074, 1024)):
        predecessor = math.nextafter(power, 0)
        magnitudes |= {
            math.nextafter(predecessor, 0),
            predecessor,
            power,
            math.nextafter(power, math.inf),
        }
    numbers = sorted(magnitudes | {-magnitude for magnitude in magnitudes})
    sort_keys = values(
        make_dataframe(spark, "x double", zip(numbers)).select(
            double_to_sortable_long("x")
        )
    )
    assert sort_keys == sorted(set(sort_keys))
