"""Approximate results stay within their error bounds of the exact ones."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from tapetalk.operators import distributions
from tapetalk.plans.catalog import all_plans
from tapetalk.schemas import TRADE_SCHEMA
from tapetalk.sources.capture import Capture
from tests.rows import at, make_dataframe, posts, sorted_values, trades, values

MONDAY = at("2024-01-01")


def assert_quantiles(estimates, probabilities, population):
    population = np.array(population)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in population
        assert (population < estimate).mean() <= probability + 0.005
        assert (population <= estimate).mean() >= probability - 0.005


def test_trade_size_quantiles(spark):
    rng = np.random.default_rng(0)
    sizes = {
        f"N{count}": rng.lognormal(0, 2, count).tolist()
        for count in (1, 2, 7, 101, 30_000)
    }
    sizes["COPIES"] = [3.0] * 500 + [9.0]
    rows = [
        (symbol, 1.0, size, MONDAY) for symbol, group in sizes.items() for size in group
    ]
    actual = values(distributions.trade_size_quantiles(trades(spark, rows)))
    assert len(actual) == 3 * len(sizes)
    for symbol, _, _, count, *estimates in actual:
        assert count == len(sizes[symbol])
        assert_quantiles(estimates, (0.5, 0.9, 0.99), sizes[symbol])


def test_weekly_size_quantiles_weight_days_by_trade_count(spark):
    rng = np.random.default_rng(0)
    daily_sizes = [
        rng.lognormal(day, 1, count)
        for day, count in enumerate([9000, 801, 799, 1300, 3])
    ]
    rows = [
        ("AB", 1.0, size, MONDAY + timedelta(days=day))
        for day, sizes in enumerate(daily_sizes)
        for size in sizes.tolist()
    ]
    weekly_df = distributions.trade_size_quantiles(trades(spark, rows), ["week"])
    ((count, *estimates),) = values(weekly_df, "trade_count", "p50", "p90", "p99")
    assert count == len(rows)
    assert_quantiles(estimates, (0.5, 0.9, 0.99), np.concatenate(daily_sizes))


def test_arrival_delays_may_be_negative_and_are_whole_milliseconds(spark):
    delays = np.random.default_rng(0).integers(-5000, 900, 5000).tolist()
    arrived_at = MONDAY + timedelta(microseconds=999)
    rows = [
        (0, "AB", 1.0, 1.0, MONDAY - timedelta(milliseconds=d), arrived_at)
        for d in delays
    ]
    trades_df = make_dataframe(spark, f"{TRADE_SCHEMA}, arrived_at timestamp", rows)
    ((hour, count, *estimates, max_delay),) = values(
        distributions.arrival_delay_quantiles(trades_df)
    )
    assert (hour, count, max_delay) == (MONDAY, 5000, max(delays))
    assert_quantiles(estimates, (0.5, 0.95, 0.99), delays)


def test_weekly_distinct_count_deduplicates_texts_across_days(spark):
    tuesday = MONDAY + timedelta(days=1)
    rows = [("big", MONDAY, f"text {n}") for n in range(12_000)]
    rows += [("big", tuesday, f"text {n}") for n in range(6000, 18_000)]
    rows += [("few", MONDAY, text) for text in ["", "", " ", "a", "A", "a"]]
    weekly_df = distributions.distinct_texts(posts(spark, rows), ["week"])
    large_group, small_group = sorted_values(
        weekly_df, "symbol", "tweet_count", "distinct_texts"
    )
    assert small_group == ("few", 6, 4)
    assert large_group[1] == 24_000 and abs(large_group[2] - 18_000) <= 0.05 * 18_000


@pytest.mark.parametrize(
    "name, rows, count",
    [
        ("arrival_delay_quantiles", Capture.trades, "trade_count"),
        ("trade_size_quantiles", Capture.priced_trades, "trade_count"),
        ("distinct_texts_estimate", Capture.posts, "tweet_count"),
    ],
)
def test_estimates_include_all_rows_at_every_grain(
    spark, awkward_capture, name, rows, count
):
    result_df = all_plans()[name](spark, awkward_capture)
    totals_df = result_df.groupBy(*{"frequency"} & set(result_df.columns)).sum(count)
    assert {row[-1] for row in values(totals_df)} == {
        rows(Capture(spark, awkward_capture)).count()
    }
