"""Indicators computed in blocks match row-by-row reference calculations over long histories."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tapetalk.operators import indicators, market
from tests.rows import at, sorted_values, trades

START = at("2024-01-01")


def generate_random_walk(length: int, step: float) -> np.ndarray:
    return 100 * np.exp(np.random.default_rng(0).normal(0, step, length).cumsum())


def make_trades_at_interval(spark, gap: timedelta, prices):
    return trades(
        spark, [("AB", float(p), 1.0, START + n * gap) for n, p in enumerate(prices)]
    )


def column(df, name: str) -> np.ndarray:
    return np.array(
        [value for _, value in sorted_values(df, "recorded_time", name)], float
    )


@pytest.mark.parametrize("periods", [(12, 26, 9), (2, 400, 30)])
def test_macd_matches_pandas_across_blocks_with_price_outlier(spark, periods):
    prices = generate_random_walk(9000, 0.01)
    prices[2000] *= 1e6
    fast, slow, signal = periods
    closes = pd.Series(prices)
    macd_line = (
        closes.ewm(span=fast, adjust=False).mean()
        - closes.ewm(span=slow, adjust=False).mean()
    )
    result = indicators.macd(
        make_trades_at_interval(spark, timedelta(minutes=1), prices), *periods
    )
    np.testing.assert_allclose(column(result, "macd"), macd_line, rtol=1e-9, atol=1e-9)
    signal_line = macd_line.ewm(span=signal, adjust=False).mean()
    np.testing.assert_allclose(
        column(result, "signal"), signal_line, rtol=1e-9, atol=1e-9
    )


def test_rsi_matches_reference_across_blocks(spark):
    prices = generate_random_walk(10_000, 0.01)
    moves = np.maximum([np.diff(prices), -np.diff(prices)], 0).T
    averages = [moves[:14].mean(axis=0)]
    for move in moves[14:]:
        averages.append((13 * averages[-1] + move) / 14)
    expected = [np.nan] * 14 + [100 * gain / (gain + loss) for gain, loss in averages]
    result = indicators.relative_strength_index(
        make_trades_at_interval(spark, timedelta(hours=1), prices)
    )
    np.testing.assert_allclose(column(result, "rsi"), expected, rtol=1e-10)


@pytest.mark.parametrize("step, wild", [(0.002, 1), (0.006, 1), (0.03, 1), (0.002, 40)])
def test_daily_preaggregation_preserves_all_swings(spark, step, wild):
    prices = generate_random_walk(6000, step).round(1)
    gap = timedelta(minutes=20)
    prices[::777] *= wild
    expected, extreme_idx, rising = [], 0, True
    for idx, price in enumerate(prices):
        if price > prices[extreme_idx] if rising else price < prices[extreme_idx]:
            extreme_idx = idx
        elif (
            price <= 0.95 * prices[extreme_idx]
            if rising
            else price >= 1.05 * prices[extreme_idx]
        ):
            expected.append(
                (len(expected) + 1, START + extreme_idx * gap, START + idx * gap)
            )
            extreme_idx, rising = idx, not rising
    swings = indicators.price_swings(make_trades_at_interval(spark, gap, prices))
    assert expected
    assert (
        sorted_values(swings, "swing_no", "recorded_time", "confirmed_time") == expected
    )


def test_rolling_ticker_uses_time_based_window(spark):
    prices = generate_random_walk(400, 0.01)
    gap = timedelta(minutes=10)
    ticker = market.rolling_ticker(make_trades_at_interval(spark, gap, prices))
    np.testing.assert_array_equal(
        column(ticker, "high"), pd.Series(prices).rolling(144, 1).max()
    )
    window_starts = np.maximum(np.arange(400) - 143, 0)
    np.testing.assert_array_equal(column(ticker, "open"), prices[window_starts])
