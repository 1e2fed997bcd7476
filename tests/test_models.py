"""Models recover known patterns in synthetic data and beat their baselines on held-out data."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from tapetalk.models import activity, direction, pumps, segments, sentiment, volatility
from tapetalk.schemas import CAPTURE_SCHEMAS
from tests.compare import connect
from tests.rows import at, make_dataframe, posts, sorted_values, trades, values

START = at("2024-01-01")


def hour(offset: float):
    return START + timedelta(hours=offset)


@pytest.mark.parametrize(
    "training, expected",
    [
        ([], [0, 0]),
        ([("never selling", 1)], [1, 1]),
        (
            [("never selling", 1), ("support is gone", -1), ("support is gone", 7)],
            [1, -1],
        ),
    ],
)
def test_classifier_trains_only_on_valid_labels_before_cutoff(
    spark, training, expected
):
    rows = [("ab", hour(1), "never selling", -1), ("ab", hour(2), "support is gone", 1)]
    all_posts = posts(spark, rows + [("ab", hour(0), *example) for example in training])
    classified = sentiment.classify_holdout_posts(all_posts.union(all_posts), hour(1))
    assert sorted_values(classified, "seq", "predicted") == list(enumerate(expected))


@pytest.mark.parametrize("noise", [0, 3])
def test_logistic_fit_converges_to_optimum(spark, noise):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.standard_cauchy(500) * 10, rng.random(500), np.zeros(500)])
    y = x @ [0.5, 1, 0] + noise * rng.logistic(size=500) > 1
    rows = [(*features, bool(label)) for features, label in zip(x.tolist(), y)]
    examples = make_dataframe(spark, "a double, b double, c double, up boolean", rows)
    weights = direction.fit_logistic(examples, ["a", "b", "c"], "up", 0.001)
    design = np.column_stack([np.ones(500), x])
    errors = (1 + np.tanh(design @ weights / 2)) / 2 - y
    gradient = design.T @ errors / 500 + 0.002 * weights * [0, 1, 1, 1]
    assert np.abs(gradient).max() < 1e-10


def test_single_class_training_data_yields_null_probability(spark):
    trades_df = trades(
        spark, [("AB", p, 1.0, hour(n)) for n, p in enumerate([1.0, 2, 3, 2, 2, 4])]
    )
    predicted = direction.predict_direction(trades_df, posts(spark, []), hour(3))
    assert sorted_values(predicted) == [
        ("AB", hour(3), False, None),
        ("AB", hour(4), True, None),
    ]


def test_activity_forecast_has_no_lookahead_leakage(spark):
    rows = [
        ("AB", 1.0, 1.0, hour(n + 0.9))
        for n in range(48)
        for _ in range(n // 6 % 3 + 1)
    ]
    watchlist = make_dataframe(
        spark, CAPTURE_SCHEMAS["watchlist"], [(1, "ab"), (2, "idle"), (3, "")]
    )

    def forecast_first_hour(future_row_count):
        trades_df = trades(
            spark, rows + [("AB", 1.0, 1.0, hour(48))] * future_row_count
        )
        posts_df = posts(spark, [("ab", hour(48), "")] * future_row_count)
        result = activity.forecast_activity(
            trades_df,
            posts_df,
            watchlist,
            hour(48),
            hour(49),
            training=timedelta(days=2),
        )
        return dict(values(result, "symbol", "forecast"))

    baseline = forecast_first_hour(0)
    assert baseline["AB"] > 0 == baseline["IDLE"]
    assert forecast_first_hour(99) == pytest.approx(baseline)


def test_activity_forecast_is_robust_to_training_outlier(spark):
    rows = [
        ("AB", 1.0, 1.0, hour(n))
        for n in range(520)
        for _ in range(20_000 if n == 99 else 4)
    ]
    watchlist = make_dataframe(spark, CAPTURE_SCHEMAS["watchlist"], [(1, "ab")])
    result = activity.forecast_activity(
        trades(spark, rows), posts(spark, []), watchlist, hour(504), hour(520)
    )
    assert [forecast for (forecast,) in values(result, "forecast")] == pytest.approx(
        [4] * 16, 0.05
    )


def test_segment_count_is_limited_by_distinct_points(spark):
    trades_df = trades(spark, [(symbol, 1.0, 1.0, START) for symbol in "ABCC"])
    result = segments.segment_symbols(trades_df, posts(spark, []))
    assert sorted_values(result, "symbol", "segment") == [("A", 0), ("B", 0), ("C", 1)]


def test_garch_parameters_are_recovered(spark):
    shocks = np.random.default_rng(0).normal(size=6000)
    variance = 1e-4
    clustered = []
    for shock in shocks:
        clustered.append(shock * variance**0.5)
        variance = 5e-6 + 0.15 * clustered[-1] ** 2 + 0.8 * variance
    series = {
        "CLUSTERED": clustered,
        "STEADY": shocks / 100,
        "FLAT": [0] * 60,
        "ONCE": [0],
    }
    rows = [
        (symbol, price, 1.0, hour(n))
        for symbol, returns in series.items()
        for n, price in enumerate(np.exp(np.cumsum(returns)).tolist())
    ]
    forecasts = volatility.forecast_volatility(trades(spark, rows))
    fits = {row.symbol: row for row in forecasts.collect()}
    assert {symbol: (fit.model, fit.status) for symbol, fit in fits.items()} == {
        "CLUSTERED": ("garch", "clustered"),
        "STEADY": ("constant", "no_clustering"),
        "FLAT": ("constant", "no_clustering"),
        "ONCE": ("constant", "no_returns"),
    }
    assert fits["CLUSTERED"].held_out_loss < fits["CLUSTERED"].constant_loss
    assert fits["ONCE"].forecast_volatility > 0
    assert (fits["CLUSTERED"].alpha, fits["CLUSTERED"].beta) == pytest.approx(
        (0.15, 0.8), abs=0.03
    )
    assert fits["CLUSTERED"].next_hour_volatility == pytest.approx(
        variance**0.5, rel=0.1
    )
    assert fits["STEADY"].forecast_volatility == pytest.approx(0.01 * 24**0.5, rel=0.05)
    assert fits["FLAT"].value_at_risk == 0


def test_multi_hour_returns_are_scaled_by_sqrt_of_elapsed_time(spark):
    rows = [("THIN", math.exp(0.03 * (n % 2)), 1.0, hour(9 * n)) for n in range(5)]
    fit = volatility.forecast_volatility(trades(spark, rows)).first()
    assert (fit.returns, fit.status) == (4, "short_history")
    assert fit.next_hour_volatility == pytest.approx(0.01)


def test_pump_requires_mention_spike_price_rise_and_reversal(spark):
    rise = {100: 1.2, 101: 1.5}
    cases = {
        "PUMP": (rise | {102: 1.1}, True),
        "UNHYPED": (rise, False),
        "RALLY": (rise | dict.fromkeys(range(102, 200), 1.5), True),
        "STRAY": ({}, True),
    }
    rng = random.Random(0)
    trade_rows = [("STRAY", 50.0, 1.0, hour(101.5))]
    post_rows = []
    for symbol, (prices, has_mention_spike) in cases.items():
        for n in range(200):
            price = prices.get(n, 1.0) + rng.gauss(0, 0.001)
            quantity = 30.0 if n in rise else 1.0
            trade_rows += [(symbol, price, quantity, hour(n))] * 3
        post_rows += [(symbol.lower(), hour(100), "buy")] * (
            40 if has_mention_spike else 0
        )
    episodes = pumps.detect_pumps(trades(spark, trade_rows), posts(spark, post_rows))
    assert values(episodes, "symbol", "peak_time") == [("PUMP", hour(101))]


def test_detects_pump_in_illiquid_pair_with_few_false_positives(spark):
    rng = np.random.default_rng(0)
    trade_rows = []
    post_rows = []
    for walk in range(40):
        for n, price in enumerate(np.exp(rng.normal(0, 0.015, 500).cumsum()).tolist()):
            # Volume and mentions spike together, as they do on news, without affecting the price.
            burst = rng.random() < 0.02
            trade_rows.append((f"W{walk}", price, rng.lognormal(4 * burst), hour(n)))
            post_rows += [(f"w{walk}", hour(n), "")] * rng.poisson(15 if burst else 0.2)
    illiquid_prices = {0: 1.0, 30: 1.02, 70: 0.99, 90: 1.0, 100: 1.6, 140: 1.05}
    trade_rows += [
        ("THIN", price, 500.0 if n == 100 else 2.0, hour(n))
        for n, price in illiquid_prices.items()
    ]
    post_rows += [("thin", hour(99.5), "")] * 25
    detected = values(
        pumps.detect_pumps(trades(spark, trade_rows), posts(spark, post_rows)), "symbol"
    )
    assert ("THIN",) in detected
    assert len(detected) - 1 <= len(trade_rows) / 5000
