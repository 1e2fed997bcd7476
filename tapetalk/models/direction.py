"""Predict next-hour price direction by logistic regression on returns, mentions and sentiment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.grains import HOUR, period_number
from tapetalk.operators.candles import SERIES_KEY, candle_series
from tapetalk.operators.mentions import mention_stats, with_uppercase_symbols
from tapetalk.sources.scratch import materialize

FEATURES = ("move", "attention", "mood")

# Stop once a step's predicted loss reduction falls below this tolerance. Newton's method converges
# quadratically, so applying that final step reaches the optimum.
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100


def build_direction_examples(trades: DataFrame, scored_posts: DataFrame) -> DataFrame:
    """Build features and the `went_up` label for each traded hour whose next hour also traded."""
    next_hour_window = (
        Window.partitionBy("symbol")
        .orderBy(period_number("recorded_time", HOUR))
        .rangeBetween(1, 1)
    )
    return (
        candle_series(trades, HOUR)
        .withColumn("went_up", F.max("close").over(next_hour_window) > F.col("close"))
        .filter("went_up IS NOT NULL")
        .join(
            mention_stats(with_uppercase_symbols(scored_posts), "hour"),
            list(SERIES_KEY),
            "left",
        )
        .selectExpr(
            *SERIES_KEY,
            "went_up",
            "100 * (ln(close) - ln(open)) AS move",
            "log1p(coalesce(tweet_count, 0)) AS attention",
            "coalesce(sentiment / tweet_count, 0D) AS mood",
        )
    )


def predict_direction(
    trades: DataFrame,
    scored_posts: DataFrame,
    cutoff: datetime,
    l2_penalty: float = 0.001,
) -> DataFrame:
    """Train on examples before `cutoff` and predict the probability `p_up` from `cutoff` onward.

    The hour just before `cutoff` is excluded from training, as its label would leak holdout data.
    """
    examples = materialize(build_direction_examples(trades, scored_posts))
    training = examples.filter(F.col("recorded_time") < cutoff - HOUR)
    weights = fit_logistic(training, FEATURES, "went_up", l2_penalty)
    p_up = (
        "double(NULL)"
        if weights is None
        else f"1 / (1 + exp(-{_margin_sql(weights, FEATURES)}))"
    )
    holdout = examples.filter(F.col("recorded_time") >= cutoff)
    return holdout.selectExpr(*SERIES_KEY, "went_up", f"{p_up} AS p_up")


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, l2_penalty: float
) -> np.ndarray | None:
    """Fit an L2-regularised logistic regression and return the intercept followed by the weights.

    Minimises mean log loss plus `l2_penalty` times the sum of squared weights. Returns None unless
    both classes are present. With few features, Newton's method needs about five passes of one
    aggregation each, whereas L-BFGS needs dozens for the same precision.
    """
    positive_rate = examples.selectExpr(f"avg(int({label}))").first()[0]
    if positive_rate in (None, 0, 1):
        return None
    penalties = np.array([0, *(l2_penalty for _ in features)])
    weights = np.array(
        [np.log(positive_rate / (1 - positive_rate)), *(0 for _ in features)]
    )
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            examples, features, label, trial_weights
        )
        loss += penalties @ trial_weights**2
        if loss > best_loss + _TOLERANCE:
            step /= 2
            continue
        gradient += 2 * penalties * trial_weights
        weights, best_loss = trial_weights, loss
        step = np.linalg.solve(hessian + 2 * np.diag(penalties), gradient)
        if gradient @ step < _TOLERANCE:
            return weights - step
    raise RuntimeError(
        f"the logistic model did not converge in {_MAX_ITERATIONS} steps"
    )


def _compute_loss_and_derivatives(
    examples: DataFrame, features: Sequence[str], label: str, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, gradient and Hessian at `weights`."""
    inputs = ["1", *features]
    gradient_sql = ", ".join(f"avg((p - y) * {a})" for a in inputs)
    hessian_sql = ", ".join(
        f"avg(p * (1 - p) * {a} * {b})" for a in inputs for b in inputs
    )
    loss, gradient, flat_hessian = (
        examples.selectExpr(
            *features, f"int({label}) AS y", f"{_margin_sql(weights, features)} AS z"
        )
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .selectExpr(
            "avg(greatest(z, 0) + log1p(exp(-abs(z))) - y * z)",
            f"array({gradient_sql})",
            f"array({hessian_sql})",
        )
        .first()
    )
    return loss, np.array(gradient), np.reshape(flat_hessian, (len(inputs), -1))


def _margin_sql(weights: np.ndarray, features: Sequence[str]) -> str:
    terms = (
        f"{weight!r}D * {name}"
        for weight, name in zip(weights.tolist(), ["1", *features])
    )
    return f"({' + '.join(terms)})"
