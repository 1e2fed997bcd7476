"""Fit GARCH(1, 1) (Bollerslev, 1986) to one return series by Gaussian quasi-likelihood."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Likelihood-ratio test critical value: chi-squared with two degrees of freedom at the 5% level.
_LIKELIHOOD_RATIO_THRESHOLD = 5.99

# Bounds of the coarse-to-fine grid search over persistence (alpha + beta) and alpha's share of it.
_LOWEST = np.array([0.01, 0.005])
_HIGHEST = np.array([0.999, 0.995])
_GRID_POINTS = 12
_REFINEMENTS = 4

_BORROWED_RETURNS = 8


class Garch(NamedTuple):
    """variance = omega + alpha * previous return**2 + beta * previous variance."""

    omega: float
    alpha: float
    beta: float
    next_variance: float

    @classmethod
    def constant(cls, variance: float) -> Garch:
        return cls(variance, 0.0, 0.0, variance)

    def volatility(self, periods: int, gap_periods: int = 0) -> float:
        """Forecast the standard deviation of the sum of `periods` returns.

        The forecast horizon starts after `gap_periods` unobserved periods.
        """
        persistence = self.alpha + self.beta
        long_run_var = self.omega / (1 - persistence)
        excess_var = (self.next_variance - long_run_var) * persistence**gap_periods
        total_excess_var = excess_var * (1 - persistence**periods) / (1 - persistence)
        return float(np.sqrt(periods * long_run_var + total_excess_var))

    def loss(self, holdout_returns: np.ndarray) -> float | None:
        """Return the mean one-step-ahead negative log likelihood, or None if it is undefined."""
        if not len(holdout_returns) or not self.omega:
            return None
        variance, total = self.next_variance, 0.0
        for squared_return in (holdout_returns**2).tolist():
            total += math.log(math.tau * variance) + squared_return / variance
            variance = self.omega + self.alpha * squared_return + self.beta * variance
        return total / (2 * len(holdout_returns))


def fit(returns: np.ndarray, min_returns: int, market_variance: float) -> Garch:
    """Fit with variance targeting, or use a constant variance if GARCH is not significantly better.

    Series shorter than `min_returns` cannot show volatility clustering and give a noisy variance
    estimate, so it is shrunk towards `market_variance`, more strongly for shorter series.
    """
    squared_returns = returns**2
    if len(returns) < min_returns:
        prior_weight = _BORROWED_RETURNS * (1 - len(returns) / min_returns)
        pooled_var = (squared_returns.sum() + prior_weight * market_variance) / (
            len(returns) + prior_weight
        )
        return Garch.constant(float(pooled_var))
    long_run_var = float(squared_returns.mean())
    constant_model = Garch.constant(long_run_var)
    if long_run_var == 0:
        return constant_model

    low, high = _LOWEST, _HIGHEST
    for _ in range(_REFINEMENTS):
        grid = np.reshape(np.meshgrid(*np.linspace(low, high, _GRID_POINTS).T), (2, -1))
        persistence, alpha_share = grid
        omega, alpha = long_run_var * (1 - persistence), persistence * alpha_share
        beta = persistence - alpha
        # Run the variance recursion over time, vectorized across all grid candidates.
        variance, deviance = np.full_like(omega, long_run_var), np.zeros_like(omega)
        for squared_return in squared_returns:
            deviance += np.log(variance) + squared_return / variance
            variance = omega + alpha * squared_return + beta * variance
        best = deviance.argmin()
        radius = 2 * (high - low) / (_GRID_POINTS - 1)
        low, high = np.clip(
            [grid[:, best] - radius, grid[:, best] + radius], _LOWEST, _HIGHEST
        )

    if (
        len(returns) * (np.log(long_run_var) + 1) - deviance[best]
        < _LIKELIHOOD_RATIO_THRESHOLD
    ):
        return constant_model
    return Garch(*(float(values[best]) for values in (omega, alpha, beta, variance)))
