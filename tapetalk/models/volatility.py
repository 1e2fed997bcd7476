"""Forecast volatility and value at risk per symbol with a GARCH(1, 1) model of hourly returns."""

from __future__ import annotations

from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapetalk.functions.grains import HOUR, period_number, period_start
from tapetalk.functions.numbers import validate_count
from tapetalk.operators.candles import candle_series
from tapetalk.sources.scratch import materialize
from tapetalk.tasks import garch

_FIT_SCHEMA = (
    "symbol string, as_of bigint, returns bigint, status string, model string, omega double, "
    "alpha double, beta double, next_hour_volatility double, forecast_volatility double, "
    "held_out_loss double, constant_loss double"
)
_TRAINING_FRACTION = 0.8


def forecast_volatility(
    trades: DataFrame,
    horizon_hours: int = 24,
    confidence: float = 0.99,
    min_returns: int = 48,
) -> DataFrame:
    """Return one forecast per traded symbol, as of the end of the market's last traded hour.

    `forecast_volatility` is the standard deviation of the log return over `horizon_hours`.
    `value_at_risk` is the fractional loss not exceeded at `confidence`, assuming normal log
    returns. A return that spans hours without trades is scaled to one hour by dividing by the
    square root of the elapsed hours. `status` gives the basis of the forecast:

    - 'clustered': volatility clustering was found, so `model` is 'garch' (otherwise 'constant').
    - 'no_clustering': GARCH fits no better than a constant variance.
    - 'short_history': fewer than `min_returns` returns, pooled with the market's median variance.
    - 'no_returns': only one traded hour, so the market's median variance is used.

    `held_out_loss` evaluates the same procedure on the last 20% of returns after training on the
    first 80%. `constant_loss` is the constant-variance baseline on the same split. Lower is better.

    Symbols are fitted in parallel, on at most one observation per hour regardless of trade volume.
    """
    validate_count(min_returns, "min_returns", minimum=1)
    hourly_returns = materialize(_scaled_returns(trades))
    schema = StructType.fromDDL(_FIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    last_period, market_variance = (
        hourly_returns.groupBy("symbol")
        .agg(
            F.max("period").alias("last"),
            F.expr("avg(log_return * log_return) AS variance"),
        )
        .selectExpr("max(last)", "coalesce(percentile_approx(variance, 0.5), 0D)")
        .first()
    )

    def fit_symbol(history: pa.Table) -> pa.Table:
        history = history.sort_by("period")
        returns = history["log_return"].drop_null().to_numpy()
        model = garch.fit(returns, min_returns, market_variance)
        if len(returns) >= min_returns:
            status = "clustered" if model.alpha else "no_clustering"
        else:
            status = "short_history" if len(returns) else "no_returns"
        idle_hours = last_period - history["period"][-1].as_py()
        row = model._asdict() | {
            "symbol": history["symbol"][0].as_py(),
            "as_of": last_period + 1,
            "returns": len(returns),
            "status": status,
            "model": "garch" if model.alpha else "constant",
            "next_hour_volatility": model.volatility(1, idle_hours),
            "forecast_volatility": model.volatility(horizon_hours, idle_hours),
        }
        if split_index := int(_TRAINING_FRACTION * len(returns)):
            training = returns[:split_index]
            holdout = returns[split_index:]
            row["held_out_loss"] = garch.fit(
                training, min_returns, market_variance
            ).loss(holdout)
            row["constant_loss"] = garch.Garch.constant((training**2).mean()).loss(
                holdout
            )
        return pa.Table.from_pylist([row], arrow_schema)

    # Repartition explicitly: Spark sizes tasks by bytes, but the series are small and slow to fit.
    num_partitions = trades.sparkSession.sparkContext.defaultParallelism
    return_quantile = -NormalDist().inv_cdf(confidence) * F.col("forecast_volatility")
    return (
        hourly_returns.repartition(num_partitions, "symbol")
        .groupBy("symbol")
        .applyInArrow(fit_symbol, schema)
        .withColumn("as_of", period_start("as_of", HOUR))
        .withColumn("value_at_risk", 1 - F.exp(return_quantile))
    )


def _scaled_returns(trades: DataFrame) -> DataFrame:
    """Compute `log_return` between consecutive traded hours, divided by sqrt(elapsed hours)."""
    ordered_window = Window.partitionBy("symbol").orderBy("period")
    log_return = F.ln(F.col("close") / F.lag("close").over(ordered_window))
    elapsed = F.col("period") - F.lag("period").over(ordered_window)
    candles = candle_series(trades, HOUR).withColumn(
        "period", period_number("recorded_time", HOUR)
    )
    return candles.select(
        "symbol", "period", (log_return / F.sqrt(elapsed)).alias("log_return")
    )
