"""One-hour-ahead trade count forecasts for watchlist symbols."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.grains import (
    HOUR,
    MINUTE,
    to_micros,
    period_number,
    period_start,
)
from tapetalk.operators.ingest import filter_by_watchlist, watched_symbols
from tapetalk.operators.mentions import with_uppercase_symbols
from tapetalk.sources.scratch import materialize

_FEATURES = (
    "usual",
    "usual_now",
    "last_hour",
    "last_minutes",
    "last_day",
    "last_posts",
)

# Trades in the last minutes of an hour can indicate a burst that continues into the next hour.
_CLOSING_MINUTES = 10 * MINUTE

# An hour whose trade count exceeds this multiple of the symbol's 99th percentile is an outlier.
# A single one could dominate a least-squares fit, so larger outliers get smaller sample weights.
_OUTLIER_FACTOR = 5
_REWEIGHTING_ITERATIONS = 3


def forecast_activity(
    trades: DataFrame,
    posts: DataFrame,
    watchlist: DataFrame,
    start: datetime,
    end: datetime,
    training: timedelta = timedelta(days=21),
) -> DataFrame:
    """Return the actual `trade_count` and its `forecast` per symbol and hour in [`start`, `end`).

    A single linear model for all symbols is fitted on the `training` period before `start`.
    Every feature is a count that scales with the symbol's activity and uses only earlier hours.
    All training hours are used, with a robust loss that limits the influence of outliers.
    """
    hourly_counts = _hourly_counts(trades, posts, watchlist, start - training, end)
    is_training = F.col("recorded_time") < start
    examples = materialize(_with_features(hourly_counts, is_training))
    coefficients = {"usual": 1.0}
    for _ in range(_REWEIGHTING_ITERATIONS):
        coefficients = _fit_weighted_least_squares(
            examples.filter(is_training), coefficients
        )
    forecast_sql = f"greatest({_prediction_sql(coefficients)}, 0D) AS forecast"
    holdout = examples.filter(~is_training)
    return holdout.selectExpr("symbol", "recorded_time", "trade_count", forecast_sql)


def _prediction_sql(coefficients: dict[str, float]) -> str:
    return " + ".join(
        f"{coefficient!r}D * {name}" for name, coefficient in coefficients.items()
    )


def _fit_weighted_least_squares(
    examples: DataFrame, prev_coefficients: dict[str, float]
) -> dict[str, float]:
    """Fit feature coefficients by solving the normal equations, computed in one aggregation.

    Variance grows with the count, so rows are weighted by the inverse of their symbol's mean
    count. Rows are downweighted further if a feature, or the residual under `prev_coefficients`,
    exceeds the outlier threshold. Constant labels and collinear features are supported. If no
    symbol has traded, the model falls back to predicting the previous hour's count.
    """
    columns = (*_FEATURES, "trade_count")
    scaled_residual = f"greatest(abs(trade_count - ({_prediction_sql(prev_coefficients)})) / freak, 1)"
    leverage = f"greatest({', '.join(_FEATURES)}, freak) / freak"
    sample_weight = F.expr(
        f"try_divide(1, usual * pow({scaled_residual}, 2) * pow({leverage}, 3))"
    )
    products = ", ".join(f"sum({a} * {b} * weight)" for a in _FEATURES for b in columns)
    sums = (
        examples.withColumn("weight", sample_weight)
        .selectExpr(f"array({products})")
        .first()[0]
    )
    if sums[0] is None:
        return {"last_hour": 1.0}
    equations = np.reshape(sums, (len(_FEATURES), len(columns)))
    solution = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[0]
    return dict(zip(_FEATURES, solution.tolist()))


def _hourly_counts(
    trades: DataFrame,
    posts: DataFrame,
    watchlist: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Count trades and posts per watchlist symbol and hour, zero-filling inactive hours."""
    trades = trades.filter((F.col("trade_time") >= start) & (F.col("trade_time") < end))
    posts = posts.filter(
        (F.col("recorded_time") >= start) & (F.col("recorded_time") < end)
    )
    trades, posts = (
        filter_by_watchlist(df, watchlist)
        for df in (trades, with_uppercase_symbols(posts))
    )
    is_closing = f"pmod(unix_micros(trade_time), {to_micros(HOUR)}) >= {to_micros(HOUR - _CLOSING_MINUTES)}"
    trade_counts = trades.groupBy(
        "symbol", period_number("trade_time", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("trade_count"),
        F.expr(f"count_if({is_closing})").alias("closing_trades"),
    )
    post_counts = posts.groupBy(
        "symbol", period_number("recorded_time", HOUR).alias("hour")
    ).agg(F.count("*").alias("post_count"))
    first_hour, last_hour = (
        int(time.timestamp() // HOUR.total_seconds()) for time in (start, end - HOUR)
    )
    hour_range = F.sequence(F.lit(first_hour), F.lit(last_hour))
    return (
        watched_symbols(watchlist)
        .select("symbol", F.explode(hour_range).alias("hour"))
        .join(trade_counts, ["symbol", "hour"], "left")
        .join(post_counts, ["symbol", "hour"], "left")
        .fillna(0)
        .withColumn("recorded_time", period_start("hour", HOUR))
    )


def _with_features(hourly_counts: DataFrame, is_training: Column) -> DataFrame:
    symbol_window = Window.partitionBy("symbol")
    ordered_window = symbol_window.orderBy("hour")
    p99_count = F.percentile(F.when(is_training, F.col("trade_count")), 0.99).over(
        symbol_window
    )
    capped_counts = materialize(
        hourly_counts.withColumn("freak", _OUTLIER_FACTOR * (p99_count + 1)).withColumn(
            "tamed", F.least("trade_count", "freak")
        )
    )
    training_count = F.when(is_training, F.col("tamed"))
    # Estimate daily seasonality across the market, which is far less noisy than per symbol.
    hour_of_day = F.pmod("hour", F.lit(24)).alias("hour_of_day")
    market_mean = capped_counts.agg(F.avg(training_count)).scalar()
    seasonality = capped_counts.groupBy(hour_of_day).agg(
        F.avg(training_count).alias("mean_now")
    )
    symbol_mean = F.avg(training_count).over(symbol_window)
    features = {
        "usual": symbol_mean,
        "usual_now": symbol_mean * F.try_divide("mean_now", market_mean),
        "last_hour": F.lag("trade_count").over(ordered_window),
        "last_minutes": F.lag("closing_trades").over(ordered_window),
        "last_day": F.avg("tamed").over(ordered_window.rowsBetween(-24, -1)),
        "last_posts": F.lag("post_count").over(ordered_window),
    }
    return (
        capped_counts.select("*", hour_of_day)
        .join(seasonality, "hour_of_day")
        .withColumns(
            {
                name: F.zeroifnull(value).cast("double")
                for name, value in features.items()
            }
        )
        .select("symbol", "recorded_time", "trade_count", "freak", *features)
    )
