"""Detect pump-and-dump episodes: spikes in price, volume and mentions followed by a retracement."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.grains import HOUR, period_number, period_start
from tapetalk.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on each signal's spread. Without it, a single post about an otherwise unmentioned
# symbol, or a one-tick move in a pegged price, would get an infinite z-score.
_MIN_SPREAD = {"price": 0.005, "volume": 0.25, "mention": 0.5}


@dataclass(frozen=True)
class PumpRules:
    """Windows and thresholds for episode detection. Scores are per-symbol robust z-scores."""

    pump_hours: int = 6
    dump_hours: int = 24
    min_price_score: float = 4.0
    min_volume_score: float = 1.0
    min_mention_score: float = 1.5
    min_retraced: float = 0.5
    borrowed_hours: int = 24


def detect_pumps(
    trades: DataFrame, posts: DataFrame, rules: PumpRules = PumpRules()
) -> DataFrame:
    """Return one row per pump-and-dump episode, at its peak hour.

    Three signals are computed over the trailing `pump_hours`: the rise from the lowest price, the
    volume and the post count. Each signal's baseline and spread are estimated from the quartiles
    of the symbol's history, which are robust to the episodes themselves. These are shrunk toward
    the market-wide quartiles with a prior weight of `borrowed_hours` hours, so that even illiquid
    pairs can be scored. An episode is a local peak where all three signals are anomalous, after
    which the price retraces at least `min_retraced` of the rise within `dump_hours`. Hourly prices
    are medians, so one outlier among an hour's trades does not trigger an episode.
    """
    signals = materialize(_compute_signals(_hourly_activity(trades, posts), rules))
    market_quartiles = signals.agg(*map(_quartiles, _MIN_SPREAD)).first()
    scores = {
        f"{name}_score": _robust_score(
            name, quartiles or [0.0] * 3, rules.borrowed_hours
        )
        for name, quartiles in zip(_MIN_SPREAD, market_quartiles)
    }
    retracement = F.expr("try_divide(price - trough.price, price - start.price)")
    scored = signals.withColumns(scores | {"retraced": retracement})
    return scored.filter(
        F.expr(
            "price > coalesce(high_before, start.price) AND price >= coalesce(high_after, 0)"
        )
        & (F.col("price_score") >= rules.min_price_score)
        & (F.col("volume_score") >= rules.min_volume_score)
        & (F.col("mention_score") >= rules.min_mention_score)
        & (F.col("retraced") >= rules.min_retraced)
    ).select(
        "symbol",
        period_start("-start.age", HOUR).alias("start_time"),
        period_start("hour", HOUR).alias("peak_time"),
        period_start("trough.hour", HOUR).alias("trough_time"),
        F.col("start.price").alias("start_price"),
        F.col("price").alias("peak_price"),
        F.col("trough.price").alias("trough_price"),
        "retraced",
        *(f"{name}_score" for name in _MIN_SPREAD),
    )


def _hourly_activity(trades: DataFrame, posts: DataFrame) -> DataFrame:
    trade_stats = trades.groupBy(
        "symbol", period_number("trade_time", HOUR).alias("hour")
    ).agg(
        F.percentile_approx("price", 0.5, 100).alias("price"),
        F.sum("quantity").alias("volume"),
    )
    post_counts = posts.groupBy(
        F.upper("symbol").alias("symbol"),
        period_number("recorded_time", HOUR).alias("hour"),
    ).agg(F.count("*").alias("posts"))
    return trade_stats.join(post_counts, ["symbol", "hour"], "full")


def _compute_signals(hourly_activity: DataFrame, rules: PumpRules) -> DataFrame:
    """Compute signals, comparable across symbols, for each traded hour after a symbol's first.

    If an illiquid pair has no trades in the lookback or lookahead window, its nearest traded hour
    is used instead. A rise from an older price is rescaled to `pump_hours`, assuming a random walk.
    """
    symbol_window = Window.partitionBy("symbol")
    ordered_window = symbol_window.orderBy("hour")
    lookback_window = ordered_window.rangeBetween(-rules.pump_hours, -1)
    pump_window = ordered_window.rangeBetween(1 - rules.pump_hours, 0)
    dump_window = ordered_window.rangeBetween(1, rules.dump_hours)
    start_key = F.expr("struct(price, -hour AS age)")
    trough_key = F.struct("price", "hour")
    median_volume = F.percentile_approx("volume", 0.5).over(symbol_window)
    activity_columns = {
        "volume_signal": F.ln(F.sum("volume").over(pump_window) / median_volume),
        "mention_signal": F.log1p(F.zeroifnull(F.sum("posts").over(pump_window))),
    }
    price_columns = {
        "start": F.coalesce(
            F.min(start_key).over(lookback_window),
            F.lag(start_key).over(ordered_window),
        ),
        "trough": F.coalesce(
            F.min(trough_key).over(dump_window), F.lead(trough_key).over(ordered_window)
        ),
        "high_before": F.max("price").over(lookback_window),
        "high_after": F.max("price").over(
            ordered_window.rangeBetween(1, rules.pump_hours)
        ),
    }
    scaled_return = f"ln(price / start.price) / sqrt(greatest((hour + start.age) / {rules.pump_hours}, 1))"
    traded_hours = (
        hourly_activity.withColumns(activity_columns)
        .filter("price IS NOT NULL")
        .withColumns(price_columns)
    )
    return traded_hours.filter("start IS NOT NULL").withColumn(
        "price_signal", F.expr(scaled_return)
    )


def _quartiles(name: str) -> Column:
    return F.percentile_approx(f"{name}_signal", [0.25, 0.5, 0.75])


def _robust_score(name: str, market_quartiles: list[float], prior_hours: int) -> Column:
    symbol_window = Window.partitionBy("symbol")
    symbol_quartiles = _quartiles(name).over(symbol_window)
    num_hours = F.count("*").over(symbol_window)
    q1, median, q3 = (
        (num_hours * symbol_quartiles[i] + prior_hours * prior)
        / (num_hours + prior_hours)
        for i, prior in enumerate(market_quartiles)
    )
    spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD[name]))
    return (F.col(f"{name}_signal") - median) / spread
