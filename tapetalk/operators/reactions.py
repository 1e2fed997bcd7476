"""Price and post activity analytics. Trade amounts are positive; symbols match case-insensitively.

Posts are never joined to trades at row level. Bucketed statistics aggregate both sides before
joining. Point-in-time lookups union the posts with the trades as probe rows, then read running
aggregates in time order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.grains import (
    HOUR,
    MINUTE,
    explode_grains,
    floor_time,
    to_micros,
    period_number,
)
from tapetalk.functions.statistics import pearson, slope
from tapetalk.operators.candles import (
    SERIES_KEY,
    candle_series,
    ohlcv,
    ohlcv_all_grains,
)
from tapetalk.operators.mentions import (
    count_mentions,
    deduplicate_posts,
    mention_stats,
    with_uppercase_symbols,
)
from tapetalk.operators.running import (
    running_last,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tapetalk.schemas import ROLLUP_KEY
from tapetalk.sources.scratch import materialize


def compute_consecutive_returns(trades: DataFrame, width: timedelta) -> DataFrame:
    """Compute `log_return` per symbol and traded `period`; null if the prior period had no trades."""
    previous_period_window = (
        Window.partitionBy("symbol").orderBy("period").rangeBetween(-1, -1)
    )
    return (
        candle_series(trades, width)
        .withColumn("period", period_number("recorded_time", width))
        .withColumn(
            "log_return",
            F.ln(F.col("close") / F.max("close").over(previous_period_window)),
        )
        .select("symbol", "period", "log_return")
    )


def compute_price_mention_correlation(
    trades: DataFrame,
    posts: DataFrame,
    grains: Sequence[str] = ("minute", "hour", "day"),
) -> DataFrame:
    """Correlate post count with close and volume across traded buckets, per symbol and grain."""
    post_counts = (
        explode_grains(with_uppercase_symbols(posts), grains)
        .groupBy(*ROLLUP_KEY)
        .count()
    )
    return (
        ohlcv_all_grains(trades, grains)
        .join(post_counts, list(ROLLUP_KEY), "left")
        .withColumn("posts", F.zeroifnull("count"))
        .groupBy("symbol", "frequency")
        .agg(
            F.count("*").alias("buckets"),
            pearson("posts", "close").alias("close_correlation"),
            pearson("posts", "volume").alias("volume_correlation"),
        )
    )


def compute_sentiment_lead_lag(
    trades: DataFrame, scored_posts: DataFrame, max_lag_hours: int = 6
) -> DataFrame:
    """Correlate hourly sentiment with the return `lag_hours` later, per symbol and lag."""
    lags = F.sequence(F.lit(-max_lag_hours), F.lit(max_lag_hours))
    shifted_sentiment = (
        mention_stats(with_uppercase_symbols(scored_posts), "hour")
        .withColumn("lag_hours", F.explode(lags))
        .withColumn("period", period_number("recorded_time", HOUR) + F.col("lag_hours"))
    )
    returns = compute_consecutive_returns(trades, HOUR).filter("log_return IS NOT NULL")
    return (
        shifted_sentiment.join(returns, ["symbol", "period"])
        .groupBy("symbol", "lag_hours")
        .agg(
            F.count("*").alias("hours"),
            pearson("sentiment", "log_return").alias("correlation"),
        )
    )


def backtest_sentiment_strategy(
    trades: DataFrame, scored_posts: DataFrame, fee: float = 0.001
) -> DataFrame:
    """Backtest a sentiment-following strategy per symbol, reporting summed log returns.

    The strategy is long for the hour after a positive hour and short after a negative one. It trades
    only in hours that have a return, and pays `fee` on opening and on closing each position.
    """
    signals = mention_stats(with_uppercase_symbols(scored_posts), "hour").select(
        "symbol",
        (period_number("recorded_time", HOUR) + 1).alias("period"),
        F.signum("sentiment").alias("side"),
    )
    previous_hour_window = (
        Window.partitionBy("symbol").orderBy("period").rangeBetween(-1, -1)
    )
    position_count_sql = "count_if(side <> 0 AND NOT side <=> side_before)"
    return (
        compute_consecutive_returns(trades, HOUR)
        .filter("log_return IS NOT NULL")
        .join(signals, ["symbol", "period"], "left")
        .fillna(0, ["side"])
        .withColumn("side_before", F.max("side").over(previous_hour_window))
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("count_if(side <> 0) AS hours_invested"),
            F.expr("count_if(side * log_return > 0) AS hours_won"),
            F.expr(f"{position_count_sql} AS positions"),
            F.expr(
                f"sum(side * log_return) - {2 * fee!r}D * {position_count_sql} AS strategy_return"
            ),
            F.expr("sum(log_return) AS holding_return"),
        )
    )


def compute_market_breadth(trades: DataFrame, scored_posts: DataFrame) -> DataFrame:
    """Count rising, falling and unchanged symbols per traded hour, with market-wide mention totals."""
    breadth = (
        ohlcv(trades, "hour")
        .groupBy("recorded_time")
        .agg(
            F.expr("count_if(close > open) AS rising"),
            F.expr("count_if(close < open) AS falling"),
            F.expr("count_if(close = open) AS unchanged"),
        )
    )
    hourly_mentions = count_mentions(
        scored_posts, floor_time("recorded_time", HOUR).alias("recorded_time")
    )
    return breadth.join(hourly_mentions, "recorded_time", "left").fillna(0)


def fit_volume_mention_regression(trades: DataFrame, posts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(hourly volume) on ln(1 + hourly posts) per symbol."""
    log_volumes = trades.groupBy(
        "symbol", floor_time("trade_time", HOUR).alias("recorded_time")
    ).agg(F.ln(F.sum("quantity")).alias("y"))
    post_counts = (
        with_uppercase_symbols(posts)
        .groupBy("symbol", floor_time("recorded_time", HOUR).alias("recorded_time"))
        .count()
    )
    fitted_slope = slope("x", "y")
    return (
        log_volumes.join(post_counts, list(SERIES_KEY), "left")
        .withColumn("x", F.log1p(F.zeroifnull("count")))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("hours"),
            fitted_slope.alias("slope"),
            (F.avg("y") - fitted_slope * F.avg("x")).alias("intercept"),
            F.pow(pearson("x", "y"), 2).alias("r_squared"),
        )
    )


def with_last_trade(probes: DataFrame, trades: DataFrame, time_col: str) -> DataFrame:
    """As-of join the `price` and `trade_time` of the symbol's last trade at or before `time_col`.

    `probes` must have `symbol` and `seq` columns, and is read several times.
    """
    passthrough_cols = [
        name for name in probes.columns if name not in ("symbol", "seq", time_col)
    ]
    events = trades.selectExpr(
        "symbol",
        f"trade_time AS {time_col}",
        "false AS is_probe",
        "seq",
        "price AS traded_at",
    ).unionByName(
        probes.selectExpr(
            "symbol", time_col, "true AS is_probe", "seq", *passthrough_cols
        ),
        allowMissingColumns=True,
    )
    sort_key = f"CAST(unix_micros({time_col}) AS decimal(18)) * {1 << 64}BD + seq"
    last_trade_aggs = {
        "price": running_last("traded_at", sort_key),
        "trade_time": running_max(f"if(is_probe, NULL, {time_col})"),
    }
    return (
        with_running_aggregates(
            events, ["symbol"], [time_col, "is_probe", "seq"], **last_trade_aggs
        )
        .filter("is_probe")
        .select(*probes.columns, *last_trade_aggs)
    )


def join_posts_to_prices(posts: DataFrame, trades: DataFrame) -> DataFrame:
    """As-of join each post to its symbol's last trade, with nulls if it has not traded yet."""
    probes = materialize(deduplicate_posts(with_uppercase_symbols(posts), *SERIES_KEY))
    return with_last_trade(probes, trades, "recorded_time")


def compute_post_price_impact(
    scored_posts: DataFrame,
    trades: DataFrame,
    horizon_minutes: Iterable[int] = (5, 60, 1440),
) -> DataFrame:
    """Summarise price changes after posts, per symbol, post sentiment and horizon.

    A post is included for a horizon only if its symbol traded at or before the post and again
    within the horizon.
    """
    horizons = sorted(set(horizon_minutes))
    if not horizons or horizons[0] < 1:
        raise ValueError("horizons must be positive numbers of minutes")
    probes = (
        materialize(
            deduplicate_posts(
                with_uppercase_symbols(scored_posts), *SERIES_KEY, "sentiment"
            )
        )
        .withColumn("ahead", F.explode(F.lit([0, *horizons])))
        .selectExpr(
            "*",
            f"timestamp_micros(unix_micros(recorded_time) + ahead * {to_micros(MINUTE)}L) AS at",
        )
    )
    prices = (
        with_last_trade(probes, trades, "at")
        .filter("price IS NOT NULL AND (ahead = 0 OR trade_time > recorded_time)")
        .groupBy("seq", "symbol", "sentiment")
        .agg(
            *(
                F.expr(f"max(if(ahead = {m}, price, NULL)) AS price_{m}")
                for m in (0, *horizons)
            )
        )
    )
    end_prices_sql = ", ".join(
        f"struct({m} AS horizon_minutes, price_{m} AS end_price)" for m in horizons
    )
    return (
        prices.selectExpr(
            "symbol",
            "sentiment",
            "price_0 AS start_price",
            f"inline(array({end_prices_sql}))",
        )
        .filter("start_price IS NOT NULL AND end_price IS NOT NULL")
        .groupBy("symbol", "sentiment", "horizon_minutes")
        .agg(
            F.count("*").alias("tweet_count"),
            F.expr("count_if(end_price > start_price)").alias("rises"),
            F.expr("avg(end_price / start_price)").alias("mean_ratio"),
        )
    )


def trading_around_posts(
    posts: DataFrame, trades: DataFrame, window_size: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute trade count and volume over the `window_size` before and after each post.

    Time is split into blocks of length `window_size`, so any window is the suffix of one block plus
    the prefix of the next. Each post probes three blocks for these partial sums. Volumes are only
    added, which avoids the precision loss of subtracting two large running sums.
    """
    probes = (
        materialize(deduplicate_posts(with_uppercase_symbols(posts), *SERIES_KEY))
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .selectExpr(
            "*",
            f"timestamp_micros(unix_micros(recorded_time) + step * {to_micros(window_size)}L) AS at",
            "0 AS trades",
            "0D AS volume",
        )
    )
    events = probes.unionByName(
        trades.selectExpr(
            "symbol", "trade_time AS at", "seq", "1 AS trades", "quantity AS volume"
        ),
        allowMissingColumns=True,
    ).withColumn("block", period_number("at", window_size))
    measures = ("trades", "volume")
    # Probes sort before trades with the same timestamp, so those trades count as "after".
    events_with_sums = with_running_aggregates(
        events,
        ["symbol", "block"],
        ["at", "trades", "seq"],
        **{f"head_{name}": running_sum(name, "before") for name in measures},
        **{f"tail_{name}": running_sum(name, "after") for name in measures},
    )
    window_sum_exprs = (
        f"sum(CASE step WHEN {start_step} THEN tail_{name} WHEN {start_step + 1} THEN head_{name} END) "
        f"AS {name}_{side}"
        for side, start_step in (("before", -1), ("after", 0))
        for name in measures
    )
    return (
        events_with_sums.filter("trades = 0")
        .groupBy("seq", *SERIES_KEY)
        .agg(*map(F.expr, window_sum_exprs))
    )
