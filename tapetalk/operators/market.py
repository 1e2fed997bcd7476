"""Market statistics. All except `tick_bars` require trades with a positive price and quantity.

Where possible, trades are pre-aggregated into time buckets before applying window functions. When
individual trades must be ordered, `with_running_aggregates` splits skewed symbols across tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.grains import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    period_number,
    utc_date,
)
from tapetalk.functions.numbers import validate_count
from tapetalk.operators.candles import (
    SERIES_KEY,
    candle_series,
    ohlcv,
    partial_candles,
    roll_up,
)
from tapetalk.operators.ranking import top
from tapetalk.operators.running import running_max, running_sum, with_running_aggregates
from tapetalk.operators.skew import join_skewed_groups
from tapetalk.sources.scratch import materialize

TRADE_ORDER = ("trade_time", "seq")

# Log-scale histogram bins, each about 0.1% wide.
_PRICE_BIN = "floor(ln(price) * 1000)"


def hourly_vwap(trades: DataFrame) -> DataFrame:
    """Compute the hourly and cumulative intraday volume-weighted average price per symbol."""
    hourly = trades.groupBy(
        "symbol", floor_time("trade_time", HOUR).alias("recorded_time")
    ).agg(
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.expr("sum(price * quantity)").alias("turnover"),
    )
    day_window = Window.partitionBy("symbol", utc_date("recorded_time")).orderBy(
        "recorded_time"
    )
    return hourly.withColumns(
        {
            "vwap": F.expr("turnover / volume"),
            "day_vwap": F.sum("turnover").over(day_window)
            / F.sum("volume").over(day_window),
        }
    )


def rolling_ticker(trades: DataFrame, period: timedelta = DAY) -> DataFrame:
    """Compute a rolling candle over the trailing `period` at the end of each minute with trades.

    A sliding frame would rescan the whole period for each row. Instead, time is split into blocks
    of one period, so each window is a suffix of one block plus a prefix of the next, both of which
    are running aggregates. Each minute is therefore included in its own block and the next one.
    """
    if period < MINUTE or period % MINUTE:
        raise ValueError("the period must be a whole number of minutes")
    partials = (
        partial_candles(trades, MINUTE)
        .withColumn("carried", F.explode(F.lit([0, 1])))
        .withColumn("block", period_number("recorded_time", period) + F.col("carried"))
        .repartition("symbol", "block")
    )
    block_candles = roll_up(
        partials, ["symbol", "block", "carried", "recorded_time"]
    ).withColumn(
        "offset", F.expr(f"pmod(unix_micros(recorded_time), {to_micros(period)})")
    )
    block_window = Window.partitionBy("symbol", "block")
    prefix_frame = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_frame = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def agg_prefix(template: str, column: str) -> Column:
        return F.expr(template.format(f"if(carried = 0, {column}, NULL)")).over(
            prefix_frame
        )

    def agg_suffix(template: str, column: str) -> Column:
        return F.expr(template.format(f"if(carried = 1, {column}, NULL)")).over(
            suffix_frame
        )

    aggs = {
        "open": F.coalesce(
            agg_suffix("last({}, true)", "open"), agg_prefix("first({}, true)", "open")
        ),
        "high": F.greatest(
            agg_suffix("max({})", "high"), agg_prefix("max({})", "high")
        ),
        "low": F.least(agg_suffix("min({})", "low"), agg_prefix("min({})", "low")),
        "close": F.col("close"),
    }
    for column in ("volume", "trade_count"):
        aggs[column] = F.zeroifnull(agg_suffix("sum({})", column)) + agg_prefix(
            "sum({})", column
        )
    return (
        block_candles.withColumns(aggs)
        .filter("carried = 0")
        .selectExpr(*SERIES_KEY, *aggs, "close / open - 1 AS price_change")
    )


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Compute realized volatility per symbol and day.

    This is the square root of the sum of squared log returns between minutes with trades.
    """
    day_window = Window.partitionBy("symbol", "block").orderBy("recorded_time")
    return (
        candle_series(trades, MINUTE, block=DAY)
        .withColumn(
            "log_return", F.ln(F.col("close") / F.lag("close").over(day_window))
        )
        .groupBy("symbol", "block")
        .agg(
            F.count("log_return").alias("return_count"),
            F.expr("sqrt(sum(log_return * log_return))").alias("volatility"),
        )
        .selectExpr(
            "symbol",
            "date_from_unix_date(int(block)) AS day",
            "return_count",
            "volatility",
        )
    )


def max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, breaking ties by the earliest trade.

    Hourly highs and lows prune nearly all hours, so only the remaining trades are sorted.
    """
    with_hour = trades.withColumn("hour", period_number("trade_time", HOUR))
    candidates = join_skewed_groups(
        with_hour,
        materialize(_find_drawdown_candidate_hours(with_hour)),
        ["symbol", "hour"],
        "size",
    )
    prices = materialize(candidates.select("symbol", *TRADE_ORDER, "price").distinct())
    # Negate the timestamp so that the maximum is the earliest trade when prices tie.
    peak_key = "struct(price, -unix_micros(trade_time) AS earliness)"
    drawdowns = (
        with_running_aggregates(
            prices, ["symbol"], TRADE_ORDER, earlier_peak=running_max(peak_key)
        )
        .withColumn("peak", F.expr(f"greatest(earlier_peak, {peak_key})"))
        .withColumn("drawdown", F.expr("1 - price / peak.price"))
    )
    worst_drawdown = F.expr(
        "min(struct(-drawdown, trade_time, seq, drawdown, price, peak)) AS worst"
    )
    return (
        drawdowns.groupBy("symbol")
        .agg(worst_drawdown)
        .selectExpr(
            "symbol",
            "worst.drawdown",
            "worst.peak.price AS peak_price",
            "timestamp_micros(-worst.peak.earliness) AS peak_time",
            "worst.price AS trough_price",
            "worst.trade_time AS trough_time",
        )
    )


def _find_drawdown_candidate_hours(trades: DataFrame) -> DataFrame:
    """Find the hours that may contain a symbol's maximum drawdown trough or its preceding peak.

    An hour's drawdown is bounded below by the drop from the peak of earlier hours to its low, and
    bounded above by the drop from the greater of that peak and its own high.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    preceding_frame = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest_peak = F.expr("max(struct(high, -hour AS earliness, hour, size))")
    return (
        trades.groupBy("symbol", "hour")
        .agg(
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.count("*").alias("size"),
        )
        .withColumn("peak", earliest_peak.over(preceding_frame))
        .withColumn(
            "certain_fall",
            F.expr("max(greatest(1 - low / peak.high, 0))").over(full_frame),
        )
        .filter("1 - low / greatest(peak.high, high) >= certain_fall")
        .selectExpr(
            "symbol", "inline(array(struct(hour, size), struct(peak.hour, peak.size)))"
        )
        .distinct()
    )


def tick_bars(trades: DataFrame, trades_per_bar: int = 100) -> DataFrame:
    """Aggregate each symbol's trades into candles of `trades_per_bar` trades, numbered from 1."""
    validate_count(trades_per_bar, "trades_per_bar", minimum=1)
    ticks = trades.select("symbol", *TRADE_ORDER, "price", "quantity")
    return (
        with_running_aggregates(
            ticks, ["symbol"], TRADE_ORDER, position=running_sum("1")
        )
        .groupBy("symbol", F.expr(f"position div {trades_per_bar} + 1").alias("bar_no"))
        .agg(
            F.min("trade_time").alias("start_time"),
            F.max("trade_time").alias("end_time"),
            F.count("*").alias("trade_count"),
            F.min_by("price", "position").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "position").alias("close"),
            F.sum("quantity").alias("volume"),
        )
    )


def daily_top_movers(trades: DataFrame, posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, with their post counts for that day."""
    price_changes = (
        ohlcv(trades, "day")
        .filter("close <> open")
        .withColumn("day", utc_date("recorded_time"))
        .selectExpr(
            "day",
            "if(close > open, 'gainer', 'loser') AS side",
            "symbol",
            "open",
            "close",
            "close / open - 1 AS price_change",
        )
    )
    top_movers = top(
        price_changes,
        [F.abs("price_change").desc(), F.asc("symbol")],
        limit,
        ["day", "side"],
    )
    post_counts = posts.groupBy(
        F.upper("symbol").alias("symbol"), utc_date("recorded_time").alias("day")
    ).agg(F.count("*").alias("tweet_count"))
    return (
        top_movers.join(post_counts, ["symbol", "day"], "left")
        .fillna(0, ["tweet_count"])
        .select(
            "day",
            "side",
            "rank",
            "symbol",
            "open",
            "close",
            "price_change",
            "tweet_count",
        )
    )


def compute_volume_profile(trades: DataFrame, band_ratio: float = 1.005) -> DataFrame:
    """Compute each symbol's daily volume by price band, each `band_ratio` times the one below.

    `busiest` flags the day's highest-volume band (point of control), or the lowest one on a tie.
    """
    if band_ratio <= 1:
        raise ValueError("each band must be more than 1 times the one below")
    level = F.expr(f"floor(ln(price) / ln({band_ratio!r}D)) AS level")
    day_window = Window.partitionBy("symbol", "day")
    return (
        trades.groupBy("symbol", utc_date("trade_time").alias("day"), level)
        .agg(F.count("*").alias("trade_count"), F.sum("quantity").alias("volume"))
        .withColumn("share", F.col("volume") / F.sum("volume").over(day_window))
        # Round so that floating-point summation order does not affect tie-breaking.
        .withColumn(
            "place",
            F.row_number().over(
                day_window.orderBy(F.round("share", 9).desc(), "level")
            ),
        )
        .selectExpr(
            "symbol",
            "day",
            f"pow({band_ratio!r}D, level) AS price_from",
            f"pow({band_ratio!r}D, level + 1) AS price_to",
            "trade_count",
            "volume",
            "share",
            "place = 1 AS busiest",
        )
    )


def find_price_outliers(
    trades: DataFrame,
    min_ratio: float = 0.9,
    max_ratio: float = 1.1,
    min_trades: int = 5,
) -> DataFrame:
    """Find trades outside `min_ratio` to `max_ratio` times the symbol's exact hourly median price.

    Spark's `median` buffers all of a group's values in one task. Instead, a histogram first gives
    lower and upper bounds for each median. A second scan keeps only the trades within those bounds
    and the potential outliers, so most trades are never sorted.
    """
    key = ["symbol", "hour"]
    with_hour = trades.withColumn("hour", period_number("trade_time", HOUR))

    def outlier_sql(price: str, lower_bound: str, upper_bound: str) -> str:
        return f"({price} < {min_ratio!r}D * {upper_bound} OR {price} > {max_ratio!r}D * {lower_bound})"

    median_bounds = _compute_median_bounds(with_hour, key).filter(
        f"total >= {min_trades:d} "
        f"AND ({outlier_sql('low', 'floor', 'ceiling')} OR {outlier_sql('high', 'floor', 'ceiling')})"
    )
    in_bounds = "price BETWEEN floor AND ceiling"
    candidates = materialize(
        join_skewed_groups(with_hour, materialize(median_bounds), key, "total")
        .filter(f"{in_bounds} OR {outlier_sql('price', 'floor', 'ceiling')}")
        .selectExpr(
            *key,
            "seq",
            "trade_time",
            "price",
            "total",
            "cheaper",
            f"{in_bounds} AS inside",
        )
    )
    price_counts = (
        candidates.filter("inside").groupBy(*key, "total", "cheaper", "price").count()
    )
    medians = (
        with_running_aggregates(
            materialize(price_counts), key, ["price"], ahead=running_sum("count")
        )
        .filter(_contains_median_sql("cheaper + ahead"))
        .groupBy(*key)
        .agg(F.expr("min(price) / 2 + max(price) / 2 AS median_price"))
    )
    return (
        candidates.join(medians, key)
        .filter(outlier_sql("price", "median_price", "median_price"))
        .select("seq", "symbol", "trade_time", "price", "median_price")
        .distinct()
    )


def _compute_median_bounds(trades: DataFrame, key: list[str]) -> DataFrame:
    """Compute `floor` and `ceiling` bounds on each group's median price.

    `cheaper` is the number of trades priced below `floor`.
    """
    bin_window = Window.partitionBy(*key).orderBy("bin")
    full_frame = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        trades.groupBy(*key, F.expr(_PRICE_BIN).alias("bin"))
        .agg(
            *map(
                F.expr, ["count(*) AS count", "min(price) AS low", "max(price) AS high"]
            )
        )
        .withColumns(
            {
                "ahead": F.sum("count").over(bin_window) - F.col("count"),
                "total": F.sum("count").over(full_frame),
            }
        )
        .withColumn("middle", F.expr(_contains_median_sql("ahead")))
        .groupBy(*key, "total")
        .agg(
            F.expr("min(if(middle, low, NULL)) AS floor"),
            F.expr("max(if(middle, high, NULL)) AS ceiling"),
            F.expr("min(if(middle, ahead, NULL)) AS cheaper"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
        )
    )


def _contains_median_sql(offset: str) -> str:
    """Build SQL testing if the `count` rows after `offset` include a median position of `total`."""
    return f"2 * ({offset}) <= total AND 2 * ({offset} + count) >= total"
