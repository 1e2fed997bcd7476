"""Technical indicators over each symbol's closes. Input trades must have positive amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tapetalk.functions.grains import DAY, HOUR, MINUTE, floor_time
from tapetalk.functions.numbers import validate_count
from tapetalk.operators.candles import SERIES_KEY, candle_series
from tapetalk.operators.smoothing import (
    ExponentialAverage,
    max_rows_per_block,
    with_exponential_averages,
)
from tapetalk.sources.scratch import materialize

_PIVOT_SCHEMA = "struct<kind: string, price: double, recorded_time: timestamp, confirmed_time: timestamp>"
_EMPTY_PIVOTS = f"CAST(array() AS array<{_PIVOT_SCHEMA}>) AS turns"
_INITIAL_SWING_STATE = (
    f"struct(true AS rising, 0D AS price, timestamp(NULL) AS time, {_EMPTY_PIVOTS})"
)


def moving_average_bands(
    trades: DataFrame, periods: int = 20, num_stddevs: float = 2
) -> DataFrame:
    """Compute the moving average and Bollinger Bands over the last `periods` hourly closes."""
    rolling_window = _symbol_window().rowsBetween(
        1 - validate_count(periods, "periods", minimum=1), 0
    )
    is_full_window = F.count("*").over(rolling_window) == periods
    mean = F.when(is_full_window, F.avg("close").over(rolling_window))
    band_offset = num_stddevs * F.stddev_pop("close").over(rolling_window)
    return candle_series(trades, HOUR).select(
        *SERIES_KEY,
        "close",
        mean.alias("moving_average"),
        (mean + band_offset).alias("upper_band"),
        (mean - band_offset).alias("lower_band"),
    )


def macd(
    trades: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line from minute closes."""
    if len({fast, slow, signal}) < 3:
        raise ValueError("the fast, slow and signal periods must all differ")
    averages = {
        name: ExponentialAverage("close", 2 / (periods + 1))
        for name, periods in {
            "ema_fast": fast,
            "ema_slow": slow,
            "ema_signal": signal,
        }.items()
    }
    closes = candle_series(trades, MINUTE, block=max_rows_per_block(averages) * MINUTE)

    # By partial fractions, the m-period EMA of an n-period EMA is a fixed linear combination of the
    # two individual EMAs. This gives the signal line without a second pass over the history.
    def build_nested_ema(name: str, periods: int) -> str:
        return (
            f"({name} + {(signal - 1) / (periods - signal)!r}D * ({name} - ema_signal))"
        )

    return with_exponential_averages(
        closes.select(*SERIES_KEY, "block", "close"), averages
    ).selectExpr(
        *SERIES_KEY,
        "close",
        "ema_fast",
        "ema_slow",
        "ema_fast - ema_slow AS macd",
        f"{build_nested_ema('ema_fast', fast)} - {build_nested_ema('ema_slow', slow)} AS signal",
    )


def relative_strength_index(trades: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's RSI (0 to 100) over hourly closes; null until `periods` changes exist."""
    validate_count(periods, "periods", minimum=2)
    averages = {
        f"average_{side}": ExponentialAverage(side, 1 / periods)
        for side in ("gain", "loss")
    }
    unbounded_window = _symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = candle_series(trades, HOUR).select(
        *SERIES_KEY,
        "close",
        (F.row_number().over(_symbol_window()) - 1).alias("moves"),
        (F.col("close") - F.lag("close").over(_symbol_window())).alias("change"),
    )
    # Seed each EMA with the simple mean over the first `periods` changes. Using that mean as the
    # input for every warm-up row holds the EMA at exactly the seed value.
    is_warmup = F.col("moves") <= periods
    magnitudes = {
        "gain": F.expr("greatest(change, 0D)"),
        "loss": F.expr("greatest(-change, 0D)"),
    }
    inputs = {
        side: F.when(
            is_warmup,
            F.sum(F.when(is_warmup, magnitude)).over(unbounded_window) / periods,
        ).otherwise(magnitude)
        for side, magnitude in magnitudes.items()
    }
    series = changes.withColumns(
        inputs | {"block": F.expr(f"moves div {max_rows_per_block(averages)}")}
    )
    rsi_expr = (
        "coalesce(try_divide(100 * average_gain, average_gain + average_loss), 50D)"
    )
    return with_exponential_averages(series, averages).selectExpr(
        *SERIES_KEY, "close", f"if(moves >= {periods}, {rsi_expr}, NULL) AS rsi"
    )


def price_swings(
    trades: DataFrame, fall_ratio: float = 0.95, rise_ratio: float = 1.05
) -> DataFrame:
    """Find the pivots (peaks and troughs) in each symbol's minute closes.

    A peak is confirmed by a close of at most `fall_ratio` times its price, and a trough by a close
    of at least `rise_ratio` times its price.

    Each pivot depends on the previous one, but days are still processed in parallel. If a period's
    price range is too narrow to contain a reversal, its high and low alone produce the same final
    state. Each day is therefore downsampled to a few points (`outline`). A sequential pass over a
    symbol's downsampled days gives each day's initial state, from which that day's exact pivots
    are computed independently.
    """
    if not 0 < fall_ratio < 1 < rise_ratio:
        raise ValueError("fall must lie between 0 and 1, and rise above 1")
    pivot_expr = """struct(if(swing.rising, 'peak', 'trough') AS kind, swing.price AS price,
                     swing.time AS recorded_time, now.time AS confirmed_time)"""
    update_state = f"""(swing, now) -> CASE
        WHEN if(swing.rising, now.close > swing.price, now.close < swing.price)
        THEN struct(swing.rising AS rising, now.close AS price, now.time AS time,
                    swing.turns AS turns)
        WHEN if(swing.rising, now.close <= {fall_ratio!r}D * swing.price,
                              now.close >= {rise_ratio!r}D * swing.price)
        THEN struct(NOT swing.rising AS rising, now.close AS price, now.time AS time,
                    array_append(swing.turns, {pivot_expr}) AS turns)
        ELSE swing END"""
    clear_pivots = f"""swing -> struct(
        swing.rising AS rising, swing.price AS price, swing.time AS time, {_EMPTY_PIVOTS})"""
    prefix_scan = f"""aggregate(days, array({_INITIAL_SWING_STATE}), (starts, day) -> array_append(
        starts, aggregate(day.outline, element_at(starts, -1), {update_state}, {clear_pivots})))"""

    daily_summaries = materialize(
        _summarise_daily_extrema(trades, fall_ratio, rise_ratio)
    )
    initial_states = (
        daily_summaries.groupBy("symbol")
        .agg(F.expr("sort_array(collect_list(struct(block, outline))) AS days"))
        .selectExpr(
            "symbol", "days.block", f"slice({prefix_scan}, 1, size(days)) AS start"
        )
        .selectExpr("symbol", "inline(arrays_zip(block, start))")
    )
    return (
        daily_summaries.join(initial_states, ["symbol", "block"])
        .selectExpr("symbol", f"inline(aggregate(closes, start, {update_state}).turns)")
        .withColumn("swing_no", F.row_number().over(_symbol_window()).cast("long"))
        .select(
            "symbol", "swing_no", "kind", "price", "recorded_time", "confirmed_time"
        )
    )


def _summarise_daily_extrema(
    trades: DataFrame, fall_ratio: float, rise_ratio: float
) -> DataFrame:
    """Collect the minute `closes` and a downsampled series (`outline`) per symbol and day.

    A day whose price range is too narrow for a reversal is reduced to its high and low. Otherwise,
    the same rule is applied per hour, and only hours with a wide enough range keep all closes.
    """

    def downsample(grouped: GroupedData) -> DataFrame:
        array_aggs = (
            f"sort_array(flatten(collect_list({name}))) AS {name}"
            for name in ("closes", "outline")
        )
        extrema = (
            f"closes[array_position(closes.close, {name}) - 1]"
            for name in ("low", "high")
        )
        is_narrow_range = (
            f"low > {fall_ratio!r}D * high AND high < {rise_ratio!r}D * low"
        )
        merged = grouped.agg(
            *map(F.expr, [*array_aggs, "min(low) AS low", "max(high) AS high"])
        )
        downsample_expr = (
            f"if({is_narrow_range}, sort_array(array({', '.join(extrema)})), outline)"
        )
        return merged.withColumn("outline", F.expr(downsample_expr))

    point = F.expr("array(struct(recorded_time AS time, close))")
    minutes = candle_series(trades, MINUTE, block=DAY).withColumns(
        {
            "closes": point,
            "outline": point,
            "low": F.col("close"),
            "high": F.col("close"),
        }
    )
    hours = downsample(
        minutes.groupBy("symbol", "block", floor_time("recorded_time", HOUR))
    )
    return downsample(hours.groupBy("symbol", "block"))


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("recorded_time")
