"""Open, high, low, close and volume (OHLCV) candles.

Trades are ordered by time, then by `seq`. Archive lines have no `seq`, so trades without that
column are ordered by time, then by price. Each candle stores the sort keys of its first and last
trade. This makes `fold_candles` associative and commutative, so the same logic can merge late
trades, combine batches and compact tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.grains import (
    DAY,
    FIXED_WIDTHS,
    GRAINS,
    MINUTE,
    explode_grains,
    bucket_start,
    validate_grains,
    explode_buckets,
    floor_time,
    local_day_start,
    period_number,
    period_start,
)
from tapetalk.functions.numbers import finite_test, double_to_sortable_long
from tapetalk.schemas import OHLCV, ROLLUP_KEY

SERIES_KEY = ("symbol", "recorded_time")

# A year has fewer than 2**35 milliseconds, which leaves this many bits of a long for `seq`.
_HIGH_SEQ_BITS = 28

_UNORDERED_AGGREGATES = (
    "max(price) AS high",
    "min(price) AS low",
    "sum(quantity) AS volume",
    "count(*) AS trade_count",
)
_OPEN_CLOSE_COLUMNS = {
    "opening": ("open", "open_ms", "open_seq"),
    "closing": ("close", "close_ms", "close_seq"),
}
# Merges take the open with the minimum sort key and the close with the maximum sort key.
_OPEN_SORT_KEY = f"struct(NOT {finite_test('open')}, open_ms, open_seq, open)"
_CLOSE_SORT_KEY = f"struct({finite_test('close')}, close_ms, close_seq, close)"
_OPTIONAL_COLUMNS = ("open_ms", "open_seq", "close_ms", "close_seq", "trade_count")


def fold_candles(
    candles: DataFrame,
    key: Sequence[str] = ROLLUP_KEY,
    counts: Sequence[str] = ("trade_count",),
) -> DataFrame:
    """Merge candles that share `key` and sum their `counts` columns.

    Finite values take precedence over null or non-finite ones, and a single candle is returned
    unchanged. Imported candles may lack the sort keys of their first and last trade. Nulls sort
    first, so these candles are treated as older: on a tie they supply the open but not the close.
    """
    aggregates = [
        f"min({_OPEN_SORT_KEY}) AS opening",
        f"max({_CLOSE_SORT_KEY}) AS closing",
        *(
            f"coalesce({func}(if({finite_test(name)}, {name}, NULL)), {func}({name})) AS {name}"
            for name, func in {"high": "max", "low": "min", "volume": "sum"}.items()
        ),
        *(f"sum({name}) AS {name}" for name in counts),
    ]
    open_close = [
        f"{side}.{name}"
        for side, names in _OPEN_CLOSE_COLUMNS.items()
        for name in names
    ]
    merged = candles.groupBy(*key).agg(*map(F.expr, aggregates))
    return merged.selectExpr(*key, "high", "low", "volume", *open_close, *counts)


def partial_candles(
    trades: DataFrame, width: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate trades into partial candles per symbol, `by` and period of at most a day.

    This is the only step that processes every trade, so it must be a hash aggregate, and ordering
    by a struct would force a sort aggregate. Instead, the offset within the period and the low bits
    of `seq` are packed into one long. The high bits of `seq`, which rarely differ, are added to the
    grouping key. If there is no `seq` column, a sortable encoding of the price is used.
    """
    if width > DAY:
        raise ValueError("trades are first reduced to periods of at most a day")
    bucket = floor_time("trade_time", width).alias("recorded_time")
    if "seq" not in trades.columns:
        trades = trades.withColumn("seq", double_to_sortable_long("price"))

    width_ms = width // timedelta(milliseconds=1)
    low_bits = 63 - width_ms.bit_length()
    low_mask = (1 << low_bits) - 1
    sort_key = f"shiftleft(pmod(unix_millis(trade_time), {width_ms}), {low_bits}) + (seq & {low_mask})"
    aggregates = (
        "min_by(price, place) AS open",
        "max_by(price, place) AS close",
        "min(place) AS open_place",
        "max(place) AS close_place",
        *_UNORDERED_AGGREGATES,
    )
    grouped = (
        trades.selectExpr(
            "*", f"{sort_key} AS place", f"shiftright(seq, {low_bits}) AS seq_high"
        )
        .groupBy(*by, "symbol", bucket, "seq_high")
        .agg(*map(F.expr, aggregates))
    )
    unpacked_keys = [
        expr
        for side in ("open", "close")
        for expr in (
            f"unix_millis(recorded_time) + shiftright({side}_place, {low_bits}) AS {side}_ms",
            f"shiftleft(seq_high, {low_bits}) + ({side}_place & {low_mask}) AS {side}_seq",
        )
    ]
    return grouped.selectExpr(*by, *SERIES_KEY, *OHLCV, "trade_count", *unpacked_keys)


def roll_up(partials: DataFrame, key: Sequence[str] = ROLLUP_KEY) -> DataFrame:
    """Aggregate the output of a single `partial_candles` call into buckets of up to a year.

    Equivalent to `fold_candles`, but runs as a hash aggregate. This relies on the partials having
    only finite values, and on those that end in the same millisecond differing in the high bits
    of `seq`.
    """
    open_key, close_key = (
        f"shiftleft({side}_ms - unix_millis(recorded_time), {_HIGH_SEQ_BITS}) "
        f"+ shiftright({side}_seq, {64 - _HIGH_SEQ_BITS})"
        for side in ("open", "close")
    )
    aggregates = (
        *(
            f"min_by({name}, {open_key}) AS {name}"
            for name in _OPEN_CLOSE_COLUMNS["opening"]
        ),
        *(
            f"max_by({name}, {close_key}) AS {name}"
            for name in _OPEN_CLOSE_COLUMNS["closing"]
        ),
        "max(high) AS high",
        "min(low) AS low",
        "sum(volume) AS volume",
        "sum(trade_count) AS trade_count",
    )
    return partials.groupBy(*key).agg(*map(F.expr, aggregates))


def ohlcv(trades: DataFrame, grain: str) -> DataFrame:
    """Build one candle per symbol and `grain` bucket that contains trades."""
    partials = partial_candles(trades, FIXED_WIDTHS.get(grain, DAY))
    if grain not in FIXED_WIDTHS:
        partials = partials.withColumn(
            "recorded_time", bucket_start("recorded_time", grain)
        )
    return roll_up(partials, SERIES_KEY).withColumn("frequency", F.lit(grain))


def ohlcv_all_grains(
    trades: DataFrame, grains: Iterable[str] = GRAINS, by: Sequence[str] = ()
) -> DataFrame:
    """Build candles at each of `grains`, with `by` as additional grouping columns.

    Trades are scanned once and pre-aggregated to the finest grain, then exploded to every grain.
    """
    grains = validate_grains(grains)
    partials = partial_candles(trades, FIXED_WIDTHS.get(grains[0], DAY), by)
    return roll_up(explode_grains(partials, grains), [*by, *ROLLUP_KEY])


def candle_series(
    trades: DataFrame, width: timedelta, block: timedelta | None = None
) -> DataFrame:
    """Build candles of `width`, pre-partitioned for per-symbol window functions.

    If `block` is given, partition by symbol and a `block` column that indexes periods of that
    length. In both cases, window size is bounded by the time range rather than the trade count.
    """
    partials = partial_candles(trades, width)
    partition_cols = ["symbol"]
    if block is not None:
        partials = partials.withColumn("block", period_number("recorded_time", block))
        partition_cols.append("block")
    return roll_up(
        partials.repartition(*partition_cols), [*partition_cols, "recorded_time"]
    )


def union_rollups(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union rollups by column name, filling missing columns with null."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def merge_candles(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge `new` candles into `stored` using the `fold_candles` rules, without reading trades.

    Each side has one row per key, so a join is enough and avoids reshuffling newly built candles.
    """
    merge_rules = {
        "high": "greatest({}, {})",
        "low": "least({}, {})",
        "volume": "{} + {}",
    }

    def pack_values(candles: DataFrame, side: str) -> DataFrame:
        missing_cols = (
            name for name in _OPTIONAL_COLUMNS if name not in candles.columns
        )
        fields = f"{_OPEN_SORT_KEY} AS opening, {_CLOSE_SORT_KEY} AS closing, {', '.join(merge_rules)}, trade_count"
        aligned = candles.selectExpr(
            "*", *(f"bigint(NULL) AS {name}" for name in missing_cols)
        )
        return aligned.selectExpr(*ROLLUP_KEY, f"struct({fields}) AS {side}")

    def build_merge_expr(name: str, rule: str) -> str:
        a, b = f"stored.{name}", f"new.{name}"
        finite_value = f"if({finite_test(a)}, {a}, {b})"
        merged_value = f"coalesce({rule.format(a, b)}, {a}, {b})"
        return f"if({finite_test(a)} = {finite_test(b)}, {merged_value}, {finite_value}) AS {name}"

    joined = pack_values(stored, "stored").join(
        pack_values(new, "new"), list(ROLLUP_KEY), "full"
    )
    return joined.selectExpr(
        *ROLLUP_KEY,
        *(build_merge_expr(name, rule) for name, rule in merge_rules.items()),
        *(
            f"least(stored.opening, new.opening).{name} AS {name}"
            for name in _OPEN_CLOSE_COLUMNS["opening"]
        ),
        *(
            f"greatest(stored.closing, new.closing).{name} AS {name}"
            for name in _OPEN_CLOSE_COLUMNS["closing"]
        ),
        build_merge_expr("trade_count", "{} + {}"),
    )


def interval_candles(
    trades: DataFrame, intervals: Mapping[str, timedelta], time_zones: Mapping[str, str]
) -> DataFrame:
    """Build candles for named epoch-aligned `intervals` and calendar days in named `time_zones`."""
    for name, width in intervals.items():
        if width < MINUTE or width % MINUTE:
            raise ValueError(f"the interval {name} must be a whole number of minutes")
    buckets = {
        name: floor_time("recorded_time", width) for name, width in intervals.items()
    }
    buckets |= {
        name: local_day_start("recorded_time", zone)
        for name, zone in time_zones.items()
    }
    return roll_up(explode_buckets(partial_candles(trades, MINUTE), buckets))


def gap_filled_candles(trades: DataFrame, width: timedelta) -> DataFrame:
    """Build candles per symbol, forward-filling gaps with the last close and setting `filled`."""
    symbol_window = Window.partitionBy("symbol").orderBy("recorded_time")
    all_periods = (
        candle_series(trades, width)
        .withColumn("traded", period_number("recorded_time", width))
        .withColumn(
            "until", F.coalesce(F.lead("traded").over(symbol_window) - 1, "traded")
        )
        .withColumn("period", F.explode(F.sequence("traded", "until")))
        .withColumn("recorded_time", period_start("period", width))
    )
    return all_periods.selectExpr(
        *SERIES_KEY,
        *(
            f"if(period > traded, close, {name}) AS {name}"
            for name in ("open", "high", "low")
        ),
        "close",
        "if(period > traded, 0D, volume) AS volume",
        "period > traded AS filled",
    )
