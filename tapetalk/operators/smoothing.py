"""Exponential moving averages (EMAs) over full histories, computed block by block.

The recurrence `average = keep * previous + (1 - keep) * value` is linear, so each block's EMA can be
computed independently from zero. The true initial average is added afterwards, decayed by `keep`
per row. Only one summary per block has to be processed sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.sources.scratch import materialize

# Maximum scale factor applied to later rows in a block, well below the overflow limit of a double.
_MAX_SCALE = 1e150


@dataclass(frozen=True)
class ExponentialAverage:
    """An EMA of the column `source` with smoothing factor `weight`."""

    source: str
    weight: float

    def __post_init__(self) -> None:
        if not 0 < self.weight < 1:
            raise ValueError("an exponential average needs more than one period")

    @property
    def keep(self) -> float:
        """The decay factor applied to the previous average."""
        return 1 - self.weight


def max_rows_per_block(averages: Mapping[str, ExponentialAverage]) -> int:
    """Return the largest block size that keeps every EMA's scale factor within `_MAX_SCALE`."""
    return min(
        int(math.log(_MAX_SCALE) / -math.log(ema.keep)) for ema in averages.values()
    )


def with_exponential_averages(
    series: DataFrame, averages: Mapping[str, ExponentialAverage]
) -> DataFrame:
    """Add the named EMA columns per symbol, each seeded with the symbol's first value.

    `series` must have one row per `symbol` and `recorded_time`, and a `block` column that increases
    with time. Each block may hold at most `max_rows_per_block` rows.
    """
    block_window = Window.partitionBy("symbol", "block").orderBy("recorded_time")
    zero_seeded_emas = {
        name: F.expr(f"{ema.weight!r}D * pow({ema.keep!r}D, step)")
        * F.expr(f"sum({ema.source} * pow({ema.keep!r}D, -step))").over(block_window)
        for name, ema in averages.items()
    }
    partial_averages = materialize(
        series.withColumn("step", F.row_number().over(block_window)).withColumns(
            zero_seeded_emas
        )
    )
    ema_exprs = (
        f"if(opens_history AND step = 1, {ema.source}, "
        f"{name} + pow({ema.keep!r}D, step) * start_{name}) AS {name}"
        for name, ema in averages.items()
    )
    initial_averages = _compute_block_initial_averages(partial_averages, averages)
    return partial_averages.join(initial_averages, ["symbol", "block"]).selectExpr(
        *series.columns, *ema_exprs
    )


def _compute_block_initial_averages(
    partial_averages: DataFrame, averages: Mapping[str, ExponentialAverage]
) -> DataFrame:
    """Compute the value of each EMA immediately before each block."""
    summaries = partial_averages.groupBy("symbol", "block").agg(
        F.max("step").alias("steps"),
        *(F.max_by(name, "step").alias(f"end_{name}") for name in averages),
        *(
            F.min_by(ema.source, "step").alias(f"first_{name}")
            for name, ema in averages.items()
        ),
    )
    # The array has one element per block: a few hundred per symbol for each year of minute data.
    histories = summaries.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(*summaries.columns[1:]))).alias("blocks")
    )
    prefix_scan_exprs = (
        f"aggregate(blocks, array(blocks[0].first_{name}), (starts, b) -> array_append(starts, "
        f"b.end_{name} + pow({ema.keep!r}D, b.steps) * element_at(starts, -1))) AS starts_{name}"
        for name, ema in averages.items()
    )
    return (
        histories.selectExpr("symbol", "blocks.block AS numbers", *prefix_scan_exprs)
        .selectExpr("*", "posexplode(numbers) AS (position, block)")
        .selectExpr(
            "symbol",
            "block",
            "position = 0 AS opens_history",
            *(f"starts_{name}[position] AS start_{name}" for name in averages),
        )
    )
