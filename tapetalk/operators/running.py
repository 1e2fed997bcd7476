"""Running aggregates over groups that are too large for one task.

A window partitioned by symbol sends all of a hot symbol's trades to one task. To avoid this skew,
rows are range-partitioned on the sort order into slices of similar size, using sampled quantiles.
The window runs within each slice, and the result is combined with the aggregates of the group's
other slices, taken from a summary with one row per group and slice. Sampling only determines the
slice boundaries: every row is processed, and the results are exact.

A row's slice depends only on its values, so task retries are deterministic.
The input is read three times. Pass a plain scan, or materialize it first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapetalk.sources.scratch import estimate_size_bytes, materialize

# Minimum target number of rows per slice.
ROWS_PER_SLICE_SETTING = "spark.tapetalk.minRowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 8
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16
_SKETCH_TASKS = 32

# A low estimate, used only to skip sampling for inputs that fit in a single slice.
_STORED_BYTES_PER_ROW = 8

Span = Literal["before", "after"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression `value` over the rows strictly before or after a row.

    `combine` merges the partial aggregate within the row's slice with that of the other slices.
    """

    value: str
    span: Span
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    place: str | None = None

    def of_slice(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression for a whole slice, without assuming its rows are sorted."""
        if not self.depends_on_order:
            return self.aggregate(F.expr(self.value))
        sort_key = self.place or f"struct({', '.join(order)})"
        return F.expr(
            f"max_by({self.value}, if(({self.value}) IS NULL, NULL, {sort_key}))"
        )


def running_sum(value: str, span: Span = "before") -> RunningAggregate:
    """Define a running sum of `value` over `span`, which is 0 if there are no values."""
    return RunningAggregate(
        value, span, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: str, span: Span = "before") -> RunningAggregate:
    """Define a running maximum of `value` over `span`, which is null if there are no values."""
    return RunningAggregate(value, span, F.max, F.greatest)


def running_last(value: str, sort_key: str | None = None) -> RunningAggregate:
    """Define an aggregate that returns the last non-null `value` before the current row.

    `sort_key` is a numeric expression that matches the window order for rows with a non-null value.
    It lets Spark summarise slices with a hash aggregate; a struct of the order columns forces a sort.
    """
    last_non_null = partial(F.last, ignorenulls=True)
    return RunningAggregate(
        value,
        "before",
        last_non_null,
        F.coalesce,
        depends_on_order=True,
        place=sort_key,
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by `key` in ascending `order`. Both must be non-null."""
    sliced, slice_cols = _with_slices(df, order)
    # Partition by the slice columns first, so the window sort can compare most rows by one number.
    partition_cols = [*slice_cols, *key]
    result = sliced.withColumns(
        {
            f"_near_{name}": agg.aggregate(F.expr(agg.value)).over(
                _build_window_spec(partition_cols, order, agg)
            )
            for name, agg in aggregates.items()
        }
    )
    if slice_cols:
        summaries = sliced.groupBy(*partition_cols).agg(
            *(agg.of_slice(order).alias(name) for name, agg in aggregates.items())
        )
        cross_slice_aggs = (
            agg.aggregate(F.col(name))
            .over(_build_window_spec(key, slice_cols, agg))
            .alias(f"_far_{name}")
            for name, agg in aggregates.items()
        )
        # The window already partitioned and sorted the rows by the join key, so they are not reshuffled.
        result = result.join(
            summaries.select(*partition_cols, *cross_slice_aggs), partition_cols, "left"
        )
    else:
        result = result.withColumns(
            {f"_far_{name}": F.lit(None) for name in aggregates}
        )
    combined = {
        name: agg.combine(F.col(f"_near_{name}"), F.col(f"_far_{name}"))
        for name, agg in aggregates.items()
    }
    return result.withColumns(combined).selectExpr(*df.columns, *aggregates)


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], agg: RunningAggregate
) -> WindowSpec:
    # Spark evaluates an expanding frame in one pass, but rescans a shrinking frame for every row,
    # so "after" is implemented as "before" with the sort order reversed.
    direction = F.desc if agg.span == "after" else F.asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_slices(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add slice key columns that sort consistently with `order`; none if one slice is enough.

    The first order column is split at its quantiles. A hot value that spans several slices, such as
    the timestamp of a sharp burst, is isolated and split again by the next column, and so on.
    """
    column_types = dict(df.dtypes)
    slice_cols, is_hot = [], F.lit(True)
    for name in order:
        numeric_col, slice_col, exact_col = (
            f"_{prefix}_{name}" for prefix in ("number", "slice", "exact")
        )
        df = df.withColumn(
            numeric_col,
            F.when(is_hot, _as_number(name, column_types[name])).otherwise(0),
        )
        boundary_counts = Counter(
            _compute_slice_boundaries(df.filter(is_hot), numeric_col)
        )
        if not boundary_counts:
            return df, slice_cols
        hot_values = [value for value, count in boundary_counts.items() if count > 1]
        hot_upper_bounds = (math.nextafter(value, math.inf) for value in hot_values)
        splits = sorted({-math.inf, *boundary_counts, *hot_upper_bounds, math.inf})
        df = Bucketizer(
            splits=splits, inputCol=numeric_col, outputCol=slice_col
        ).transform(df)
        if not hot_values:
            return df, [*slice_cols, slice_col]
        is_hot &= F.col(numeric_col).isin(hot_values)
        placeholder = F.lit(0).cast(column_types[name])
        df = df.withColumn(
            exact_col, F.when(is_hot, F.col(name)).otherwise(placeholder)
        )
        slice_cols += [slice_col, exact_col]

    # The remaining hot rows tie on every order column, so their order is arbitrary. Salt them
    # randomly, and materialize them so that every later read sees the same salt.
    salt = F.floor(F.rand(0) * max(boundary_counts.values()))
    salted_rows = materialize(df.filter(is_hot).withColumn("_salt", salt))
    non_hot_rows = df.filter(~is_hot).withColumn("_salt", F.lit(0))
    return non_hot_rows.unionByName(salted_rows), [*slice_cols, "_salt"]


def _as_number(column_name: str, column_type: str) -> Column:
    """Convert a column to a double using a monotonically non-decreasing mapping."""
    conversions = {
        "timestamp": f"unix_micros({column_name})",
        # Strings sort bytewise, and a double can represent a six-byte prefix exactly.
        "string": f"conv(hex(rpad(binary({column_name}), 6)), 16, 10)",
    }
    return F.expr(f"double({conversions.get(column_type, column_name)})")


def _compute_slice_boundaries(df: DataFrame, column_name: str) -> list[float]:
    """Estimate quantiles of a column that split `df` into as many slices as the cluster can use."""
    conf = df.sparkSession.conf
    min_rows_per_slice = int(
        conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    if estimate_size_bytes(df) < min_rows_per_slice * _STORED_BYTES_PER_ROW:
        return []
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_slices = min(num_partitions * _SLICES_PER_TASK, _MAX_SLICES)
    probabilities = ", ".join(f"{i / max_slices}D" for i in range(max_slices))
    # A single task merges the quantile sketches, so their number must not grow with the input.
    sample_count, quantiles = (
        df.select(column_name)
        .sample(min(1.0, _SAMPLES_PER_SLICE / min_rows_per_slice), seed=0)
        .repartition(min(num_partitions, _SKETCH_TASKS))
        .selectExpr(
            "count(*)",
            f"percentile_approx({column_name}, array({probabilities}), {4 * max_slices}) AS grid",
        )
        .first()
    )
    num_slices = min(max_slices, sample_count // _SAMPLES_PER_SLICE)
    return [quantiles[i * max_slices // num_slices] for i in range(1, num_slices)]
