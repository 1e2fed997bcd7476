"""Distribution statistics built from aggregates that support map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.grains import DAY, HOUR, explode_grains, floor_time, utc_date
from tapetalk.functions.text import extract_terms
from tapetalk.schemas import ROLLUP_KEY
from tapetalk.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches use 2**14 registers, for a standard error below 1%.
SKETCH_BITS = 14


def trade_size_quantiles(
    trades: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of trade quantity per symbol and bucket."""
    bucketed = explode_grains(
        trades.select("symbol", "trade_time", "quantity"), grains, "trade_time"
    )
    return _compute_quantiles(
        bucketed, ROLLUP_KEY, "quantity", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def arrival_delay_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of trade arrival delay per arrival hour."""
    delays = trades.select(
        floor_time("arrived_at", HOUR).alias("arrival_hour"),
        (F.unix_millis("arrived_at") - F.unix_millis("trade_time")).alias("delay"),
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return _compute_quantiles(
        delays, ["arrival_hour"], "delay", quantiles, max_ms=F.max("delay")
    )


def distinct_texts(
    posts: DataFrame, grains: Sequence[str] = ("day", "week", "month", "year")
) -> DataFrame:
    """Count posts and estimate distinct texts per symbol and bucket of a day or longer.

    Only daily HyperLogLog sketches are built from posts; coarser grains union those sketches.
    """
    if {"minute", "hour"} & set(grains):
        raise ValueError("distinct texts are estimated per day or longer")
    # Hash the text before adding it to the sketch so that empty strings are counted too.
    daily_sketches = posts.groupBy(
        "symbol", floor_time("recorded_time", DAY).alias("day")
    ).agg(
        F.count("*").alias("posts"),
        F.hll_sketch_agg(F.xxhash64("content"), SKETCH_BITS).alias("sketch"),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        explode_grains(daily_sketches, grains, "day")
        .groupBy(*ROLLUP_KEY)
        .agg(
            F.sum("posts").alias("tweet_count"),
            F.least(estimate, F.sum("posts")).alias("distinct_texts"),
        )
    )


def frequent_terms(posts: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Return each week's terms with a relative frequency of at least `1 / support_denominator`.

    Counts are exact. Map-side aggregation means each task shuffles only its distinct terms per
    week rather than every occurrence, so a sketch would save little.
    """
    week = F.trunc(utc_date("recorded_time"), "week").alias("week_start")
    counts = materialize(
        posts.select(week, "content")
        .select("week_start", F.explode(extract_terms("content")).alias("term"))
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("occurrences"))
    )
    totals = counts.groupBy("week_start").agg(F.sum("occurrences").alias("total_terms"))
    is_frequent = F.col("occurrences") * support_denominator >= F.col("total_terms")
    return counts.join(totals, "week_start").filter(is_frequent)


def _compute_quantiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    **extra_aggs: Column,
) -> DataFrame:
    percentiles = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    summaries = df.groupBy(*key).agg(
        F.count("*").alias("trade_count"),
        percentiles.alias("quantiles"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    quantile_cols = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return summaries.selectExpr(*key, "trade_count", *quantile_cols, *extra_aggs)
