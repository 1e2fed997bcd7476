"""Audit and repair stored rollups, using their minute-grain rows as the source of truth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.grains import (
    COARSE_GRAINS,
    GRAINS,
    explode_grains,
    bucket_start,
)
from tapetalk.functions.numbers import all_finite
from tapetalk.operators.mentions import fold_mentions
from tapetalk.schemas import OHLCV, ROLLUP_KEY


def rebuild_missing_candles(candles: DataFrame) -> DataFrame:
    """Return missing coarse-grain candles, rebuilt from minute candles with finite OHLCV values."""
    minute_candles = candles.filter("frequency = 'minute'").filter(all_finite(*OHLCV))
    rebuilt = (
        explode_grains(
            minute_candles.withColumnRenamed("recorded_time", "minute"),
            COARSE_GRAINS,
            "minute",
        )
        .groupBy(*ROLLUP_KEY)
        .agg(
            F.min_by("open", "minute").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "minute").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("minute_count"),
        )
    )
    return rebuilt.join(_filter_coarse_grains(candles), list(ROLLUP_KEY), "anti")


def audit_candles(candles: DataFrame, volume_tolerance: float = 1e-6) -> DataFrame:
    """Return one row per stored candle and failed data quality check, named in `problem`."""
    minute_candles = candles.filter("frequency = 'minute'").filter(all_finite("volume"))
    minute_volumes = (
        explode_grains(minute_candles, COARSE_GRAINS)
        .groupBy(*ROLLUP_KEY)
        .agg(F.sum("volume").alias("minute_volume"))
    )
    frequency = F.col("frequency")
    volume = F.col("volume")
    expected_start = F.coalesce(
        *(
            F.when(frequency == grain, bucket_start("recorded_time", grain))
            for grain in GRAINS
        )
    )
    is_aligned = expected_start == F.col("recorded_time")
    is_complete = all_finite(*OHLCV)
    volume_diff = F.abs(volume - F.zeroifnull("minute_volume"))
    exceeds_tolerance = volume_diff > volume_tolerance * F.abs(volume)
    has_invalid_ohlc = F.expr(
        "low > least(open, close) OR high < greatest(open, close)"
    )
    checks = {
        "unknown_frequency": ~frequency.isin(*GRAINS),
        "misaligned": ~is_aligned,
        "missing_value": ~is_complete,
        "price_order": is_complete & has_invalid_ohlc,
        "volume_mismatch": is_complete
        & is_aligned
        & (frequency != "minute")
        & exceeds_tolerance,
    }
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        candles.join(minute_volumes, list(ROLLUP_KEY), "left")
        .select(*ROLLUP_KEY, F.explode(failed_checks).alias("problem"))
        .filter("problem IS NOT NULL")
    )


def audit_mentions(mentions: DataFrame) -> DataFrame:
    """Reconcile coarse-grain mention totals against their minute rows and return the mismatches."""
    filled_mentions = mentions.fillna(0, ["tweet_count", "sentiment"])

    def prefix_totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *ROLLUP_KEY,
            f"tweet_count AS {prefix}_count",
            f"sentiment AS {prefix}_sentiment",
        )

    recomputed = fold_mentions(
        explode_grains(filled_mentions.filter("frequency = 'minute'"), COARSE_GRAINS)
    )
    problem_sql = """
        CASE WHEN stored_count IS NULL THEN 'missing_row'
             WHEN minute_count IS NULL THEN 'no_minutes'
             WHEN stored_count <> minute_count THEN 'differs'
             WHEN stored_sentiment <> minute_sentiment THEN 'differs'
        END AS problem
    """
    total_columns = (
        "stored_count",
        "stored_sentiment",
        "minute_count",
        "minute_sentiment",
    )
    return (
        prefix_totals(_filter_coarse_grains(filled_mentions), "stored")
        .join(prefix_totals(recomputed, "minute"), list(ROLLUP_KEY), "full")
        .selectExpr(*ROLLUP_KEY, problem_sql, *total_columns)
        .filter("problem IS NOT NULL")
    )


def _filter_coarse_grains(rollup: DataFrame) -> DataFrame:
    return rollup.filter(F.col("frequency").isin(*COARSE_GRAINS))
