"""Queries that build, merge and audit candle and mention rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapetalk.functions.grains import GRAINS, bucket_start
from tapetalk.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS, Lexicon
from tapetalk.operators import audits, candles, mentions
from tapetalk.schemas import OHLCV, ROLLUP_KEY
from tapetalk.sources.capture import Capture


def trade_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trade with its bucket start time at every grain."""
    return _with_bucket_starts(Capture(spark, data_dir).trades(), "trade_time")


def post_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete post with its bucket start time at every grain."""
    return _with_bucket_starts(Capture(spark, data_dir).posts(), "recorded_time")


def ohlcv(spark: SparkSession, data_dir: str, grain: str = "hour") -> DataFrame:
    """Aggregate trades into OHLCV candles at one grain."""
    return candles.ohlcv(Capture(spark, data_dir).trades(), grain).select(
        *ROLLUP_KEY, *OHLCV
    )


def ohlcv_all_grains(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate trades into OHLCV candles at the given grains (all six by default)."""
    candles_df = candles.ohlcv_all_grains(Capture(spark, data_dir).trades(), grains)
    return candles_df.select(*ROLLUP_KEY, *OHLCV)


def stack_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored candles with candles built from new trades, without merging by key."""
    capture = Capture(spark, data_dir)
    new_df = candles.ohlcv_all_grains(capture.trades())
    return candles.union_rollups(capture.table("stored_candles"), new_df).select(
        *ROLLUP_KEY, *OHLCV
    )


def merge_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late-arriving trades into the stored candles."""
    capture = Capture(spark, data_dir)
    new_df = candles.ohlcv_all_grains(capture.trades())
    merged_df = candles.merge_candles(capture.table("stored_candles"), new_df)
    return merged_df.select(*ROLLUP_KEY, *OHLCV, "open_ms", "close_ms")


def post_sentiment(
    spark: SparkSession,
    data_dir: str,
    positive: Sequence[str] = POSITIVE_WORDS,
    negative: Sequence[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Score each complete post as 1, -1 or 0 using the positive and negative word lists."""
    scored_df = mentions.score_posts(
        Capture(spark, data_dir).posts(), Lexicon(positive, negative)
    )
    return scored_df.select("seq", "symbol", "recorded_time", "sentiment")


def mention_stats(spark: SparkSession, data_dir: str, grain: str = "hour") -> DataFrame:
    """Aggregate post counts and net sentiment at one grain."""
    return mentions.mention_stats(Capture(spark, data_dir).scored_posts(), grain)


def mention_stats_all_grains(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate post counts and net sentiment at the given grains (all six by default)."""
    return mentions.mention_stats_all_grains(
        Capture(spark, data_dir).scored_posts(), grains
    )


def merge_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge totals from new posts into the stored mention totals."""
    capture = Capture(spark, data_dir)
    new_df = mentions.mention_stats_all_grains(capture.scored_posts())
    return mentions.merge_mentions(capture.stored_mentions(), new_df)


def lost_candles_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild missing coarse-grain candles from the stored minute candles."""
    return audits.rebuild_missing_candles(
        Capture(spark, data_dir).table("stored_candles")
    )


def candle_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored candles that fail validation or do not reconcile with their minute candles."""
    return audits.audit_candles(Capture(spark, data_dir).table("stored_candles"))


def mention_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coarse-grain mention rows that do not reconcile with their minute-grain totals."""
    return audits.audit_mentions(Capture(spark, data_dir).stored_mentions())


def _with_bucket_starts(df: DataFrame, time: str) -> DataFrame:
    bucket_cols = (
        bucket_start(time, grain).alias(f"{grain}_start") for grain in GRAINS
    )
    return df.select("seq", "symbol", time, *bucket_cols)
