"""Dashboard views over the stored tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapetalk.functions.instants import parse_range
from tapetalk.operators import dashboard, requests
from tapetalk.schemas import OHLCV, ROLLUP_KEY
from tapetalk.sources.capture import Capture

# Default arguments for the standard reports.
NOW = "2025-01-14T23:55:30.000Z"
RANGE_START = "2025-01-01T00:59:30.000+01:00"
RANGE_END = "2025-01-14T23:30:00.000Z"


def overview_report(
    spark: SparkSession,
    data_dir: str,
    now: str = NOW,
    look_back_minutes: int = 30,
    symbol_limit: int = 10,
    tweet_limit: int = 10,
) -> DataFrame:
    """Build the overview: the most mentioned symbols in the lookback window and the latest posts."""
    capture = Capture(spark, data_dir)
    return dashboard.overview(
        capture.stored_mentions(),
        capture.table("stored_posts"),
        now,
        timedelta(minutes=look_back_minutes),
        symbol_limit,
        tweet_limit,
    )


def trending_now(
    spark: SparkSession,
    data_dir: str,
    now: str = NOW,
    look_back_minutes: int = 30,
    limit: int = 10,
) -> DataFrame:
    """Return only the overview's most mentioned symbols."""
    mentions = Capture(spark, data_dir).stored_mentions()
    return dashboard.trending_now(
        mentions, now, timedelta(minutes=look_back_minutes), limit
    )


def latest_posts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return only the overview's latest posts."""
    return dashboard.latest_posts(Capture(spark, data_dir).table("stored_posts"), limit)


def latest_posts_per_symbol(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the latest stored posts for each symbol, with their sentiment."""
    return dashboard.latest_posts_per_symbol(
        Capture(spark, data_dir).table("stored_posts"), limit
    )


def rollup_range_filter(
    spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Return the minute-grain mention rollups that start within a time range."""
    mentions = Capture(spark, data_dir).stored_mentions()
    return dashboard.filter_minutes_in_range(mentions, *parse_range(start, end))


def symbol_totals(
    spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Return each symbol's mention count and net sentiment over a time range."""
    return dashboard.symbol_totals(rollup_range_filter(spark, data_dir, start, end))


def sentiment_label(
    spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Assign each symbol a colour based on its net sentiment over a time range."""
    return dashboard.with_color(symbol_totals(spark, data_dir, start, end)).drop(
        "tweet_count"
    )


def trending_between(
    spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Rank all symbols by mentions over a time range, coloured by net sentiment."""
    return dashboard.trending_between(
        Capture(spark, data_dir).stored_mentions(), start, end
    )


def trending_with_live_posts(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-08T00:00:30.000Z",
    end: str = RANGE_END,
) -> DataFrame:
    """Rank symbols as in `trending_between`, including posts that are not yet rolled up."""
    capture = Capture(spark, data_dir)
    mentions = capture.stored_mentions()
    scored_posts = capture.scored_posts()
    return dashboard.trending_with_live_posts(mentions, scored_posts, start, end)


def series_lookup(
    spark: SparkSession,
    data_dir: str,
    symbol: str = "ZORVQDOLQ",
    frequency: str = "minute",
) -> DataFrame:
    """Return the stored candles for one symbol and grain."""
    candles = Capture(spark, data_dir).table("stored_candles")
    return dashboard.get_series(candles, symbol, frequency).select(*ROLLUP_KEY, *OHLCV)


def mention_series(
    spark: SparkSession,
    data_dir: str,
    symbol: str = " ZorvqDolq ",
    frequency: str = "minute",
) -> DataFrame:
    """Return the time series of mention counts and net sentiment for one symbol."""
    return dashboard.mention_series(
        Capture(spark, data_dir).stored_mentions(), symbol, frequency
    )


def price_and_mentions(
    spark: SparkSession,
    data_dir: str,
    symbol: str = " zorvqDOLQ ",
    frequency: str = "hour",
) -> DataFrame:
    """Return one symbol's candles with their post counts, for the main chart."""
    capture = Capture(spark, data_dir)
    candles = capture.table("stored_candles")
    mentions = capture.stored_mentions()
    return dashboard.price_and_mentions(candles, mentions, symbol, frequency)


def candles_with_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored candle with its mention count."""
    capture = Capture(spark, data_dir)
    candles = capture.table("stored_candles").select(*ROLLUP_KEY, *OHLCV)
    return dashboard.candles_with_mentions(candles, capture.stored_mentions())


def candle_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the body and wick offsets used to render each stored candle."""
    return dashboard.candle_geometry(Capture(spark, data_dir).table("stored_candles"))


def price_bounds(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Compute the chart's price axis bounds for each symbol and grain."""
    return dashboard.price_bounds(
        Capture(spark, data_dir).table("stored_candles"), factor
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved request's validation status, with normalised arguments for valid ones."""
    validated = requests.validate_requests(
        Capture(spark, data_dir).table("dashboard_requests")
    )
    return validated.select(
        "request_id", "verdict", "symbol", "range_start", "range_end"
    )


def trending_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all saved trending requests."""
    capture = Capture(spark, data_dir)
    saved_requests = capture.table("dashboard_requests")
    return requests.process_trending_requests(saved_requests, capture.stored_mentions())


def series_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all saved mention and price series requests."""
    capture = Capture(spark, data_dir)
    saved_requests = capture.table("dashboard_requests")
    candles = capture.table("stored_candles")
    return requests.process_series_requests(
        saved_requests, candles, capture.stored_mentions()
    )
