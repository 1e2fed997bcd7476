"""Dashboard queries over the candle, mention and post tables.

Arguments are validated before any data is read, and no query depends on the system clock.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.grains import MINUTE, validate_grain
from tapetalk.functions.instants import parse_instant, parse_range
from tapetalk.functions.numbers import all_finite, finite_or_null
from tapetalk.functions.sentiment import DEFAULT_LEXICON, Lexicon, sentiment_color
from tapetalk.operators.mentions import mention_stats, score_posts
from tapetalk.operators.ranking import trending_sort_order, rank_by_mentions, top
from tapetalk.schemas import ROLLUP_KEY

OVERVIEW_LOOK_BACK = timedelta(minutes=30)
TRENDING_COLUMNS = ("rank", "symbol", "tweet_count", "total_sentiment", "color")


def filter_minutes_in_range(
    rollup: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Return minute-grain rows whose bucket starts between `start` and `end`, inclusive."""
    filtered = rollup.filter("frequency = 'minute'").filter(
        F.col("recorded_time") >= start
    )
    return filtered if end is None else filtered.filter(F.col("recorded_time") <= end)


def get_series(rollup: DataFrame, symbol: str, grain: str) -> DataFrame:
    """Return the rows for one symbol and grain. `symbol` must match the stored value exactly."""
    return rollup.filter(
        (F.col("symbol") == symbol) & (F.col("frequency") == validate_grain(grain))
    )


def symbol_totals(mentions: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Sum tweet counts and sentiment by `group_cols` and symbol, treating nulls as zero."""
    return mentions.groupBy(*group_cols, "symbol").agg(
        F.zeroifnull(F.sum("tweet_count")).alias("tweet_count"),
        F.zeroifnull(F.sum("sentiment")).alias("total_sentiment"),
    )


def with_color(totals: DataFrame) -> DataFrame:
    """Add a `color` column based on the sign of `total_sentiment`."""
    return totals.withColumn("color", sentiment_color(F.col("total_sentiment")))


def latest_posts(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest posts across all symbols, newest first."""
    latest = top(posts, [F.desc("recorded_time"), F.asc("symbol")], limit)
    return latest.select("rank", "recorded_time", "content")


def latest_posts_per_symbol(
    posts: DataFrame, limit: int = 10, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return the latest posts for each symbol, scoring sentiment only for those posts."""
    latest = score_posts(
        top(posts, [F.desc("recorded_time")], limit, per=["symbol"]), lexicon
    )
    return latest.select("symbol", "rank", "recorded_time", "content", "sentiment")


def trending_now(
    mentions: DataFrame,
    now: str | datetime,
    look_back: timedelta = OVERVIEW_LOOK_BACK,
    limit: int = 10,
) -> DataFrame:
    """Return the most mentioned symbols in minute buckets from `now - look_back` onward."""
    totals = symbol_totals(
        filter_minutes_in_range(mentions, parse_instant(now) - look_back)
    )
    top_symbols = with_color(top(totals, trending_sort_order(), limit))
    return top_symbols.select("rank", "symbol", "tweet_count", "color")


def overview(
    mentions: DataFrame,
    posts: DataFrame,
    now: str | datetime,
    look_back: timedelta = OVERVIEW_LOOK_BACK,
    symbol_limit: int = 10,
    tweet_limit: int = 10,
) -> DataFrame:
    """Union `trending_now` and `latest_posts`, with `section` set to 'symbols' or 'tweets'."""
    symbols = trending_now(mentions, now, look_back, symbol_limit)
    tweets = latest_posts(posts, tweet_limit)
    return symbols.selectExpr("'symbols' AS section", "*").unionByName(
        tweets.selectExpr("'tweets' AS section", "*"), allowMissingColumns=True
    )


def trending_between(
    mentions: DataFrame, start: str | datetime | None, end: str | datetime | None
) -> DataFrame:
    """Rank all symbols mentioned in minute buckets that start between `start` and `end`."""
    totals = symbol_totals(filter_minutes_in_range(mentions, *parse_range(start, end)))
    return (
        with_color(rank_by_mentions(totals)).select(*TRENDING_COLUMNS).orderBy("rank")
    )


def trending_with_live_posts(
    mentions: DataFrame,
    scored_posts: DataFrame,
    start: str | datetime,
    end: str | datetime,
) -> DataFrame:
    """Run `trending_between` over stored history plus posts that have not been rolled up yet."""
    start_time, end_time = parse_range(start, end)
    # The exact filter applies to each post's minute bucket. This wider filter on the raw column
    # allows predicate pushdown.
    candidates = scored_posts.filter(
        F.col("recorded_time").between(start_time, end_time + MINUTE)
    )
    live = mention_stats(candidates, "minute").withColumn("frequency", F.lit("minute"))
    history = mentions.withColumn("symbol", F.lower("symbol"))
    return trending_between(history.unionByName(live), start_time, end_time)


def mention_series(
    mentions: DataFrame, symbol: str | None, grain: str | None
) -> DataFrame:
    """Return one symbol's mentions, oldest first. `symbol` is trimmed and case-insensitive."""
    return (
        get_series(mentions, _validate_symbol(symbol).lower(), grain)
        .select("recorded_time", "tweet_count", "sentiment")
        .orderBy("recorded_time")
    )


def price_and_mentions(
    candles: DataFrame, mentions: DataFrame, symbol: str | None, grain: str | None
) -> DataFrame:
    """Return one symbol's candles with the post count for each bucket, oldest first."""
    trimmed_symbol = _validate_symbol(symbol)
    counts = get_series(mentions, trimmed_symbol.lower(), grain).select(
        "recorded_time", "tweet_count"
    )
    return (
        get_series(candles, trimmed_symbol.upper(), grain)
        .select("recorded_time", "high", "low", "open", "close", "volume")
        .join(counts, "recorded_time", "left")
        .withColumn("tweet_count", F.zeroifnull("tweet_count"))
        .orderBy("recorded_time")
    )


def candles_with_mentions(candles: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add each bucket's `tweet_count` to its candle, matching symbols case-insensitively."""
    normalized_symbol = F.lower("symbol").alias("folded_symbol")
    counts = mentions.groupBy(normalized_symbol, "frequency", "recorded_time").agg(
        F.sum("tweet_count").alias("tweet_count")
    )
    return (
        candles.select("*", normalized_symbol)
        .join(counts, ["folded_symbol", "frequency", "recorded_time"], "left")
        .select(*candles.columns, F.zeroifnull("tweet_count").alias("tweet_count"))
    )


def candle_geometry(candles: DataFrame) -> DataFrame:
    """Compute each candle's body bounds and its wick offsets from the bottom of the body."""
    has_finite_prices = all_finite("open", "high", "low", "close")
    geometry = {
        "body_top": "greatest(open, close)",
        "body_bottom": "least(open, close)",
        "low_offset": "least(open, close) - low",
        "high_offset": "high - least(open, close)",
    }
    return candles.select(
        *ROLLUP_KEY,
        *(
            F.when(has_finite_prices, F.expr(expr)).alias(name)
            for name, expr in geometry.items()
        ),
    )


def price_bounds(candles: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compute price axis bounds per series: its lowest low and highest high, scaled by `factor`."""
    return candles.groupBy("symbol", "frequency").agg(
        (F.min(finite_or_null("low")) * factor).alias("price_min"),
        (F.max(finite_or_null("high")) * factor).alias("price_max"),
    )


def _validate_symbol(symbol: str | None) -> str:
    trimmed = (symbol or "").strip(" ")
    if not trimmed:
        raise ValueError("a symbol is required")
    return trimmed
