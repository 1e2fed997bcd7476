"""Post content and symbol mention analytics. `scored_posts` have a `sentiment` column."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.grains import HOUR, to_micros, period_number, period_start
from tapetalk.functions.text import extract_cashtags, extract_hashtags
from tapetalk.operators.mentions import count_mentions, mention_stats
from tapetalk.operators.ranking import trending_sort_order, top
from tapetalk.sources.scratch import materialize

# A post's symbols are paired in chunks of this size, to spread long lists across tasks.
_SYMBOLS_PER_CHUNK = 64


def compute_hourly_trending_ranks(
    scored_posts: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each hour's most mentioned symbols, with their overall rank in the previous hour."""
    rank_window = Window.partitionBy("hour").orderBy(*trending_sort_order())
    previous_hour_window = (
        Window.partitionBy("symbol").orderBy("hour").rangeBetween(-1, -1)
    )
    return (
        mention_stats(scored_posts, "hour")
        .withColumn("hour", period_number("recorded_time", HOUR))
        .withColumn("rank", F.row_number().over(rank_window))
        .withColumn("previous_rank", F.max("rank").over(previous_hour_window))
        .filter(F.col("rank") <= limit)
        .select(
            "recorded_time",
            "rank",
            "symbol",
            "tweet_count",
            "sentiment",
            "previous_rank",
        )
    )


def detect_mention_spikes(
    posts: DataFrame, min_posts: int = 5, factor: int = 3, baseline_hours: int = 24
) -> DataFrame:
    """Find hours where a symbol's post count is at least `factor` times its trailing hourly mean."""
    baseline_window = (
        Window.partitionBy("symbol").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    post_count = F.col("tweet_count")
    return (
        posts.groupBy("symbol", period_number("recorded_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("tweet_count"),
            F.count_distinct("content").alias("distinct_texts"),
        )
        .withColumn(
            "previous_count", F.zeroifnull(F.sum("tweet_count").over(baseline_window))
        )
        .filter(
            (post_count >= min_posts)
            & (post_count * baseline_hours >= factor * F.col("previous_count"))
        )
        .withColumn("recorded_time", period_start("hour", HOUR))
        .select(
            "symbol", "recorded_time", "tweet_count", "previous_count", "distinct_texts"
        )
    )


def find_sentiment_streaks(scored_posts: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in which a symbol's net sentiment has the same sign (`mood`)."""
    sign_window = Window.partitionBy("symbol", "mood").orderBy("recorded_time")
    # Gaps and islands: the hour minus the row number is constant within a run, so it identifies it.
    streak_id = period_number("recorded_time", HOUR) - F.row_number().over(sign_window)
    return (
        mention_stats(scored_posts, "hour")
        .withColumn("mood", F.signum("sentiment").cast("int"))
        .withColumn("streak", streak_id)
        .groupBy("symbol", "mood", "streak")
        .agg(
            F.min("recorded_time").alias("first_hour"),
            F.max("recorded_time").alias("last_hour"),
            F.count("*").alias("hours"),
            F.sum("tweet_count").alias("tweet_count"),
            F.sum("sentiment").alias("sentiment"),
        )
        .select(
            "symbol",
            "first_hour",
            "last_hour",
            "mood",
            "hours",
            "tweet_count",
            "sentiment",
        )
    )


def build_partial_bursts(scored_posts: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate posts into one span per symbol and period of length `gap`, for `join_bursts`.

    Posts in the same period are at most `gap` apart, so each span lies within a single burst.
    """
    return (
        scored_posts.groupBy(
            "symbol", period_number("recorded_time", gap).alias("period")
        )
        .agg(
            F.min("recorded_time").alias("first_time"),
            F.max("recorded_time").alias("last_time"),
            F.count("*").alias("tweet_count"),
            F.sum("sentiment").alias("sentiment"),
        )
        .drop("period")
    )


def join_bursts(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each symbol's posts by merging spans that overlap or are at most `gap` apart."""
    symbol_window = Window.partitionBy("symbol").orderBy("first_time")
    previous_max_end = F.max("last_time").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens",
            F.unix_micros("first_time") - F.unix_micros(previous_max_end)
            > to_micros(gap),
        )
        .withColumn("burst", F.count_if("opens").over(symbol_window))
        .groupBy("symbol", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("tweet_count").alias("tweet_count"),
            F.sum("sentiment").alias("sentiment"),
        )
        .drop("burst")
    )


def top_hashtags(scored_posts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most used hashtags for each symbol. A post counts once per distinct hashtag."""
    post_hashtags = scored_posts.filter(F.col("content").contains("#")).select(
        "symbol", "sentiment", F.explode(extract_hashtags("content")).alias("hashtag")
    )
    hashtag_counts = count_mentions(post_hashtags, "symbol", "hashtag")
    ranked = top(
        hashtag_counts, [F.desc("tweet_count"), F.asc("hashtag")], limit, per=["symbol"]
    )
    return ranked.select("symbol", "rank", "hashtag", "tweet_count", "sentiment")


def count_symbol_comentions(posts: DataFrame) -> DataFrame:
    """Compute the post count and `lift` over independence for each co-mentioned symbol pair.

    Posts are first aggregated by symbol set, so duplicate posts are expanded into pairs only once.
    Pairs are generated within a post, never across posts, and every such pair appears in the result.
    """
    mentioned_symbols = F.array_sort(
        F.array_union(F.array("symbol"), extract_cashtags("content"))
    )
    symbol_sets = materialize(
        posts.groupBy(mentioned_symbols.alias("symbols")).agg(
            F.count("*").alias("posts")
        )
    )
    symbol_counts = (
        symbol_sets.selectExpr("explode(symbols) AS symbol", "posts")
        .groupBy("symbol")
        .sum("posts")
    )

    chunk_size = _SYMBOLS_PER_CHUNK
    pair_counts = (
        symbol_sets.filter("size(symbols) > 1")
        .selectExpr("*", f"explode(sequence(1, size(symbols), {chunk_size})) AS first")
        .selectExpr(
            "*", f"explode(sequence(first, size(symbols), {chunk_size})) AS second"
        )
        .selectExpr(
            "posts",
            f"slice(symbols, first, {chunk_size}) AS firsts",
            f"slice(symbols, second, {chunk_size}) AS seconds",
        )
        .repartition("firsts", "seconds")
        .selectExpr("posts", "seconds", "explode(firsts) AS symbol_a")
        .selectExpr("posts", "symbol_a", "explode(seconds) AS symbol_b")
        .filter("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum("posts").alias("tweet_count"))
    )
    total_posts = symbol_sets.agg(F.sum("posts")).scalar()
    lift = (
        F.expr("double(tweet_count)")
        * total_posts
        / F.expr("double(posts_a) * posts_b")
    )
    return (
        pair_counts.join(symbol_counts.toDF("symbol_a", "posts_a"), "symbol_a")
        .join(symbol_counts.toDF("symbol_b", "posts_b"), "symbol_b")
        .select("symbol_a", "symbol_b", "tweet_count", lift.alias("lift"))
    )
