"""Post counts and net sentiment per symbol and time bucket."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.grains import GRAINS, explode_grains, bucket_start
from tapetalk.functions.sentiment import DEFAULT_LEXICON, Lexicon
from tapetalk.schemas import POST_KEY, ROLLUP_KEY


def score_posts(posts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add the `sentiment` column (1, -1 or 0) required by the aggregations below."""
    return posts.withColumn("sentiment", lexicon.score(F.col("content")))


def count_mentions(scored: DataFrame, *key: str | Column) -> DataFrame:
    """Count posts as `tweet_count` and sum their `sentiment` per `key`."""
    return scored.groupBy(*key).agg(
        F.count("*").alias("tweet_count"), F.sum("sentiment").alias("sentiment")
    )


def mention_stats(scored: DataFrame, grain: str) -> DataFrame:
    """Aggregate mentions per symbol and `grain` bucket. Empty buckets are omitted."""
    bucket = bucket_start("recorded_time", grain).alias("recorded_time")
    return count_mentions(scored, "symbol", bucket)


def mention_stats_all_grains(
    scored: DataFrame, grains: Iterable[str] = GRAINS
) -> DataFrame:
    """Compute mentions at each of `grains` in a single aggregation, so it supports streaming."""
    projected = scored.select("symbol", "recorded_time", "sentiment")
    return count_mentions(explode_grains(projected, grains), *ROLLUP_KEY)


def fold_mentions(mentions: DataFrame, key: Sequence[str] = ROLLUP_KEY) -> DataFrame:
    """Sum counts and sentiment per `key`, ignoring nulls. Single-row groups are unchanged."""
    return mentions.groupBy(*key).agg(
        F.sum("tweet_count").alias("tweet_count"), F.sum("sentiment").alias("sentiment")
    )


def merge_mentions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the counts and sentiment in `updates` to the `existing` totals."""
    return fold_mentions(existing.unionByName(updates))


def surviving_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by symbol and timestamp, keeping the highest `seq`.

    Imported posts have a null `seq`, so they have the lowest precedence.
    """
    latest = F.max(F.struct("seq", "content")).alias("newest")
    return (
        posts.groupBy(*POST_KEY)
        .agg(latest)
        .select(*POST_KEY, "newest.content", "newest.seq")
    )


def union_posts_and_mentions(posts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Union both tables, tagging each row with its `table_name`. Posts get the frequency `raw`."""
    mention_rows = mentions.selectExpr(
        "'mentions' AS table_name", *ROLLUP_KEY, "tweet_count", "sentiment"
    )
    post_rows = posts.selectExpr(
        "'posts' AS table_name", "'raw' AS frequency", *POST_KEY, "content"
    )
    return mention_rows.unionByName(post_rows, allowMissingColumns=True)


def deduplicate_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Select `seq` and `columns` and drop duplicates. Rows that share a `seq` are redeliveries."""
    return posts.select("seq", *columns).distinct()


def with_uppercase_symbols(posts: DataFrame) -> DataFrame:
    """Convert post symbols to upper case to match the join key of trades and candles."""
    return posts.withColumn("symbol", F.upper("symbol"))
