"""Reports on social posts and the price movements around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapetalk.functions.sentiment import DEFAULT_LEXICON
from tapetalk.operators import distributions, lexicons, networks, reactions, social
from tapetalk.sources.capture import Capture


def hourly_trending_ranks(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most mentioned symbols per hour, with their rank in the previous hour."""
    return social.compute_hourly_trending_ranks(
        Capture(spark, data_dir).scored_posts(), limit
    )


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a symbol's mentions far exceed its trailing 24-hour baseline."""
    return social.detect_mention_spikes(Capture(spark, data_dir).posts())


def sentiment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive hours with positive, negative or neutral sentiment."""
    return social.find_sentiment_streaks(Capture(spark, data_dir).scored_posts())


def top_hashtags(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most frequent hashtags for each symbol."""
    return social.top_hashtags(Capture(spark, data_dir).scored_posts(), limit)


def symbol_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for symbol pairs mentioned in the same post."""
    return social.count_symbol_comentions(Capture(spark, data_dir).posts())


def symbol_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's PageRank from its mentions in posts about other symbols."""
    return networks.compute_symbol_pagerank(Capture(spark, data_dir).posts())


def distinct_texts_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct post texts for each symbol."""
    return distributions.distinct_texts(Capture(spark, data_dir).posts())


def frequent_terms_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms in each week's posts."""
    return distributions.frequent_terms(Capture(spark, data_dir).posts())


def lexicon_rescore(
    spark: SparkSession,
    data_dir: str,
    remove: Sequence[str] = ("top", "long", "war"),
    add_positive: Sequence[str] = ("moon", "+EV", ":)", "\N{ROCKET}"),
    add_negative: Sequence[str] = ("rug pull", "dumping", ":("),
) -> DataFrame:
    """Compare sentiment per symbol and day under the default lexicon and an edited one."""
    edited_lexicon = DEFAULT_LEXICON.edited(
        remove=remove, add_positive=add_positive, add_negative=add_negative
    )
    return lexicons.compare_lexicons(
        Capture(spark, data_dir).posts(), DEFAULT_LEXICON, edited_lexicon
    )


def lexicon_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each lexicon word and how many agree with the manual ratings."""
    return lexicons.count_lexicon_hits(Capture(spark, data_dir).posts())


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn candidate lexicon words from manually rated posts."""
    return lexicons.learn_lexicon(Capture(spark, data_dir).posts())


def price_mention_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate mention counts with close price and volume for the price-and-mentions chart."""
    capture = Capture(spark, data_dir)
    return reactions.compute_price_mention_correlation(
        capture.priced_trades(), capture.posts()
    )


def sentiment_lead_lag(
    spark: SparkSession, data_dir: str, max_lag_hours: int = 6
) -> DataFrame:
    """Compute the lead-lag correlation between hourly sentiment and returns."""
    capture = Capture(spark, data_dir)
    trades = capture.priced_trades()
    scored_posts = capture.scored_posts()
    return reactions.compute_sentiment_lead_lag(trades, scored_posts, max_lag_hours)


def sentiment_backtest(
    spark: SparkSession, data_dir: str, fee: float = 0.001
) -> DataFrame:
    """Backtest trading each symbol on the previous hour's sentiment, net of fees."""
    capture = Capture(spark, data_dir)
    return reactions.backtest_sentiment_strategy(
        capture.priced_trades(), capture.scored_posts(), fee
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of rising and falling symbols, with market-wide sentiment."""
    capture = Capture(spark, data_dir)
    return reactions.compute_market_breadth(
        capture.priced_trades(), capture.scored_posts()
    )


def volume_mention_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of hourly volume on mention count for each symbol."""
    capture = Capture(spark, data_dir)
    return reactions.fit_volume_mention_regression(
        capture.priced_trades(), capture.posts()
    )


def post_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each post to the last traded price of its symbol."""
    capture = Capture(spark, data_dir)
    return reactions.join_posts_to_prices(capture.posts(), capture.priced_trades())


def post_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price move after positive, negative and neutral posts."""
    capture = Capture(spark, data_dir)
    return reactions.compute_post_price_impact(
        capture.scored_posts(), capture.priced_trades()
    )


def trading_around_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade count and volume for the five minutes before and after each post."""
    capture = Capture(spark, data_dir)
    return reactions.trading_around_posts(capture.posts(), capture.priced_trades())
