"""Tools for maintaining the sentiment lexicons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.grains import utc_date
from tapetalk.functions.sentiment import DEFAULT_LEXICON, Lexicon, literal_pattern
from tapetalk.functions.text import extract_terms
from tapetalk.operators.mentions import deduplicate_posts
from tapetalk.sources.scratch import materialize


def compare_lexicons(posts: DataFrame, old: Lexicon, new: Lexicon) -> DataFrame:
    """Compare net sentiment under two lexicons and count changed scores, per symbol and day."""
    content = F.col("content")
    return (
        posts.withColumns({"old": old.score(content), "new": new.score(content)})
        .groupBy("symbol", utc_date("recorded_time").alias("day"))
        .agg(
            F.count("*").alias("tweet_count"),
            F.sum("old").alias("old_sentiment"),
            F.sum("new").alias("new_sentiment"),
            F.expr("count_if(old <> new)").alias("changed_posts"),
        )
    )


def count_lexicon_hits(
    posts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Count matching posts per lexicon word, including whole-word matches and rating agreement."""
    polarities = lexicon.polarities()
    if not polarities:
        raise ValueError("the lexicon has no words")

    def match_word(word: str) -> Column:
        # A literal prefix lets Java's regex engine skip ahead to occurrences of the word.
        pattern = literal_pattern(word)
        is_whole_word = F.rlike(
            "content", F.lit(f"{pattern}(?<![A-Za-z]{pattern})(?![A-Za-z])")
        )
        return F.when(F.contains("content", F.lit(word)), is_whole_word)

    entries = posts.sparkSession.range(1).select(
        F.posexplode(F.lit(list(polarities))).alias("entry", "word")
    )
    hit_counts = (
        posts.select(
            "rating",
            F.posexplode(F.array(*map(match_word, polarities))).alias("entry", "alone"),
        )
        .filter("alone IS NOT NULL")
        .groupBy("entry")
        .agg(
            F.count("*").alias("hits"),
            F.count_if("alone").alias("whole_word_hits"),
            F.expr("count_if(rating IN (-1, 0, 1))").alias("rated_hits"),
            F.expr("count_if(rating = 1)").alias("rated_up"),
            F.expr("count_if(rating = -1)").alias("rated_down"),
        )
    )
    return (
        entries.withColumn("polarity", _lexicon_polarity(F.col("word"), lexicon))
        .join(hit_counts, "entry", "left")
        .fillna(0)
        .selectExpr(
            "word",
            "polarity",
            "hits",
            "whole_word_hits",
            "rated_hits",
            "if(polarity = 1, rated_up, rated_down) AS agreeing_hits",
        )
    )


def learn_lexicon(
    posts: DataFrame, min_posts: int = 5, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Learn word weights from manually labeled posts.

    A weight is the smoothed log ratio of the word's frequency in positive and negative posts.
    `listed` is the word's polarity in `lexicon`: 1, -1, or 0 if absent.
    """
    labeled_posts = deduplicate_posts(
        posts.filter("rating IN (1, -1)"), "content", "rating"
    )
    # Append an empty-string sentinel to each post to compute the class sizes in the same pass.
    words = F.array_append(F.array_distinct(extract_terms("content")), "")
    word_counts = materialize(
        labeled_posts.select("rating", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(
            F.expr("count_if(rating = 1)").alias("positive_posts"),
            F.expr("count_if(rating = -1)").alias("negative_posts"),
        )
        .filter(F.expr("positive_posts + negative_posts") >= min_posts)
    )

    def smoothed_rate(column: str) -> Column:
        return (F.col(column) + 1) / (
            word_counts.filter("word = ''").select(column).scalar() + 2
        )

    return word_counts.filter("word <> ''").withColumns(
        {
            "weight": F.ln(
                smoothed_rate("positive_posts") / smoothed_rate("negative_posts")
            ),
            "listed": _lexicon_polarity(F.col("word"), lexicon),
        }
    )


def _lexicon_polarity(word: Column, lexicon: Lexicon) -> Column:
    is_positive = word.isin(list(lexicon.positive))
    is_negative = word.isin(list(lexicon.negative))
    return F.when(is_positive, 1).when(is_negative, -1).otherwise(0)
