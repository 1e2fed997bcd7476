"""Ranking operators that avoid shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.numbers import validate_count


def trending_sort_order() -> list[Column]:
    """Return the sort order shared by all trending lists."""
    return [F.desc("tweet_count"), F.asc("symbol")]


def top(
    df: DataFrame, order: Sequence[Column], limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows in each `per` group, with a 1-based `rank`.

    Spark applies the limit in every task before the shuffle, so a large group costs no more than
    a small one.
    """
    validate_count(limit, "the limit")
    if not per:
        df = df.orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def rank_by_mentions(totals: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based `rank` to all symbols in each `per` group, by descending mention count.

    Symbols are only sorted among those with the same count. The rank offset comes from a table of
    distinct counts, which has at most sqrt(2n) rows for n mentions.
    """
    join_key = [*per, "tweet_count"]
    count_window = Window.partitionBy(*per).orderBy(F.desc("tweet_count"))
    rank_offset = (F.sum("count").over(count_window) - F.col("count")).alias("ahead")
    # Counting whole rows gives both uses of `totals` the same plan, so Spark computes it only once.
    symbol_count = F.count_distinct(F.struct(*totals.columns)).alias("count")
    offsets = totals.groupBy(*join_key).agg(symbol_count).select(*join_key, rank_offset)
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy(*join_key).orderBy("symbol")
    )
    return totals.join(offsets, join_key).select(
        *totals.columns, rank.cast("int").alias("rank")
    )
