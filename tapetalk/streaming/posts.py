"""Streaming jobs that consume posts. Late posts are always counted in their event-time buckets."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapetalk.functions.grains import GRAINS, MINUTE, period_number, period_start
from tapetalk.functions.sentiment import DEFAULT_LEXICON, Lexicon
from tapetalk.operators.dashboard import OVERVIEW_LOOK_BACK, symbol_totals, with_color
from tapetalk.operators.ingest import parse_post_records
from tapetalk.operators.mentions import (
    count_mentions,
    fold_mentions,
    mention_stats_all_grains,
    score_posts,
)
from tapetalk.operators.ranking import trending_sort_order, top
from tapetalk.operators.social import build_partial_bursts, join_bursts
from tapetalk.sources.keyed_table import KeyedTable, Progress
from tapetalk.sources.scratch import cached
from tapetalk.sources.tables import AdditiveTable, TotalsTable
from tapetalk.sources.topics import Start, Topic
from tapetalk.streaming.runner import StreamRun

# One day of five-minute panes.
_PANES_PER_BLOCK = 288

_ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_post_job(
    spark: SparkSession,
    source: Topic,
    posts: AdditiveTable,
    mentions: AdditiveTable,
    run: StreamRun,
    start: Start = "latest",
    lexicon: Lexicon = DEFAULT_LEXICON,
) -> StreamingQuery:
    """Store the topic's posts, and add their counts and sentiment to the mention table.

    Each table commits the batch ID with its own rows. If the job fails between the two writes,
    the retried batch skips the first write and completes the second.
    """

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        with cached(batch):
            posts.add(batch, progress)
            mentions.add(
                mention_stats_all_grains(score_posts(batch, lexicon)), progress
            )

    records = source.stream(spark, run.checkpoint, start)
    return run.for_each_batch(parse_post_records(records), write_batch)


def start_running_mentions(
    scored: DataFrame,
    table: TotalsTable,
    run: StreamRun,
    grains: Iterable[str] = GRAINS,
) -> StreamingQuery:
    """Aggregate mentions in Spark's state store and upsert the absolute totals that change.

    This suits a store that can only overwrite by key. Every bucket stays open for late posts, so
    the state is kept in RocksDB rather than on the heap.
    """
    totals = mention_stats_all_grains(scored, grains)
    run = replace(run, settings={**_ROCKSDB_STATE, **run.settings})
    return run.for_each_batch(totals, table.upsert, output_mode="update")


@dataclass(frozen=True)
class SlidingTrends:
    """Ranks symbols by mentions in sliding windows of `length` that end on multiples of `step`.

    Posts are counted once, in panes of size `step`. Each batch re-ranks only the affected windows
    and reads only the pane counts around them, even when those windows are far apart.
    """

    counts: KeyedTable
    rankings: KeyedTable
    length: timedelta = OVERVIEW_LOOK_BACK
    step: timedelta = 5 * MINUTE
    limit: int = 10

    def __post_init__(self) -> None:
        if self.length < self.step or self.length % self.step:
            raise ValueError("the length must be a whole number of steps")

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, **settings: timedelta | int
    ) -> SlidingTrends:
        """Create an instance with its two tables under `root`."""
        key_cols = ["pane", "symbol"]
        counts_schema = (
            "pane bigint, symbol string, tweet_count bigint, sentiment bigint"
        )
        rankings_schema = "window_end timestamp, rank int, symbol string, tweet_count bigint, color string"
        merge_fn = partial(fold_mentions, key=key_cols)
        block_expr = f"pane div {_PANES_PER_BLOCK}"
        return cls(
            KeyedTable(
                spark,
                f"{root}/counts",
                counts_schema,
                key_cols,
                fold=merge_fn,
                block=block_expr,
            ),
            KeyedTable(
                spark, f"{root}/rankings", rankings_schema, ["window_end", "rank"]
            ),
            **settings,
        )

    def start(self, scored: DataFrame, run: StreamRun) -> StreamingQuery:
        """Process a stream of scored posts."""
        pane = period_number("recorded_time", self.step).alias("pane")
        return run.for_each_batch(
            scored.select(pane, "symbol", "sentiment"), self._process
        )

    def _process(self, batch: DataFrame, progress: Progress) -> None:
        panes_per_window = self.length // self.step
        end_panes = F.expr(
            f"explode(sequence(pane + 1, pane + {panes_per_window})) AS end_pane"
        )
        new_counts = self.counts.add(count_mentions(batch, "pane", "symbol"), progress)
        pane_range_expr = f"explode(sequence(pane - {panes_per_window - 1}, pane + {panes_per_window - 1})) AS pane"
        required_panes = (
            new_counts.select("pane").distinct().selectExpr(pane_range_expr)
        )
        pane_counts = self.counts.read_near(required_panes, "pane").join(
            required_panes, "pane", "semi"
        )
        affected_windows = pane_counts.select("*", end_panes).join(
            new_counts.select(end_panes).distinct(), "end_pane", "semi"
        )
        totals = symbol_totals(affected_windows, "end_pane")
        top_symbols = top(totals, trending_sort_order(), self.limit, per=["end_pane"])
        # Symbols are never removed from a window, so the upsert overwrites all of its old ranks.
        window_end = period_start("end_pane", self.step)
        self.rankings.upsert(
            with_color(top_symbols).withColumn("window_end", window_end), progress
        )


class BurstTracker:
    """Sessionizes each symbol's posts into bursts separated by more than `gap` of inactivity.

    Spark's session windows require a watermark and would drop late posts. Instead, each batch adds
    partial bursts to a table that merges them on read, so an arbitrarily late post can still
    connect two bursts.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = 10 * MINUTE
    ) -> None:
        schema = (
            "symbol string, first_time timestamp, last_time timestamp, "
            "tweet_count bigint, sentiment bigint"
        )
        self.gap = gap
        self.bursts = KeyedTable(
            spark,
            path,
            schema,
            ["symbol", "first_time"],
            fold=partial(join_bursts, gap=gap),
        )

    def start(self, scored: DataFrame, run: StreamRun) -> StreamingQuery:
        """Process a stream of scored posts."""
        return run.for_each_batch(
            scored.select("symbol", "recorded_time", "sentiment"),
            lambda batch, progress: self.bursts.add(
                build_partial_bursts(batch, self.gap), progress
            ),
        )
