"""End-to-end pipeline from raw messages to dashboard tables, under one root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.grains import validate_grain
from tapetalk.operators.dashboard import candles_with_mentions
from tapetalk.schemas import OHLCV
from tapetalk.sources.archive import PartitionedArchive
from tapetalk.sources.tables import candle_table, mention_table, post_table
from tapetalk.sources.topics import FolderTopic, Topic
from tapetalk.streaming.candles import start_archive_candles
from tapetalk.streaming.posts import start_post_job
from tapetalk.streaming.runner import StreamRun
from tapetalk.streaming.trades import start_feed_publisher, start_trade_archiver


class Pipeline:
    """Manage the trade topic, archive, output tables and job checkpoints under `root`."""

    def __init__(
        self, spark: SparkSession, root: str, trade_topic: Topic | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.trade_topic = trade_topic or FolderTopic(f"{root}/trade_topic")
        self.archive = PartitionedArchive(f"{root}/archive")
        self.candles = candle_table(spark, f"{root}/candles")
        self.mentions = mention_table(spark, f"{root}/mentions")
        self.posts = post_table(spark, f"{root}/posts")

    def catch_up(
        self, feed: Topic, post_topic: Topic, watchlist: DataFrame, max_pairs: int = 5
    ) -> None:
        """Run all stages on new records from both inputs. Posts and trades run concurrently."""
        spark = self.spark
        post_query = start_post_job(
            spark, post_topic, self.posts, self.mentions, self._run("posts"), "earliest"
        )
        try:
            start_feed_publisher(
                spark,
                feed,
                watchlist,
                self.trade_topic,
                self._run("publish"),
                max_pairs,
            ).awaitTermination()
            start_trade_archiver(
                spark, self.trade_topic, self.archive, self._run("archive")
            ).awaitTermination()
            start_archive_candles(
                spark, self.archive, self.candles, self._run("candles")
            ).awaitTermination()
            post_query.awaitTermination()
        finally:
            post_query.stop()

    def chart(self, grain: str) -> DataFrame:
        """Return the stored candles for all symbols at `grain`, with the post count per bucket."""
        grain_filter = F.col("frequency") == validate_grain(grain)
        joined_df = candles_with_mentions(
            self.candles.read().filter(grain_filter),
            self.mentions.read().filter(grain_filter),
        )
        return joined_df.select("symbol", "recorded_time", *OHLCV, "tweet_count")

    def _run(self, job_name: str) -> StreamRun:
        return StreamRun(f"{self.root}/progress/{job_name}")
