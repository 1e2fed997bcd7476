"""Read a capture: a folder with one Parquet table for each system input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapetalk.operators import ingest
from tapetalk.operators.mentions import score_posts
from tapetalk.schemas import CAPTURE_SCHEMAS, ROLLUP_KEY
from tapetalk.sources.keyed_table import KeyedTable
from tapetalk.sources.tables import candle_table, mention_table, post_table
from tapetalk.sources.topics import FolderTopic


@dataclass(frozen=True)
class Capture:
    """Reader for the tables at `<folder>/<name>.parquet`, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw captured table."""
        return self.spark.read.schema(CAPTURE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def trades(self) -> DataFrame:
        """Return the valid trades."""
        return ingest.clean_trades(self.table("trades"))

    def priced_trades(self) -> DataFrame:
        """Return the valid trades with a positive price and quantity."""
        return ingest.priced_trades(self.trades())

    def posts(self) -> DataFrame:
        """Return the posts that have all required fields."""
        return ingest.clean_posts(self.table("posts"))

    def scored_posts(self) -> DataFrame:
        """Return the valid posts, scored for sentiment with the default word lists."""
        return score_posts(self.posts())

    def feed_records(self) -> DataFrame:
        """Return the exchange feed messages in the topic record schema."""
        return self.table("feed_messages").selectExpr(
            "seq", "received_at AS record_time", "binary(payload) AS payload"
        )

    def stored_mentions(self) -> DataFrame:
        """Return the stored mentions, upcast to the mention table's column types."""
        return self.table("stored_mentions").selectExpr(
            *ROLLUP_KEY,
            "bigint(tweet_count) AS tweet_count",
            "bigint(sentiment) AS sentiment",
        )

    def topic(self, name: str) -> FolderTopic:
        """Return a captured topic for batch reads. Use `Replay` to stream it."""
        return FolderTopic(f"{self.folder}/{name}.parquet")

    def restore_candles(self, path: str) -> KeyedTable:
        """Overwrite the candle table at `path` with the captured candles."""
        return _populate_table(
            candle_table(self.spark, path), self.table("stored_candles")
        )

    def restore_mentions(self, path: str) -> KeyedTable:
        """Overwrite the mention table at `path` with the captured mentions."""
        return _populate_table(
            mention_table(self.spark, path), self.table("stored_mentions")
        )

    def restore_posts(self, path: str) -> KeyedTable:
        """Overwrite the post table at `path` with the captured posts."""
        return _populate_table(post_table(self.spark, path), self.table("stored_posts"))


def _populate_table(table: KeyedTable, df: DataFrame) -> KeyedTable:
    table.replace(df)
    return table
