"""Small live views for the dashboard: the ticker, the main chart and breakout alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapetalk.functions.grains import DAY, MINUTE, floor_time, shift_timestamp, utc_date
from tapetalk.functions.numbers import finite_or_null
from tapetalk.operators.candles import SERIES_KEY, fold_candles, partial_candles
from tapetalk.operators.ingest import parse_post_records, parse_trade_records
from tapetalk.operators.skew import join_skewed_groups
from tapetalk.schemas import CANDLE_VALUES_SCHEMA, OHLCV, TRADE_FIELDS
from tapetalk.sources.keyed_table import KeyedTable, Progress
from tapetalk.sources.scratch import cached
from tapetalk.sources.topics import Topic
from tapetalk.streaming.runner import StreamRun


class LiveTicker:
    """Tracks each symbol's last price and tick direction.

    The table stores the last two trades per symbol, which is the only state the job needs.
    """

    _TRADE = "struct<trade_time: timestamp, seq: bigint, price: double>"

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"symbol string, latest {self._TRADE}, previous {self._TRADE}"
        self.table = KeyedTable(spark, path, schema, ["symbol"])

    def start(self, trades: DataFrame, run: StreamRun) -> StreamingQuery:
        """Process a stream of trades, upserting only the symbols that each batch changes."""
        projected = trades.select("symbol", "trade_time", "seq", "price")
        return run.for_each_batch(projected, self._process)

    def read(self) -> DataFrame:
        """Return the ticker. `tick` is 1, -1 or 0, or null for a symbol with a single trade."""
        return self.table.read().selectExpr(
            "symbol",
            "latest.price AS last_price",
            "latest.trade_time AS last_time",
            "previous.price AS previous_price",
            "int(signum(latest.price - previous.price)) AS tick",
        )

    def _process(self, batch: DataFrame, progress: Progress) -> None:
        stored_trades = self.table.read().selectExpr(
            "symbol",
            "inline(array_compact(array(latest, previous)))",
            "false AS is_new",
        )
        # Spark applies the rank limit per task before the shuffle. Duplicates share a dense rank.
        recency_window = Window.partitionBy("symbol").orderBy(
            F.desc("trade_time"), F.desc("seq")
        )
        trade = F.struct("trade_time", "seq", "price")
        updates = (
            batch.selectExpr("*", "true AS is_new")
            .unionByName(stored_trades)
            .withColumn("age", F.dense_rank().over(recency_window))
            .filter("age <= 2")
            .groupBy("symbol")
            .agg(
                F.max(trade).alias("latest"),
                F.max(F.when(F.col("age") == 2, trade)).alias("previous"),
                F.bool_or("is_new").alias("changed"),
            )
            .filter("changed")
        )
        self.table.upsert(updates, progress)


class LiveChart:
    """Builds minute candles with post counts directly from the trade and post topics.

    A stream-stream join would buffer rows and require a watermark. Both topics are merged into the
    same keyed rows instead, so either can lag the other by any amount.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"symbol string, recorded_time timestamp, {CANDLE_VALUES_SCHEMA}, tweet_count bigint"
        self.table = KeyedTable(spark, path, schema, SERIES_KEY, fold=self._fold)

    def start(
        self, trade_topic: Topic, post_topic: Topic, run: StreamRun
    ) -> StreamingQuery:
        """Process both topics from their earliest records."""
        spark = self.table.spark
        trades = parse_trade_records(trade_topic.stream(spark, run.checkpoint))
        posts = parse_post_records(post_topic.stream(spark, run.checkpoint))
        events = trades.select("seq", *TRADE_FIELDS).unionByName(
            posts.selectExpr("upper(symbol) AS symbol", "recorded_time AS post_time"),
            allowMissingColumns=True,
        )
        return run.for_each_batch(events, self._process)

    def read(self) -> DataFrame:
        """Return one chart row for each symbol and minute with at least one trade."""
        candles = self.table.read().filter("trade_count > 0")
        return candles.select(
            *SERIES_KEY, *OHLCV, F.zeroifnull("tweet_count").alias("tweet_count")
        )

    def _process(self, batch: DataFrame, progress: Progress) -> None:
        with cached(batch):
            candles = partial_candles(batch.filter("post_time IS NULL"), MINUTE)
            post_counts = (
                batch.filter("post_time IS NOT NULL")
                .groupBy(
                    "symbol", floor_time("post_time", MINUTE).alias("recorded_time")
                )
                .agg(F.count("*").alias("tweet_count"))
            )
            self.table.add(
                candles.unionByName(post_counts, allowMissingColumns=True), progress
            )

    @staticmethod
    def _fold(partials: DataFrame) -> DataFrame:
        return fold_candles(partials, SERIES_KEY, counts=["trade_count", "tweet_count"])


class BreakoutAlerts:
    """Tracks trades outside the previous day's range, as one alert per symbol, day and direction."""

    _KEY = ("symbol", "day", "direction")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "symbol string, day date, direction string, level double, "
            "trade_time timestamp, seq bigint, price double, trade_count bigint"
        )
        self.table = KeyedTable(spark, path, schema, self._KEY, fold=self._fold)

    def start(
        self, trades: DataFrame, candles: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Check a stream of trades against the daily candles in `candles`."""
        day_start = floor_time("trade_time", DAY).alias("midnight")
        projected = trades.select("symbol", day_start, "trade_time", "seq", "price")
        return run.for_each_batch(
            projected, partial(self._process, candles.filter("frequency = 'day'"))
        )

    def read(self) -> DataFrame:
        """Return each alert with its first trade and the count of trades that broke its `level`."""
        return self.table.read().drop("seq")

    def _process(
        self, daily_candles: DataFrame, batch: DataFrame, progress: Progress
    ) -> None:
        """Record breakouts, reading only prior-day candles and not shuffling skewed symbols."""
        join_keys = ["symbol", "midnight"]
        with cached(batch):
            previous_days = (
                batch.select(F.unix_seconds(shift_timestamp("midnight", -DAY)))
                .distinct()
                .collect()
            )
            previous_day_starts = [
                F.timestamp_seconds(F.lit(seconds)) for (seconds,) in previous_days
            ]
            price_ranges = daily_candles.filter(
                F.col("recorded_time").isin(previous_day_starts)
            ).select(
                "symbol",
                shift_timestamp("recorded_time", DAY).alias("midnight"),
                finite_or_null("high").alias("high"),
                finite_or_null("low").alias("low"),
            )
            with cached(
                batch.groupBy(*join_keys).count().join(price_ranges, join_keys)
            ) as matched_ranges:
                self.table.add(
                    self._breakouts(
                        join_skewed_groups(batch, matched_ranges, join_keys, "count")
                    ),
                    progress,
                )

    @classmethod
    def _breakouts(cls, trades: DataFrame) -> DataFrame:
        # If a stored candle's high is below its low, one trade can break out in both directions.
        breakout_expr = """
            inline(array(struct('up' AS direction, high AS level, price > high AS broken),
                         struct('down' AS direction, low AS level, price < low AS broken)))
        """
        breakouts = trades.selectExpr("*", breakout_expr, "1L AS trade_count").filter(
            "broken"
        )
        return cls._fold(breakouts.withColumn("day", utc_date("midnight")))

    @classmethod
    def _fold(cls, alerts: DataFrame) -> DataFrame:
        first_trade = F.min(F.struct("trade_time", "seq", "price", "level")).alias(
            "first"
        )
        return (
            alerts.groupBy(*cls._KEY)
            .agg(first_trade, F.sum("trade_count").alias("trade_count"))
            .select(*cls._KEY, "first.*", "trade_count")
        )
