"""The candle, mention and post tables. See `stores` for their external-store equivalents."""

from __future__ import annotations

import sys
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tapetalk.operators.candles import fold_candles
from tapetalk.operators.mentions import fold_mentions, surviving_posts
from tapetalk.schemas import (
    CANDLE_SCHEMA,
    MENTION_SCHEMA,
    POST_SCHEMA,
    POST_KEY,
    ROLLUP_ORDER,
)
from tapetalk.sources.keyed_table import KeyedTable, Progress

# Each table's schema, key columns, and merge function for rows that share a key.
LAYOUTS = {
    "candles": (CANDLE_SCHEMA, ROLLUP_ORDER, fold_candles),
    "mentions": (MENTION_SCHEMA, ROLLUP_ORDER, fold_mentions),
    "posts": (POST_SCHEMA, POST_KEY, surviving_posts),
}

_WEEK_SECONDS = 7 * 24 * 3600
WEEK_BLOCK_EXPR = f"floor(unix_seconds(recorded_time) / {_WEEK_SECONDS})"


def open_table(spark: SparkSession, kind: str, path: str) -> KeyedTable:
    """Open the table for a `kind` in `LAYOUTS`, partitioned into seven-day blocks."""
    schema, key_cols, merge_fn = LAYOUTS[kind]
    return KeyedTable(
        spark, path, schema, key_cols, fold=merge_fn, block=WEEK_BLOCK_EXPR
    )


def blocks_between(start: datetime, end: datetime | None = None) -> range:
    """Return the blocks that overlap a time range, for partition pruning in a table's `read`."""
    last_block = sys.maxsize if end is None else int(end.timestamp() // _WEEK_SECONDS)
    return range(int(start.timestamp() // _WEEK_SECONDS), last_block + 1)


def candle_table(spark: SparkSession, path: str) -> KeyedTable:
    """Candles per symbol, grain and bucket. Added candles merge with the stored ones."""
    return open_table(spark, "candles", path)


def mention_table(spark: SparkSession, path: str) -> KeyedTable:
    """Mentions per symbol, grain and bucket. Added counts sum with the stored ones."""
    return open_table(spark, "mentions", path)


def post_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the post table, deduplicated by symbol and timestamp to keep the highest `seq`."""
    return open_table(spark, "posts", path)


class AdditiveTable(Protocol):
    """A sink that incrementally merges a batch's posts or partial rollups.

    `path` is the folder where its progress is stored.
    """

    spark: SparkSession
    path: str

    def progress(self) -> dict[str, int]:
        """Return the highest committed position for each progress key."""

    def add(self, partials: DataFrame, progress: Progress | None = None) -> DataFrame:
        """Merge `partials` into the table unless `progress` is committed, and return them."""


class TotalsTable(Protocol):
    """A sink that upserts absolute totals by key."""

    def read(self) -> DataFrame:
        """Return the stored rows."""

    def upsert(self, totals: DataFrame, progress: Progress | None = None) -> None:
        """Write `totals`, replacing existing rows with the same key."""
