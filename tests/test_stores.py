"""Tests for jobs backed by an external store, simulated with local files."""

from __future__ import annotations

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tapetalk.jobs.candles import backfill_candles
from tapetalk.operators.candles import ohlcv_all_grains
from tapetalk.operators.mentions import mention_stats_all_grains
from tapetalk.schemas import CAPTURE_SCHEMAS, MENTION_SCHEMA, POST_SCHEMA, TRADE_SCHEMA
from tapetalk.sources.archive import NumberedArchive
from tapetalk.sources.stores import ConnectorTable, ServingStore, StoreBackedTable
from tapetalk.streaming.drills import PlannedCrash
from tests.rows import (
    at,
    make_dataframe,
    millis,
    sorted_values,
    values,
    write_archive_file,
)

NOON = at("2025-01-09 12:00")

# Synthetic post texts that text-based formats often fail to round-trip.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '""',
    '"',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#",
    " a,b ",
    "\0",
    "é😀",
]
EDGE_CASE_TEXTS += ["a\nb", "a\r\nb", "a\rb", "\r", "\n", "\t", "﻿", " ", "x" * 10**6]


@pytest.fixture
def store(tmp_path):
    return ServingStore("parquet", {"path": f"{tmp_path}/store/{{table}}"})


def mentions(spark, **counts):
    return make_dataframe(
        spark,
        MENTION_SCHEMA,
        [(symbol, "hour", NOON, n, None) for symbol, n in counts.items()],
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_values_round_trip_through_file_format(spark, tmp_path, file_format):
    table_options = {
        kind: {"path": str(tmp_path / kind)} for kind in ("posts", "candles")
    }
    store = ServingStore(file_format, table_options=table_options)
    timestamp = NOON.replace(microsecond=123456)
    posts = [
        (f"#{seq:02}", timestamp, text, seq) for seq, text in enumerate(EDGE_CASE_TEXTS)
    ]
    store.load("posts", make_dataframe(spark, POST_SCHEMA, posts))
    assert sorted_values(store.table(spark, "posts").read()) == posts

    candle = ("", "day", NOON, nan, inf, -inf, None, 0.1 + 0.2, 2**62 + 1, None)
    candles_df = make_dataframe(spark, CAPTURE_SCHEMAS["stored_candles"], [candle])
    store.load("candles", candles_df)
    stored_rows = values(store.table(spark, "candles").read(), *candles_df.columns)
    assert repr(stored_rows) == repr(values(candles_df))


def test_add_increments_stored_totals_idempotently(spark, tmp_path, store):
    store.load("mentions", mentions(spark, a=5, b=7))
    table = StoreBackedTable(spark, store, "mentions", str(tmp_path / "journal"))
    for batch_id in (0, 0, 1):
        table.add(mentions(spark, a=1, c=10), {"job": batch_id})
    totals = sorted_values(table.store.read(), "symbol", "tweet_count")
    assert totals == [("a", 7), ("b", 7), ("c", 20)]


@pytest.mark.parametrize(
    "kind, roll_up, count",
    [
        ("candles", ohlcv_all_grains, "trade_count"),
        ("mentions", mention_stats_all_grains, "tweet_count"),
    ],
)
def test_batch_input_is_evaluated_once(spark, tmp_path, store, kind, roll_up, count):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(symbol):
        read_count.add(1)
        return symbol

    schema = f"{TRADE_SCHEMA}, recorded_time timestamp, sentiment int"
    df = make_dataframe(
        spark, schema, [(seq, "AB", 5.0, 1.0, NOON, NOON, 1) for seq in range(10)]
    )
    table = StoreBackedTable(spark, store, kind, str(tmp_path / "journal"))
    table.add(roll_up(df))
    table.add(roll_up(df.withColumn("symbol", count_reads("symbol"))))
    assert values(table.store.read(), count) == [(20,)] * 6
    assert read_count.value == 10


def test_add_increments_only_latest_totals_of_affected_keys(spark, tmp_path, store):
    def make_batch(*counts):
        return make_dataframe(
            spark,
            MENTION_SCHEMA,
            [(symbol, "hour", NOON, n, None) for symbol, n in counts],
        )

    store.load("mentions", make_batch(("a", 100), ("b", 100), (None, 100)))
    store.load("mentions", make_batch(("a", 5), ("a", 5), ("b", 7), ("", None)))
    table = StoreBackedTable(spark, store, "mentions", str(tmp_path / "journal"))
    table.add(make_batch(("a", 1), ("a", 1), ("", 3), (None, 2), (None, 2)))
    table.add(make_batch())
    # A null key matches no stored row, so its new total replaces the old one.
    expected = {"a": 7, "b": 7, "": 3, None: 4}
    assert dict(values(table.store.read(), "symbol", "tweet_count")) == expected
    assert spark.read.parquet(table.store.options["path"]).count() == 3 + 4 + 3


def test_retry_completes_partial_store_write(spark, tmp_path, store, monkeypatch):
    write_archive_file(
        tmp_path / "archive", "2025/1/9/tradeData.1", f"AB,5,7,{millis(NOON)}"
    )
    original_upsert = ConnectorTable.upsert

    def fail_after_partial_upsert(table, totals):
        original_upsert(table, totals.filter("frequency = 'day'"))
        raise PlannedCrash

    def run_backfill():
        table = StoreBackedTable(spark, store, "candles", str(tmp_path / "journal"))
        backfill_candles(NumberedArchive(str(tmp_path / "archive")), table, "2025/1/9")

    with monkeypatch.context() as patch, pytest.raises(PlannedCrash):
        patch.setattr(ConnectorTable, "upsert", fail_after_partial_upsert)
        run_backfill()
    run_backfill()
    assert values(store.table(spark, "candles").read(), "volume") == [(7,)] * 6
