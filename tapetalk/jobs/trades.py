"""Batch jobs for raw trades: quarantine invalid records and compact the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk.functions.grains import utc_date
from tapetalk.operators.ingest import accepted, validate_trade_records
from tapetalk.schemas import RECORD_SCHEMA, TRADE_SCHEMA
from tapetalk.sources.archive import Archive
from tapetalk.sources.keyed_table import KeyedTable
from tapetalk.sources.topics import Topic


def accepted_trade_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of valid trades, keyed by the source record's `seq`."""
    return KeyedTable(spark, path, TRADE_SCHEMA, ["seq"])


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected records, which retains their raw bytes for repair and replay."""
    return KeyedTable(
        spark, path, f"{RECORD_SCHEMA}, reason string, line_text string", ["seq"]
    )


def quarantine_trades(
    source: Topic, trades: KeyedTable, quarantine: KeyedTable
) -> None:
    """Validate each record in the topic and upsert it into either `trades` or `quarantine`."""
    validated_df = validate_trade_records(source.read(trades.spark))
    trades.upsert(accepted(validated_df))
    quarantine.upsert(validated_df.filter("reason IS NOT NULL"))


def trade_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the trade history table, partitioned by trade date and sorted by symbol and time.

    Duplicates are retained.
    """
    schema = (
        "trade_date date, symbol string, price double, quantity double, trade_time timestamp, "
        "arrival_date date, source_file string"
    )
    return KeyedTable(
        spark, path, schema, ["symbol", "trade_time"], partition_by=["trade_date"]
    )


def compact_archive(archive: Archive, history: KeyedTable) -> None:
    """Compact the CSV archive into Parquet, moving late trades to their trade date's partition."""
    trades_df = archive.read(history.spark).withColumn(
        "trade_date", utc_date("trade_time")
    )
    # Rebalancing writes one file for a small partition and evenly sized files for a large one.
    history.replace(trades_df.hint("rebalance", "trade_date"))


def build_history_manifest(history_df: DataFrame) -> DataFrame:
    """Summarize the contents and lineage of the compacted history by trade date and symbol."""
    return history_df.groupBy("trade_date", "symbol").agg(
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.count_distinct("source_file").alias("source_files"),
        F.expr("count_if(arrival_date <> trade_date)").alias("moved_trades"),
    )
