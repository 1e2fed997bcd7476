"""Helpers for building small synthetic test inputs and collecting results."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapetalk.operators.mentions import score_posts
from tapetalk.schemas import CAPTURE_SCHEMAS, RECORD_SCHEMA, TRADE_SCHEMA
from tapetalk.sources.archive import HEADER


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def millis(instant: datetime) -> int:
    return (instant - at("1970-01-01")) // timedelta(milliseconds=1)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def trades(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build valid trades from (symbol, price, quantity, time) tuples, numbered in input order."""
    return make_dataframe(
        spark, TRADE_SCHEMA, [(seq, *row) for seq, row in enumerate(rows)]
    )


def posts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build scored posts from (symbol, time, content) tuples with an optional rating."""
    padded_rows = [(seq, *row, None)[:5] for seq, row in enumerate(rows)]
    return score_posts(make_dataframe(spark, CAPTURE_SCHEMAS["posts"], padded_rows))


def make_topic_records(
    spark: SparkSession, payloads: Iterable[str | bytes | None]
) -> DataFrame:
    """Build topic records with timestamps one second apart."""
    return make_dataframe(
        spark,
        RECORD_SCHEMA,
        [
            (seq, at("2024-01-01") + timedelta(seconds=seq), as_bytes(payload))
            for seq, payload in enumerate(payloads)
        ],
    )


def as_bytes(payload: str | bytes | None) -> bytes | None:
    return payload.encode() if isinstance(payload, str) else payload


def make_trade_message(without: str = "", **overrides: object) -> str:
    """Build an 11-key JSON exchange trade message, applying `overrides` and omitting `without`."""
    fields = {
        "e": "trade",
        "E": 1,
        "s": "AB",
        "t": 7,
        "p": "1.5",
        "q": "2",
        "b": 1,
        "a": 2,
    }
    fields |= {"T": 1736400000123, "m": True, "M": True} | overrides
    return json.dumps({key: value for key, value in fields.items() if key != without})


def write_archive_file(root: Path, relative_path: str, *lines: str) -> None:
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (",".join(HEADER), *lines)))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with timestamps as UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        values(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )
