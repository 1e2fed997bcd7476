"""Parse raw messages and topic records into typed trades and posts.

All functions support both batch and streaming DataFrames and never fail on malformed data. Trade
symbols are normalized to upper case and post symbols to lower case; whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.evaluation import with_columns_once
from tapetalk.functions.numbers import (
    MILLIS_LIMIT,
    all_finite,
    validate_count,
    try_parse_decimal,
    try_parse_epoch_millis,
)
from tapetalk.functions.text import decode_utf8
from tapetalk.schemas import TRADE_FIELDS

# The exchange's trade messages have this many keys; its control messages have fewer.
TRADE_MESSAGE_KEY_COUNT = 11

# A variant preserves its JSON type, a string accepts any value, and a bigint accepts only integers.
# Column names are case-insensitive, so `T` and `t` are renamed before use.
_WRAPPED_MESSAGE_SCHEMA = (
    "struct<message struct<s variant, p string, q string, T long, t long>, seal long>"
)
_RENAMED_MESSAGE_SCHEMA = _WRAPPED_MESSAGE_SCHEMA.replace(
    "T long, t long", "millis long, number long"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_TRADE_NUMBER = 10**18 - 1

# A post record is "symbol","content". This is not valid CSV because the content is not escaped.
_ENVELOPE_PATTERN = r'(?s)\A"[^"]++",".*"\z'


def clean_trades(trades: DataFrame) -> DataFrame:
    """Keep typed trades with a non-null symbol, finite amounts and an in-range `trade_time_ms`."""
    is_valid = (
        F.isnotnull("symbol")
        & all_finite("price", "quantity")
        & F.col("trade_time_ms").between(0, MILLIS_LIMIT - 1)
    )
    # The optimizer may reorder filters, so clamp the value to make the conversion safe on any row.
    clamped_ms = F.greatest(F.least("trade_time_ms", F.lit(MILLIS_LIMIT)), F.lit(0))
    return (
        trades.filter(is_valid)
        .withColumns(
            {"symbol": F.upper("symbol"), "trade_time": F.timestamp_millis(clamped_ms)}
        )
        .drop("trade_time_ms")
    )


def trades_between(trades: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return cleaned trades in [`start`, `end`), using the raw column for predicate pushdown."""
    start_ms, end_ms = (round(bound.timestamp() * 1000) for bound in (start, end))
    return clean_trades(
        trades.filter(F.col("trade_time_ms").between(start_ms, end_ms - 1))
    )


def priced_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a positive price and quantity, as required for ratios and logarithms."""
    return trades.filter("price > 0 AND quantity > 0")


def clean_posts(posts: DataFrame) -> DataFrame:
    """Drop posts with a null symbol, timestamp or content. Posts with empty content are kept."""
    is_complete = (
        "symbol IS NOT NULL AND recorded_time IS NOT NULL AND content IS NOT NULL"
    )
    return posts.filter(is_complete).withColumn("symbol", F.lower("symbol"))


def parse_trade_fields(df: DataFrame, fields: Sequence[Column]) -> DataFrame:
    """Parse four string `fields` into typed trade columns, with a rejection `reason` if invalid."""
    symbol, price, quantity, epoch_ms = fields
    parsed = with_columns_once(
        df,
        symbol=F.upper(symbol),
        price=try_parse_decimal(price),
        quantity=try_parse_decimal(quantity),
        trade_time=try_parse_epoch_millis(epoch_ms),
    )
    return parsed.withColumn(
        "reason",
        F.when(F.expr("symbol IS NULL OR symbol = ''"), "empty_symbol")
        .when(~all_finite("price"), "bad_price")
        .when(~all_finite("quantity"), "bad_quantity")
        .when(F.isnull("trade_time"), "bad_time"),
    )


def validate_trade_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` as `symbol,price,quantity,epoch_ms`. Valid lines have a null `reason`."""
    # Splitting into at most five parts is enough to detect extra fields.
    split_lines = lines.withColumn("fields", F.split("line_text", ",", 5))
    parsed = parse_trade_fields(
        split_lines, [F.get("fields", index) for index in range(4)]
    )
    reason = (
        F.when(F.isnull("line_text"), "null_payload")
        .when(F.size("fields") != 4, "field_count")
        .otherwise(F.col("reason"))
    )
    return parsed.withColumn("reason", reason).drop("fields")


def validate_trade_records(records: DataFrame) -> DataFrame:
    """Decode trade topic payloads and validate them with `validate_trade_lines`."""
    return validate_trade_lines(
        records.withColumn("line_text", decode_utf8(F.col("payload")))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reason` column."""
    return validated.filter("reason IS NULL").drop("reason")


def parse_trade_records(records: DataFrame) -> DataFrame:
    """Parse trade topic records into valid trades, keeping their `seq` and `record_time`."""
    return accepted(validate_trade_records(records)).select(
        "seq", "record_time", *TRADE_FIELDS
    )


def encode_trade_records(trades: DataFrame) -> DataFrame:
    """Serialize trades without losing numeric precision. The inverse of `parse_trade_records`.

    Fields are not quoted, so a symbol that is empty or contains a comma cannot round-trip.
    Such records get a rejection `reason`, as in `validate_trade_records`.
    """
    line = F.concat_ws(",", "symbol", "price", "quantity", F.unix_millis("trade_time"))
    reason = F.when(F.col("symbol") == "", "empty_symbol")
    reason = reason.when(F.col("symbol").contains(","), "comma_in_symbol").alias(
        "reason"
    )
    return trades.select(
        "seq", "record_time", line.cast("binary").alias("payload"), reason
    )


def parse_feed_messages(messages: DataFrame) -> DataFrame:
    """Parse trades from the exchange's JSON messages, including `trade_number` when valid.

    A trade is an object with exactly 11 keys, including a string `s`, decimals `p` and `q` given
    as strings or numbers, and an integer `T`.
    """
    # The JSON parser ignores trailing text after a complete value. Wrapping the message in an
    # object that ends with its checksum turns trailing text into a parse error or missing checksum.
    checksum = F.xxhash64("text")
    wrapped_json = F.concat(
        F.lit('{"message":'), "text", F.lit(',"seal":'), checksum, F.lit("}")
    )
    objects = with_columns_once(
        messages.withColumn("text", decode_utf8(F.col("payload"))),
        parsed=F.from_json(
            wrapped_json, _WRAPPED_MESSAGE_SCHEMA, _STRICT_JSON_OPTIONS
        ).cast(_RENAMED_MESSAGE_SCHEMA),
        keys=F.size(F.json_object_keys("text")),
    ).filter(
        (F.col("keys") == TRADE_MESSAGE_KEY_COUNT) & (F.col("parsed.seal") == checksum)
    )
    fields = (
        "if(schema_of_variant(s) = 'STRING', string(s), NULL)",
        "p",
        "q",
        "string(millis)",
    )
    trades = parse_trade_fields(
        objects.selectExpr("*", "parsed.message.*"), [*map(F.expr, fields)]
    )
    trade_number_sql = (
        f"if(number BETWEEN 0 AND {_MAX_TRADE_NUMBER}, number, NULL) AS trade_number"
    )
    return accepted(trades).selectExpr(
        "seq", "record_time", *TRADE_FIELDS, trade_number_sql
    )


def parse_post_records(records: DataFrame) -> DataFrame:
    """Parse post topic records, using `record_time` as the post time. Drop malformed records."""
    return (
        records.withColumn("text", decode_utf8(F.col("payload")))
        .filter(F.isnotnull("record_time") & F.col("text").rlike(_ENVELOPE_PATTERN))
        .withColumn("symbol_end", F.locate('"', "text", 2))
        .selectExpr(
            "seq",
            "lower(substring(text, 2, symbol_end - 2)) AS symbol",
            "record_time AS recorded_time",
            "substring(text, symbol_end + 3, length(text) - symbol_end - 3) AS content",
        )
    )


def watched_symbols(watchlist: DataFrame) -> DataFrame:
    """Return distinct non-empty watchlist symbols in upper case, each with its lowest `list_no`."""
    return (
        watchlist.filter("symbol <> ''")
        .groupBy(F.upper("symbol").alias("symbol"))
        .agg(F.min("list_no").alias("list_no"))
    )


def filter_by_watchlist(
    df: DataFrame, watchlist: DataFrame, limit: int | None = None
) -> DataFrame:
    """Keep rows whose upper-case symbol is on the watchlist, or in its first `limit` entries."""
    if limit is None:
        return df.join(
            watchlist.select(F.upper("symbol").alias("symbol")), "symbol", "semi"
        )
    entries = watchlist.orderBy("list_no").limit(
        validate_count(limit, "the number of pairs")
    )
    return df.join(
        F.broadcast(entries.select(F.upper("symbol").alias("symbol"))), "symbol", "semi"
    )
