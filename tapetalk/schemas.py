"""Explicit schemas. Nothing is inferred, so reads avoid an extra pass over their files."""

# Schema shared by all topic records: offset, timestamp and raw payload.
RECORD_SCHEMA = "seq bigint, record_time timestamp, payload binary"

# Candles and mentions are keyed by symbol, grain and bucket start. The grain is part of the key
# because the minute, hour and day buckets that begin at midnight have the same start time.
ROLLUP_KEY = ("symbol", "frequency", "recorded_time")
# The same key in file sort order. Every read filters by grain, and most also filter by symbol.
ROLLUP_ORDER = ("frequency", "symbol", "recorded_time")
POST_KEY = ("symbol", "recorded_time")

TRADE_FIELDS = ("symbol", "price", "quantity", "trade_time")
OHLCV = ("open", "high", "low", "close", "volume")

# A candle stores the time and seq of its first and last trades so late trades can be merged in.
CANDLE_VALUES_SCHEMA = (
    "open double, high double, low double, close double, volume double, "
    "open_ms bigint, open_seq bigint, close_ms bigint, close_seq bigint, trade_count bigint"
)
CANDLE_SCHEMA = (
    f"symbol string, frequency string, recorded_time timestamp, {CANDLE_VALUES_SCHEMA}"
)
MENTION_SCHEMA = (
    "symbol string, frequency string, recorded_time timestamp, "
    "tweet_count bigint, sentiment bigint"
)
POST_SCHEMA = "symbol string, recorded_time timestamp, content string, seq bigint"
TRADE_SCHEMA = (
    "seq bigint, symbol string, price double, quantity double, trade_time timestamp"
)

# Table schemas for a capture, which is a folder with a Parquet snapshot of each system input.
CAPTURE_SCHEMAS = {
    "trades": (
        "seq bigint, symbol string, price double, quantity double, "
        "trade_time_ms bigint, arrived_at timestamp"
    ),
    "posts": "seq bigint, symbol string, recorded_time timestamp, content string, rating int",
    "feed_messages": "seq bigint, received_at timestamp, payload string",
    "trade_records": RECORD_SCHEMA,
    "post_records": RECORD_SCHEMA,
    "archive_lines": "file_path string, line_no bigint, line_text string",
    "stored_posts": "symbol string, recorded_time timestamp, content string",
    "stored_candles": (
        "symbol string, frequency string, recorded_time timestamp, open double, high double, "
        "low double, close double, volume double, open_ms bigint, close_ms bigint"
    ),
    "stored_mentions": (
        "symbol string, frequency string, recorded_time timestamp, tweet_count int, sentiment int"
    ),
    "watchlist": "list_no bigint, symbol string",
    "pair_listings": "symbol string, base_asset string, quote_asset string",
    "dashboard_requests": (
        "request_id bigint, route string, symbol string, frequency string, "
        "start_time string, end_time string"
    ),
}
