"""DuckDB SQL fragments shared by the `_sql` modules. Timestamps are timezone-naive UTC."""

from __future__ import annotations

from collections.abc import Iterable

from tapetalk.functions.grains import GRAINS
from tapetalk.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS

DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Matches, in hex, a multi-byte UTF-8 sequence, its longest valid prefix, or a single byte.
_UTF8_UNIT = (
    "(?:C[2-9A-F]|D.)[89AB]."
    "|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?"
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}"
    "|.."
)
DECODED_PAYLOAD = f"""
    coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(hex(payload), '{_UTF8_UNIT}'),
        lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))), ''))"""


def to_utc(column: str) -> str:
    """Return SQL that converts a stored timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def grains(names: Iterable[str] = GRAINS) -> str:
    """Return a SQL relation with one `frequency` row per grain."""
    return f"unnest({list(names)}) AS grains(frequency)"


def is_decimal(expr: str) -> str:
    """Return a SQL predicate that checks whether `expr` is a finite decimal number."""
    is_finite = f"isfinite(try_cast({expr} AS DOUBLE))"
    return f"coalesce(regexp_full_match({expr}, {DECIMAL}) AND {is_finite}, false)"


def score(
    positive: Iterable[str] = POSITIVE_WORDS, negative: Iterable[str] = NEGATIVE_WORDS
) -> str:
    """Return SQL for the lexicon-based sentiment score of `content`."""
    has_pos, has_neg = (
        " OR ".join(f"contains(content, '{w}')" for w in words)
        for words in (positive, negative)
    )
    return f"CASE WHEN {has_pos} THEN 1 WHEN {has_neg} THEN -1 WHEN content IS NOT NULL THEN 0 END"


def color(total: str) -> str:
    """Return SQL that maps the sign of a sentiment total to a hex color."""
    return f"CASE sign({total}) WHEN 1 THEN '#5CFF5C' WHEN -1 THEN '#FF5C5C' ELSE '#5C5CFF' END"


def pearson(x: str, y: str) -> str:
    """Return SQL for Pearson correlation, null for fewer than three rows or a constant input."""
    is_defined = f"count(*) >= 3 AND min({x}) < max({x}) AND min({y}) < max({y})"
    return f"CASE WHEN {is_defined} THEN corr({x}, {y}) END"


def ohlcv(order: str = "trade_time, seq") -> str:
    """Return SQL for the open, high, low, close and volume aggregates."""
    return f"""
        arg_min(price, ({order})) AS open, max(price) AS high, min(price) AS low,
        arg_max(price, ({order})) AS close, sum(quantity) AS volume"""


def candles(
    trades: str,
    order: str = "trade_time, seq",
    names: Iterable[str] = GRAINS,
    extra: str = "",
) -> str:
    """Return a subquery that aggregates the `trades` relation into candles at the given grains."""
    return f"""(
        SELECT symbol, frequency, date_trunc(frequency, trade_time) AS recorded_time,
               {ohlcv(order)} {extra}
        FROM {trades}, {grains(names)} GROUP BY 1, 2, 3)"""


def mentions(posts: str) -> str:
    """Return a subquery that aggregates the `posts` relation into mention totals at all grains."""
    return f"""(
        SELECT symbol, frequency, date_trunc(frequency, recorded_time) AS recorded_time,
               count(*) AS tweet_count, sum({score()})::BIGINT AS sentiment
        FROM {posts}, {grains()} GROUP BY 1, 2, 3)"""


def validated_lines(lines: str) -> str:
    """Return a subquery that parses `line_text` in `lines` and sets `reason` on invalid rows."""
    return f"""(
        SELECT * EXCLUDE (f), upper(f[1]) AS symbol, try_cast(f[2] AS DOUBLE) AS price,
               try_cast(f[3] AS DOUBLE) AS quantity,
               try(epoch_ms(try_cast(f[4] AS BIGINT))) AS trade_time,
               CASE WHEN line_text IS NULL THEN 'null_payload'
                    WHEN len(f) <> 4 THEN 'field_count'
                    WHEN f[1] = '' THEN 'empty_symbol'
                    WHEN NOT {is_decimal("f[2]")} THEN 'bad_price'
                    WHEN NOT {is_decimal("f[3]")} THEN 'bad_quantity'
                    WHEN NOT regexp_full_match(f[4], '[0-9]{{1,13}}') THEN 'bad_time'
               END AS reason
        FROM (SELECT *, string_split(line_text, ',') AS f FROM {lines}))"""


TRADES = f"""(
    SELECT seq, upper(symbol) AS symbol, price, quantity,
           try(epoch_ms(trade_time_ms)) AS trade_time, {to_utc("arrived_at")} AS arrived_at
    FROM trades
    WHERE symbol IS NOT NULL AND isfinite(price) AND isfinite(quantity)
      AND trade_time_ms BETWEEN 0 AND 9999999999999)"""

PRICED_TRADES = f"(SELECT * FROM {TRADES} WHERE price > 0 AND quantity > 0)"

POSTS = f"""(
    SELECT seq, lower(symbol) AS symbol, {to_utc("recorded_time")} AS recorded_time, content, rating,
           {score()} AS sentiment
    FROM posts WHERE symbol IS NOT NULL AND recorded_time IS NOT NULL AND content IS NOT NULL)"""

VALIDATED_RECORDS = validated_lines(
    f"""(SELECT seq, {to_utc("record_time")} AS record_time, {DECODED_PAYLOAD} AS line_text
         FROM trade_records)"""
)

TOPIC_TRADES = f"(SELECT * FROM {VALIDATED_RECORDS} WHERE reason IS NULL)"

TOPIC_POSTS = f"""(
    SELECT seq, lower(regexp_extract(text, '^"([^"]+)"', 1)) AS symbol,
           {to_utc("record_time")} AS recorded_time,
           regexp_extract(text, '(?s)^"[^"]+","(.*)"$', 1) AS content
    FROM (SELECT *, {DECODED_PAYLOAD} AS text FROM post_records)
    WHERE regexp_full_match(text, '(?s)"[^"]+",".*"'))"""

FEED_TRADES = f"""(
    SELECT seq, upper(j ->> 's') AS symbol, try_cast(j ->> 'p' AS DOUBLE) AS price,
           try_cast(j ->> 'q' AS DOUBLE) AS quantity,
           try(epoch_ms(try_cast(j ->> 'T' AS BIGINT))) AS trade_time,
           try_cast(regexp_extract(j -> 't', '^[0-9]{{1,18}}$') AS BIGINT) AS trade_number
    FROM (SELECT seq, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM feed_messages)
    WHERE json_type(j) = 'OBJECT' AND len(json_keys(j)) = 11
      AND json_type(j, '$.s') = 'VARCHAR' AND (j ->> 's') <> ''
      AND {is_decimal("(j ->> 'p')")} AND {is_decimal("(j ->> 'q')")}
      AND regexp_full_match(j -> 'T', '[0-9]{{1,13}}'))"""

FIRST_FIVE_PAIRS = "(SELECT upper(symbol) FROM watchlist ORDER BY list_no LIMIT 5)"

_ARCHIVE_PATH = (
    r"'^/tradeData/([1-9][0-9]{0,3}/[1-9][0-9]?/[1-9][0-9]?)/tradeData\.([0-9]{1,18})$'"
)

ARCHIVE_LINES = validated_lines(f"""(SELECT *,
                try_strptime(regexp_extract(file_path, {_ARCHIVE_PATH}, 1), '%Y/%m/%d')::DATE
                    AS arrival_date,
                try_cast(regexp_extract(file_path, {_ARCHIVE_PATH}, 2) AS BIGINT) AS file_epoch
         FROM archive_lines WHERE arrival_date IS NOT NULL)""")

ARCHIVE_TRADES = f"(SELECT * FROM {ARCHIVE_LINES} WHERE reason IS NULL)"

STORED_CANDLES = f"""(
    SELECT symbol, frequency, {to_utc("recorded_time")} AS recorded_time,
           open, high, low, close, volume, open_ms, close_ms
    FROM stored_candles)"""

STORED_MENTIONS = f"""(
    SELECT symbol, frequency, {to_utc("recorded_time")} AS recorded_time,
           tweet_count::BIGINT AS tweet_count, sentiment::BIGINT AS sentiment
    FROM stored_mentions)"""

STORED_POSTS = f"""(
    SELECT symbol, {to_utc("recorded_time")} AS recorded_time, content FROM stored_posts)"""

FIRST_AND_LAST_MS = (
    ", epoch_ms(min(trade_time)) AS open_ms, epoch_ms(max(trade_time)) AS close_ms"
)


def merged_candles(trades: str, order: str, join: str = "FULL") -> str:
    """Return a subquery that merges the stored candles with candles built from `trades`."""

    def merge_column(name: str, merge_expr: str) -> str:
        return f"""CASE WHEN n.open IS NULL THEN s.{name} WHEN isfinite(s.{name}) THEN {merge_expr}
                        ELSE n.{name} END AS {name}"""

    use_stored_open = (
        "n.open IS NULL OR isfinite(s.open) AND (n.open_ms < s.open_ms) IS NOT TRUE"
    )
    use_stored_close = "n.open IS NULL OR isfinite(s.close) AND s.close_ms > n.close_ms"
    return f"""(
        SELECT symbol, frequency, recorded_time,
               if({use_stored_open}, s.open, n.open) AS open,
               {merge_column("high", "greatest(s.high, n.high)")},
               {merge_column("low", "least(s.low, n.low)")},
               if({use_stored_close}, s.close, n.close) AS close,
               {merge_column("volume", "s.volume + n.volume")},
               if({use_stored_open}, s.open_ms, n.open_ms) AS open_ms,
               if({use_stored_close}, s.close_ms, n.close_ms) AS close_ms
        FROM {STORED_CANDLES} s {join} JOIN {candles(trades, order, extra=FIRST_AND_LAST_MS)} n
        USING (symbol, frequency, recorded_time))"""


def merged_mentions(posts: str) -> str:
    """Return a query that adds the mention totals from `posts` to the stored totals."""
    return f"""
        SELECT symbol, frequency, recorded_time,
               coalesce(coalesce(s.tweet_count, 0) + n.tweet_count, s.tweet_count) AS tweet_count,
               coalesce(coalesce(s.sentiment, 0) + n.sentiment, s.sentiment) AS sentiment
        FROM {STORED_MENTIONS} s FULL JOIN {mentions(posts)} n
        USING (symbol, frequency, recorded_time)"""


def priced_candles(grain: str) -> str:
    """Return a candle subquery at one grain, using trades with positive price and quantity."""
    return candles(PRICED_TRADES, names=[grain], extra=", count(*) AS trade_count")


def consecutive_returns(grain: str) -> str:
    """Return a subquery of log returns between adjacent time buckets that both have trades."""
    return f"""(
        WITH closes AS {priced_candles(grain)}
        SELECT now.symbol, now.recorded_time, ln(now.close / earlier.close) AS log_return
        FROM closes now JOIN closes earlier ON now.symbol = earlier.symbol
         AND now.recorded_time = earlier.recorded_time + INTERVAL 1 {grain})"""
