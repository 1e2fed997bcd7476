"""DuckDB SQL equivalents of `plans.streams`, written as batch queries over the full input."""

from tapetalk.plans.jobs_sql import CANDLE_BACKFILL_JOB, RECENT_POSTS_UPSERT
from tapetalk.plans.shared_sql import (
    ARCHIVE_LINES,
    ARCHIVE_TRADES,
    FEED_TRADES,
    FIRST_FIVE_PAIRS,
    POSTS,
    PRICED_TRADES,
    STORED_CANDLES,
    TOPIC_POSTS,
    TOPIC_TRADES,
    TRADES,
    candles,
    color,
    grains,
    mentions,
    merged_candles,
    merged_mentions,
    ohlcv,
    score,
)


def _chart_sql(trades: str, order: str, grain: str) -> str:
    return f"""
        SELECT c.* EXCLUDE (frequency), coalesce(posted, 0) AS tweet_count
        FROM {candles(trades, order, [grain])} c LEFT JOIN (
            SELECT upper(symbol) AS symbol, date_trunc('{grain}', recorded_time) AS recorded_time,
                   count(*) AS posted
            FROM {TOPIC_POSTS} GROUP BY 1, 2
        ) USING (symbol, recorded_time)"""


_WATCHED_FEED = f"(SELECT * FROM {FEED_TRADES} WHERE symbol IN {FIRST_FIVE_PAIRS})"
_LINE_FIELDS = "symbol, price, quantity, epoch_ms(trade_time) AS trade_time_ms"

FEED_PUBLISH_JOB = f"SELECT {_LINE_FIELDS} FROM {_WATCHED_FEED}"

TRADE_TOPIC_SINK = (
    f"SELECT {_LINE_FIELDS} FROM {TRADES} WHERE regexp_full_match(symbol, '[^,]+')"
)

TRADE_TOPIC_SOURCE = (
    f"SELECT seq, symbol, price, quantity, trade_time FROM {TOPIC_TRADES}"
)

POST_TOPIC_SOURCE = f"SELECT symbol, recorded_time, content, seq FROM {TOPIC_POSTS}"

TRADE_ARCHIVE_JOB = f"""
SELECT year(record_time)::INT AS year, month(record_time)::INT AS month,
       day(record_time)::INT AS day, symbol, price, quantity, trade_time
FROM {TOPIC_TRADES}
"""

INCREMENTAL_CANDLES = f"SELECT * FROM {candles(ARCHIVE_TRADES, 'trade_time, price')}"

CANDLE_FOLLOW_JOB = f"""
WITH taken AS (
    SELECT * FROM {ARCHIVE_LINES} WHERE arrival_date >= '2025-01-09' AND file_epoch > 1736424000
), usable AS (SELECT * FROM taken WHERE reason IS NULL)
SELECT * EXCLUDE (open_ms, close_ms),
       (SELECT coalesce(max(file_epoch), 1736424000) FROM taken) AS next_mark
FROM {merged_candles("usable", "trade_time, price")}
"""

POST_STREAM_JOB = merged_mentions(TOPIC_POSTS)

POST_STREAM_RESTART = f"""
SELECT symbol, recorded_time::DATE AS day, count(DISTINCT recorded_time) AS kept_posts,
       count(*) AS tweet_count, sum({score()})::BIGINT AS sentiment
FROM {TOPIC_POSTS} GROUP BY 1, 2
"""

FEED_TO_DASHBOARD = _chart_sql(_WATCHED_FEED, "trade_time, price", "hour")

SERVING_STORE_CHART = _chart_sql(TOPIC_TRADES, "trade_time, seq", "minute")

_POST_JOB_TABLES = f"""(
    SELECT 'mentions' AS table_name, * FROM ({POST_STREAM_JOB})
    UNION ALL BY NAME
    SELECT 'posts' AS table_name, 'raw' AS frequency, * FROM ({RECENT_POSTS_UPSERT}))"""

CONNECTOR_STORE_JOB = f"""
SELECT 'candles' AS table_name, * FROM ({CANDLE_BACKFILL_JOB})
UNION ALL BY NAME
SELECT * FROM {_POST_JOB_TABLES}
"""

LIVE_TABLE_ROLLOVER = f"""
WITH ends AS (
    SELECT t.*, date_trunc(grains.frequency, recorded_time) + ('1 ' || grains.frequency)::INTERVAL
               AS bucket_end
    FROM {_POST_JOB_TABLES} t LEFT JOIN {grains()} ON grains.frequency = t.frequency)
SELECT table_name, symbol, frequency, recorded_time,
       CASE WHEN table_name = 'posts' AND recorded_time < '2025-01-08' THEN 'history'
            WHEN bucket_end <= '2025-01-08' THEN 'history' ELSE 'live' END AS place,
       tweet_count, sentiment, content
FROM ends
"""

RUNNING_MENTIONS = f"SELECT * FROM {mentions(POSTS)}"

SLIDING_TRENDING_STREAM = f"""
WITH periods AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, recorded_time) + to_minutes(5 * step) AS window_end,
           symbol, count(*) AS tweet_count, sum(sentiment) AS total
    FROM {POSTS}, generate_series(1, 6) AS steps(step) GROUP BY 1, 2)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY tweet_count DESC, symbol)::INT AS rank,
       symbol, tweet_count, {color("total")} AS color
FROM periods QUALIFY rank <= 10
"""

MENTION_BURSTS_STREAM = f"""
WITH marked AS (
    SELECT *, recorded_time > INTERVAL 10 MINUTE
              + lag(recorded_time) OVER (PARTITION BY symbol ORDER BY recorded_time) AS opens
    FROM {POSTS}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY recorded_time) AS burst
    FROM marked)
SELECT symbol, min(recorded_time) AS first_time, max(recorded_time) AS last_time,
       count(*) AS tweet_count, sum(sentiment)::BIGINT AS sentiment
FROM numbered GROUP BY symbol, burst
"""

LIVE_CANDLES_STREAM = f"SELECT * FROM {candles(TOPIC_TRADES)}"

FINALIZED_CANDLES_STREAM = f"""
SELECT symbol, date_trunc('minute', trade_time) AS recorded_time, {ohlcv()}, count(*) AS trade_count
FROM {TRADES} WHERE arrived_at < date_trunc('minute', trade_time) + INTERVAL 11 MINUTE
GROUP BY 1, 2
"""

TRADE_DEDUP_STREAM = (
    f"SELECT DISTINCT seq, symbol, price, quantity, trade_time FROM {TRADES}"
)

LATEST_PRICE_STREAM = f"""
SELECT symbol, price AS last_price, trade_time AS last_time,
       lead(price) OVER newest_first AS previous_price, sign(price - previous_price)::INT AS tick
FROM (SELECT DISTINCT seq, symbol, price, trade_time FROM {PRICED_TRADES})
WINDOW newest_first AS (PARTITION BY symbol ORDER BY trade_time DESC, seq DESC)
QUALIFY row_number() OVER newest_first = 1
"""

PRICE_MENTIONS_STREAM_JOIN = _chart_sql(TOPIC_TRADES, "trade_time, seq", "minute")

BREAKOUT_ALERTS_STREAM = f"""
WITH levels AS (
    SELECT symbol, recorded_time, unnest(['up', 'down']) AS direction, unnest([high, low]) AS level
    FROM {STORED_CANDLES} WHERE frequency = 'day')
SELECT t.symbol, t.trade_time::DATE AS day, direction, level, min(t.trade_time) AS trade_time,
       arg_min(t.price, (t.trade_time, seq)) AS price, count(*) AS trade_count
FROM {PRICED_TRADES} t JOIN levels l
  ON l.symbol = t.symbol AND l.recorded_time = t.trade_time::DATE - INTERVAL 1 DAY
WHERE isfinite(level) AND if(direction = 'up', t.price > level, t.price < level)
GROUP BY 1, 2, 3, 4
"""
