"""DuckDB SQL equivalents of the queries in `plans.dashboard`."""

from tapetalk.functions.grains import GRAINS
from tapetalk.plans.shared_sql import (
    POSTS,
    STORED_CANDLES,
    STORED_MENTIONS,
    STORED_POSTS,
    color,
    score,
    to_utc,
)


def _ranking_sql(source_sql: str, per: str = "") -> str:
    key, partition = (f"{per},", f"PARTITION BY {per}") if per else ("", "")
    return f"""
        SELECT {key} row_number() OVER ({partition} ORDER BY tweet_count DESC, symbol)::INT AS rank,
               symbol, tweet_count, total_sentiment, {color("total_sentiment")} AS color
        FROM (SELECT {key} symbol, coalesce(sum(tweet_count), 0)::BIGINT AS tweet_count,
                     coalesce(sum(sentiment), 0)::BIGINT AS total_sentiment
              FROM ({source_sql}) GROUP BY ALL)"""


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}(Z|[+-]\d\d:[0-5]\d)"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column}[1:4] <> '0000'
                     AND {column}[12:13] < '24' AND ({column}[-1] = 'Z' OR {column}[-5:] <= '18:00')
                    THEN {to_utc(f"try_cast({column} AS TIMESTAMPTZ)")} END"""


_MINUTE_MENTIONS = f"SELECT * FROM {STORED_MENTIONS} WHERE frequency = 'minute'"

TRENDING_NOW = f"""
SELECT rank, symbol, tweet_count, color
FROM ({_ranking_sql(f"{_MINUTE_MENTIONS} AND recorded_time >= '2025-01-14 23:25:30'")}) WHERE rank <= 10
"""

LATEST_POSTS = f"""
SELECT row_number() OVER (ORDER BY recorded_time DESC, symbol)::INT AS rank, recorded_time, content
FROM {STORED_POSTS} QUALIFY rank <= 10
"""

OVERVIEW_REPORT = f"""
SELECT 'symbols' AS section, * FROM ({TRENDING_NOW})
UNION ALL BY NAME SELECT 'tweets' AS section, * FROM ({LATEST_POSTS})
"""

LATEST_POSTS_PER_SYMBOL = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY recorded_time DESC)::INT AS rank,
       recorded_time, content, {score()} AS sentiment
FROM {STORED_POSTS} QUALIFY rank <= 10
"""

ROLLUP_RANGE_FILTER = f"""
{_MINUTE_MENTIONS} AND recorded_time BETWEEN '2024-12-31 23:59:30' AND '2025-01-14 23:30:00'
"""

TRENDING_BETWEEN = _ranking_sql(ROLLUP_RANGE_FILTER)

SYMBOL_TOTALS = f"SELECT symbol, tweet_count, total_sentiment FROM ({TRENDING_BETWEEN})"

SENTIMENT_LABEL = f"SELECT symbol, total_sentiment, color FROM ({TRENDING_BETWEEN})"

TRENDING_WITH_LIVE_POSTS = _ranking_sql(f"""
SELECT * FROM (
    SELECT lower(symbol) AS symbol, recorded_time, tweet_count, sentiment FROM ({_MINUTE_MENTIONS})
    UNION ALL SELECT symbol, date_trunc('minute', recorded_time), 1, sentiment FROM {POSTS})
WHERE recorded_time BETWEEN '2025-01-08 00:00:30' AND '2025-01-14 23:30:00'
""")

SERIES_LOOKUP = f"""
SELECT * EXCLUDE (open_ms, close_ms) FROM {STORED_CANDLES}
WHERE symbol = 'ZORVQDOLQ' AND frequency = 'minute'
"""

MENTION_SERIES = f"""
SELECT recorded_time, tweet_count, sentiment FROM ({_MINUTE_MENTIONS}) WHERE symbol = 'zorvqdolq'
"""

PRICE_AND_MENTIONS = f"""
SELECT c.recorded_time, high, low, open, close, volume, coalesce(tweet_count, 0) AS tweet_count
FROM {STORED_CANDLES} c LEFT JOIN {STORED_MENTIONS} m
  ON m.symbol = 'zorvqdolq' AND m.frequency = 'hour' AND m.recorded_time = c.recorded_time
WHERE c.symbol = 'ZORVQDOLQ' AND c.frequency = 'hour'
"""

CANDLES_WITH_MENTIONS = f"""
SELECT * EXCLUDE (open_ms, close_ms),
       (SELECT coalesce(sum(tweet_count), 0)::BIGINT FROM {STORED_MENTIONS} m
        WHERE lower(m.symbol) = lower(c.symbol) AND m.frequency = c.frequency
          AND m.recorded_time = c.recorded_time) AS tweet_count
FROM {STORED_CANDLES} c
"""

CANDLE_GEOMETRY = f"""
SELECT symbol, frequency, recorded_time,
       if(drawable, greatest(open, close), NULL) AS body_top,
       if(drawable, least(open, close), NULL) AS body_bottom,
       body_bottom - low AS low_offset, high - body_bottom AS high_offset
FROM (SELECT *, isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AS drawable
      FROM {STORED_CANDLES})
"""

PRICE_BOUNDS = """
SELECT symbol, frequency, 2 * min(low) FILTER (isfinite(low)) AS price_min,
       2 * max(high) FILTER (isfinite(high)) AS price_max
FROM stored_candles GROUP BY 1, 2
"""

_VALIDATED_REQUESTS = f"""(
    SELECT *, {_parse_timestamp_sql("start_time")} AS first_instant, {_parse_timestamp_sql("end_time")} AS last_instant,
           CASE WHEN coalesce(route, '') NOT IN ('trending', 'mentions', 'prices')
                    THEN 'unknown_route'
                WHEN route = 'trending' THEN CASE
                    WHEN '' IN (coalesce(start_time, ''), coalesce(end_time, ''))
                        THEN 'missing_time'
                    WHEN first_instant IS NULL OR last_instant IS NULL THEN 'bad_time'
                    WHEN last_instant < first_instant THEN 'end_before_start'
                    ELSE 'ok' END
                WHEN trim(coalesce(symbol, ''), ' ') = '' THEN 'missing_symbol'
                WHEN coalesce(frequency, '') = '' THEN 'missing_frequency'
                WHEN frequency NOT IN {GRAINS} THEN 'unknown_frequency'
                ELSE 'ok' END AS verdict
    FROM dashboard_requests)"""

REQUEST_VALIDATION = f"""
SELECT request_id, verdict,
       if(verdict = 'ok' AND route <> 'trending', upper(trim(symbol, ' ')), NULL) AS symbol,
       if(verdict = 'ok' AND route = 'trending', first_instant, NULL) AS range_start,
       if(verdict = 'ok' AND route = 'trending', last_instant, NULL) AS range_end
FROM {_VALIDATED_REQUESTS}
"""

TRENDING_REQUESTS_BATCH = _ranking_sql(
    f"""SELECT request_id, m.* FROM {_VALIDATED_REQUESTS} JOIN ({_MINUTE_MENTIONS}) m
          ON recorded_time BETWEEN first_instant AND last_instant
        WHERE verdict = 'ok' AND route = 'trending'""",
    per="request_id",
)

SERIES_REQUESTS_BATCH = f"""
WITH asked AS (
    SELECT request_id, route, trim(symbol, ' ') AS name, frequency FROM {_VALIDATED_REQUESTS}
    WHERE verdict = 'ok')
SELECT request_id, c.recorded_time, open, high, low, close, volume,
       coalesce(tweet_count, 0) AS tweet_count
FROM asked a
JOIN {STORED_CANDLES} c ON c.symbol = upper(name) AND c.frequency = a.frequency
LEFT JOIN {STORED_MENTIONS} m
  ON m.symbol = lower(name) AND m.frequency = a.frequency AND m.recorded_time = c.recorded_time
WHERE route = 'prices'
UNION ALL BY NAME
SELECT request_id, recorded_time, tweet_count, sentiment
FROM asked a JOIN {STORED_MENTIONS} m ON m.symbol = lower(name) AND m.frequency = a.frequency
WHERE route = 'mentions'
"""
