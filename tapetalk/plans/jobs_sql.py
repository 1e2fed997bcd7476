"""DuckDB SQL equivalents of the queries in `plans.jobs`."""

from tapetalk.plans.shared_sql import (
    ARCHIVE_LINES,
    ARCHIVE_TRADES,
    VALIDATED_RECORDS,
    FIRST_AND_LAST_MS,
    POSTS,
    STORED_CANDLES,
    STORED_POSTS,
    TOPIC_POSTS,
    TRADES,
    candles,
    mentions,
    merged_candles,
    merged_mentions,
)

CANDLE_BACKFILL_JOB = f"""
WITH taken AS (SELECT * FROM {ARCHIVE_TRADES} WHERE arrival_date >= '2024-12-20')
SELECT * EXCLUDE (open_ms, close_ms) FROM {merged_candles("taken", "trade_time, price")}
"""

CANDLE_RESUME_JOB = f"""
WITH taken AS (
    SELECT * FROM {ARCHIVE_LINES}
    WHERE arrival_date IN ('2025-01-09', '2025-01-10') AND file_epoch > 1736424000
), usable AS (SELECT * FROM taken WHERE reason IS NULL)
SELECT * EXCLUDE (open_ms, close_ms), (SELECT max(file_epoch) FROM taken) AS next_mark
FROM {merged_candles("usable", "trade_time, price", join="RIGHT")}
"""

ROLLUP_TABLE_UPSERT = f"""
WITH in_range AS (
    SELECT * FROM {TRADES} WHERE trade_time::DATE BETWEEN '2024-12-30' AND '2025-01-02'
), repaired AS {candles("in_range", names=["minute", "hour", "day"])}
SELECT * FROM repaired
UNION ALL
SELECT * EXCLUDE (open_ms, close_ms)
FROM {STORED_CANDLES} ANTI JOIN repaired USING (symbol, frequency, recorded_time)
"""

ROLLUP_TABLE_SCAN = merged_mentions(POSTS)

_PARTIAL_COUNT_COLUMN = ", count(DISTINCT arrived_at::DATE) AS partials"

ROLLUP_COMPACTION = (
    f"SELECT * FROM {candles(TRADES, extra=FIRST_AND_LAST_MS + _PARTIAL_COUNT_COLUMN)}"
)

RECENT_POSTS_UPSERT = f"""
SELECT symbol, recorded_time, coalesce(n.content, s.content) AS content
FROM {STORED_POSTS} s FULL JOIN (
    SELECT symbol, recorded_time, arg_max(content, seq) AS content FROM {TOPIC_POSTS} GROUP BY 1, 2
) n USING (symbol, recorded_time)
"""

MENTION_HISTORY_BACKFILL = f"SELECT * FROM {mentions(TOPIC_POSTS)}"

TRADE_QUARANTINE = f"""
SELECT seq, record_time, reason, line_text FROM {VALIDATED_RECORDS} WHERE reason IS NOT NULL
"""

ARCHIVE_COMPACTION = f"""
SELECT trade_time::DATE AS trade_date, symbol, count(*) AS trade_count, sum(quantity) AS volume,
       count(DISTINCT file_path) AS source_files,
       count(*) FILTER (arrival_date <> trade_time::DATE) AS moved_trades
FROM {ARCHIVE_TRADES} GROUP BY 1, 2
"""
