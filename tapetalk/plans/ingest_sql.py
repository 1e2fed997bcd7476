"""DuckDB SQL equivalents of the queries in `plans.ingest`."""

from tapetalk.plans.shared_sql import (
    ARCHIVE_LINES,
    ARCHIVE_TRADES,
    FEED_TRADES,
    FIRST_FIVE_PAIRS,
    POSTS,
    TOPIC_POSTS,
    TOPIC_TRADES,
    TRADES,
    grains,
)

TRADE_FEED_NORMALIZE = (
    f"SELECT seq, symbol, price, quantity, trade_time FROM {FEED_TRADES}"
)

TRADE_LINES_PARSE = (
    f"SELECT seq, symbol, price, quantity, trade_time FROM {TOPIC_TRADES}"
)

POST_ENVELOPE_PARSE = f"SELECT seq, symbol, recorded_time, content FROM {TOPIC_POSTS}"

DROP_INCOMPLETE_POSTS = f"SELECT seq, symbol, recorded_time, content FROM {POSTS}"

WATCHLIST_FILTER = f"""
SELECT seq, symbol, price, quantity, trade_time FROM {TRADES} WHERE symbol IN {FIRST_FIVE_PAIRS}
"""

TRADE_CSV_SCAN = f"""
SELECT arrival_date, file_epoch, symbol, price, quantity, trade_time FROM {ARCHIVE_TRADES}
"""

NEW_FILES_SCAN = f"""
WITH taken AS (
    SELECT * FROM {ARCHIVE_LINES} WHERE arrival_date = '2025-01-09' AND file_epoch > 1736424000)
SELECT file_epoch, symbol, price, quantity, trade_time,
       (SELECT max(file_epoch) FROM taken) AS next_mark
FROM taken WHERE reason IS NULL
"""

ARCHIVE_REDELIVERY_REPORT = f"""
SELECT file_path, count(*) FILTER (reason IS NULL) AS trade_lines,
       count(*) FILTER (reason IS NULL AND file_rank > 1) AS redelivered_lines
FROM (SELECT *, rank() OVER (PARTITION BY reason, symbol, price, quantity, trade_time
                             ORDER BY file_epoch, file_path) AS file_rank
      FROM {ARCHIVE_LINES})
GROUP BY file_path
"""

FEED_GAP_REPORT = f"""
SELECT symbol, below + 1 AS first_missing, trade_number - 1 AS last_missing,
       trade_number - below - 1 AS missing_count
FROM (SELECT *, lag(trade_number) OVER (PARTITION BY symbol ORDER BY trade_number) AS below
      FROM {FEED_TRADES} WHERE trade_number IS NOT NULL)
WHERE trade_number - below > 1
"""

FEED_OUTAGE_REPORT = f"""
SELECT lag(trade_time) OVER (ORDER BY trade_time) AS stopped_at, trade_time AS resumed_at,
       epoch_ms(resumed_at) - epoch_ms(stopped_at) AS silence_ms
FROM {TRADES} QUALIFY silence_ms > 30 * 60000
"""

LATE_TRADE_REPORT = f"""
SELECT arrived_at::DATE AS arrival_date, frequency, count(*) AS trade_count,
       count(*) FILTER (late) AS late_trades,
       count(DISTINCT (symbol, bucket)) FILTER (late) AS reopened_candles
FROM (SELECT *, date_trunc(frequency, trade_time) AS bucket,
             arrived_at >= bucket + ('1 ' || frequency)::INTERVAL AS late
      FROM {TRADES}, {grains()})
GROUP BY 1, 2
"""

WATCHLIST_COVERAGE = f"""
WITH watched AS (
    SELECT upper(symbol) AS symbol, min(list_no) AS list_no FROM watchlist
    WHERE symbol <> '' GROUP BY 1
), trading AS (
    SELECT symbol, count(*) AS trades, max(trade_time) AS last_trade_time,
           max(silence) AS longest_silence_ms
    FROM (SELECT *, epoch_ms(trade_time) - epoch_ms(
                        lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time)) AS silence
          FROM {TRADES})
    GROUP BY 1
), talk AS (SELECT upper(symbol) AS symbol, count(*) AS posted FROM {POSTS} GROUP BY 1)
SELECT symbol, list_no, coalesce(trades, 0) AS trade_count, coalesce(posted, 0) AS post_count,
       last_trade_time, longest_silence_ms
FROM watched LEFT JOIN trading USING (symbol) LEFT JOIN talk USING (symbol)
"""
