"""DuckDB SQL equivalents of the queries in `plans.rollups`."""

from tapetalk.functions.grains import COARSE_GRAINS, GRAINS
from tapetalk.plans.shared_sql import (
    POSTS,
    STORED_CANDLES,
    STORED_MENTIONS,
    TRADES,
    candles,
    grains,
    mentions,
    merged_candles,
    merged_mentions,
)


def _bucket_starts(time_col: str) -> str:
    return ", ".join(
        f"date_trunc('{g}', {time_col})::TIMESTAMP AS {g}_start" for g in GRAINS
    )


_COMPLETE = """coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                        AND isfinite(volume), false)"""

TRADE_TIME_BUCKET = (
    f"SELECT seq, symbol, trade_time, {_bucket_starts('trade_time')} FROM {TRADES}"
)

POST_TIME_BUCKET = f"""
SELECT seq, symbol, recorded_time, {_bucket_starts("recorded_time")} FROM {POSTS}
"""

OHLCV = f"SELECT * FROM {candles(TRADES, names=['hour'])}"

OHLCV_ALL_GRAINS = f"SELECT * FROM {candles(TRADES)}"

STACK_ROLLUPS = f"""
SELECT * EXCLUDE (open_ms, close_ms) FROM {STORED_CANDLES} UNION ALL {OHLCV_ALL_GRAINS}
"""

MERGE_CANDLES = f"SELECT * FROM {merged_candles(TRADES, 'trade_time, seq')}"

POST_SENTIMENT = f"SELECT seq, symbol, recorded_time, sentiment FROM {POSTS}"

MENTION_STATS = (
    f"SELECT * EXCLUDE (frequency) FROM {mentions(POSTS)} WHERE frequency = 'hour'"
)

MENTION_STATS_ALL_GRAINS = f"SELECT * FROM {mentions(POSTS)}"

MERGE_MENTIONS = merged_mentions(POSTS)

LOST_CANDLES_RESTORE = f"""
WITH minutes AS (
    SELECT * EXCLUDE (frequency) FROM {STORED_CANDLES} WHERE frequency = 'minute' AND {_COMPLETE}
), rebuilt AS (
    SELECT symbol, frequency, date_trunc(frequency, m.recorded_time) AS recorded_time,
           arg_min(open, m.recorded_time) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, m.recorded_time) AS close, sum(volume) AS volume, count(*) AS minute_count
    FROM minutes m, {grains(COARSE_GRAINS)} GROUP BY 1, 2, 3)
SELECT * FROM rebuilt ANTI JOIN {STORED_CANDLES} USING (symbol, frequency, recorded_time)
"""

CANDLE_TABLE_AUDIT = f"""
WITH minute_volumes AS (
    SELECT symbol, grains.frequency, date_trunc(grains.frequency, recorded_time) AS recorded_time,
           sum(volume) AS minute_volume
    FROM {STORED_CANDLES} s, {grains(COARSE_GRAINS)}
    WHERE s.frequency = 'minute' AND isfinite(volume) GROUP BY 1, 2, 3
), checked AS (
    SELECT *, frequency IN {GRAINS} AS known, {_COMPLETE} AS complete,
           date_trunc(if(known, frequency, 'minute'), recorded_time) = recorded_time AS aligned
    FROM {STORED_CANDLES} LEFT JOIN minute_volumes USING (symbol, frequency, recorded_time)
), problems AS (
    SELECT symbol, frequency, recorded_time, unnest([
        if(NOT known, 'unknown_frequency', NULL),
        if(known AND NOT aligned, 'misaligned', NULL),
        if(NOT complete, 'missing_value', NULL),
        if(complete AND (low > open OR low > close OR high < open OR high < close),
           'price_order', NULL),
        if(complete AND known AND aligned AND frequency <> 'minute'
           AND abs(volume - coalesce(minute_volume, 0)) > 1e-6 * abs(volume),
           'volume_mismatch', NULL)]) AS problem
    FROM checked)
SELECT * FROM problems WHERE problem IS NOT NULL
"""

MENTION_GRAIN_AUDIT = f"""
WITH summed AS (
    SELECT symbol, grains.frequency, date_trunc(grains.frequency, recorded_time) AS recorded_time,
           coalesce(sum(tweet_count), 0)::BIGINT AS minute_count,
           coalesce(sum(sentiment), 0)::BIGINT AS minute_sentiment
    FROM {STORED_MENTIONS} s, {grains(COARSE_GRAINS)} WHERE s.frequency = 'minute' GROUP BY 1, 2, 3
), coarse AS (
    SELECT symbol, frequency, recorded_time, coalesce(tweet_count, 0) AS stored_count,
           coalesce(sentiment, 0) AS stored_sentiment
    FROM {STORED_MENTIONS} WHERE frequency IN {COARSE_GRAINS})
SELECT symbol, frequency, recorded_time,
       CASE WHEN stored_count IS NULL THEN 'missing_row' WHEN minute_count IS NULL THEN 'no_minutes'
            ELSE 'differs' END AS problem,
       stored_count, stored_sentiment, minute_count, minute_sentiment
FROM summed FULL JOIN coarse USING (symbol, frequency, recorded_time)
WHERE stored_count IS DISTINCT FROM minute_count
   OR stored_sentiment IS DISTINCT FROM minute_sentiment
"""
