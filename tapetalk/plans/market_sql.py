"""DuckDB SQL equivalents of the queries in `plans.market`.

Recurrences are evaluated row by row with recursive CTEs.
"""

from tapetalk.plans.shared_sql import (
    POSTS,
    PRICED_TRADES,
    TRADES,
    candles,
    consecutive_returns,
    ohlcv,
    pearson,
    priced_candles,
)


def _numbered_closes(grain: str) -> str:
    return f"""MATERIALIZED (
        SELECT symbol, recorded_time, close,
               row_number() OVER (PARTITION BY symbol ORDER BY recorded_time) AS n
        FROM {priced_candles(grain)})"""


CUSTOM_INTERVAL_CANDLES = f"""
SELECT symbol, frequency, recorded_time, {ohlcv()}
FROM (SELECT *, unnest(['5m', '15m', '4h', 'local_day']) AS frequency,
             unnest([time_bucket(INTERVAL 5 MINUTE, trade_time),
                     time_bucket(INTERVAL 15 MINUTE, trade_time),
                     time_bucket(INTERVAL 4 HOUR, trade_time),
                     (trade_time AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York')
                         ::DATE::TIMESTAMP AT TIME ZONE 'America/New_York' AT TIME ZONE 'UTC'
             ]) AS recorded_time
      FROM {TRADES})
GROUP BY 1, 2, 3
"""

CANDLES_GAP_FILLED = f"""
WITH traded AS {candles(TRADES, names=["hour"])}, hours AS (
    SELECT symbol,
           unnest(generate_series(min(recorded_time), max(recorded_time), INTERVAL 1 HOUR)) AS hour
    FROM traded GROUP BY symbol
), carried AS (
    SELECT t.*, hour, hour > t.recorded_time AS filled
    FROM hours h ASOF JOIN traded t ON h.symbol = t.symbol AND h.hour >= t.recorded_time)
SELECT symbol, hour AS recorded_time, if(filled, close, open) AS open,
       if(filled, close, high) AS high, if(filled, close, low) AS low, close,
       if(filled, 0, volume) AS volume, filled
FROM carried
"""

TICK_BARS = f"""
SELECT symbol, (n - 1) // 100 + 1 AS bar_no, min(trade_time) AS start_time,
       max(trade_time) AS end_time, count(*) AS trade_count, {ohlcv()}
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_time, seq) AS n FROM {TRADES})
GROUP BY 1, 2
"""

HOURLY_VWAP = f"""
SELECT *, turnover / volume AS vwap, sum(turnover) OVER so_far / sum(volume) OVER so_far AS day_vwap
FROM (SELECT symbol, date_trunc('hour', trade_time) AS recorded_time, count(*) AS trade_count,
             sum(quantity) AS volume, sum(price * quantity) AS turnover
      FROM {PRICED_TRADES} GROUP BY 1, 2)
WINDOW so_far AS (PARTITION BY symbol, recorded_time::DATE ORDER BY recorded_time)
"""

ROLLING_DAY_TICKER = f"""
SELECT *, close / open - 1 AS price_change FROM (
    SELECT symbol, recorded_time, first_value(open) OVER day AS open, max(high) OVER day AS high,
           min(low) OVER day AS low, close, sum(volume) OVER day AS volume,
           (sum(trade_count) OVER day)::BIGINT AS trade_count
    FROM {priced_candles("minute")}
    WINDOW day AS (PARTITION BY symbol ORDER BY recorded_time RANGE INTERVAL 1439 MINUTE PRECEDING))
"""

REALIZED_VOLATILITY = f"""
SELECT symbol, day, count(log_return) AS return_count, sqrt(sum(log_return ** 2)) AS volatility
FROM (SELECT symbol, recorded_time::DATE AS day, ln(close / lag(close) OVER (
                 PARTITION BY symbol, recorded_time::DATE ORDER BY recorded_time)) AS log_return
      FROM {priced_candles("minute")})
GROUP BY 1, 2
"""

MAX_DRAWDOWN = f"""
WITH priced AS {PRICED_TRADES}, falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY trade_time, seq) AS peak_price,
           1 - price / peak_price AS drawdown
    FROM priced
), worst AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_time, seq) = 1)
SELECT symbol, drawdown, peak_price,
       (SELECT min(p.trade_time) FROM priced p
        WHERE p.symbol = w.symbol AND p.price = w.peak_price) AS peak_time,
       price AS trough_price, trade_time AS trough_time
FROM worst w
"""

DAILY_TOP_MOVERS = f"""
WITH moves AS (
    SELECT recorded_time::DATE AS day, if(close > open, 'gainer', 'loser') AS side, symbol, open,
           close, close / open - 1 AS price_change
    FROM {priced_candles("day")} WHERE close <> open
), talk AS (
    SELECT upper(symbol) AS symbol, recorded_time::DATE AS day, count(*) AS posted
    FROM {POSTS} GROUP BY 1, 2)
SELECT day, side,
       row_number() OVER (PARTITION BY day, side
                          ORDER BY if(side = 'gainer', -price_change, price_change), symbol
       )::INT AS rank,
       symbol, open, close, price_change, coalesce(posted, 0) AS tweet_count
FROM moves LEFT JOIN talk USING (symbol, day) QUALIFY rank <= 10
"""

VOLUME_PROFILE = f"""
WITH bands AS (
    SELECT symbol, day, level, count(*) AS trade_count, sum(quantity) AS volume,
           volume / sum(volume) OVER (PARTITION BY symbol, day) AS share
    FROM (SELECT *, trade_time::DATE AS day, floor(ln(price) / ln(1.005)) AS level
          FROM {PRICED_TRADES})
    GROUP BY 1, 2, 3)
SELECT symbol, day, 1.005 ** level AS price_from, 1.005 ** (level + 1) AS price_to, trade_count,
       volume, share,
       row_number() OVER (PARTITION BY symbol, day ORDER BY round(share, 9) DESC, level) = 1
           AS busiest
FROM bands
"""

PRICE_OUTLIERS = f"""
SELECT DISTINCT seq, symbol, trade_time, price, median_price
FROM (SELECT *, median(price) OVER hourly AS median_price, count(*) OVER hourly AS n
      FROM {PRICED_TRADES} WINDOW hourly AS (PARTITION BY symbol, date_trunc('hour', trade_time)))
WHERE n >= 5 AND (price > 1.1 * median_price OR price < 0.9 * median_price)
"""

MOVING_AVERAGE_BANDS = f"""
SELECT symbol, recorded_time, close,
       if(count(*) OVER recent = 20, avg(close) OVER recent, NULL) AS moving_average,
       moving_average + 2 * stddev_pop(close) OVER recent AS upper_band,
       moving_average - 2 * stddev_pop(close) OVER recent AS lower_band
FROM {priced_candles("hour")}
WINDOW recent AS (PARTITION BY symbol ORDER BY recorded_time ROWS 19 PRECEDING)
"""

MACD_INDICATOR = f"""
WITH RECURSIVE closes AS {_numbered_closes("minute")}, averages AS (
    SELECT *, close AS fast, close AS slow, 0::DOUBLE AS signal FROM closes WHERE n = 1
    UNION ALL
    SELECT c.*, a.fast + 2 / 13 * (c.close - a.fast) AS new_fast,
           a.slow + 2 / 27 * (c.close - a.slow) AS new_slow,
           a.signal + 2 / 10 * (new_fast - new_slow - a.signal)
    FROM averages a JOIN closes c ON c.symbol = a.symbol AND c.n = a.n + 1)
SELECT symbol, recorded_time, close, fast AS ema_fast, slow AS ema_slow, fast - slow AS macd, signal
FROM averages
"""

RELATIVE_STRENGTH_INDEX = f"""
WITH RECURSIVE closes AS {_numbered_closes("hour")}, moves AS MATERIALIZED (
    SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY n) AS change FROM closes
), averages AS (
    SELECT symbol, 15::BIGINT AS n, avg(greatest(change, 0)) AS gain,
           avg(greatest(-change, 0)) AS loss
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY symbol
    UNION ALL
    SELECT m.symbol, m.n, (13 * gain + greatest(change, 0)) / 14,
           (13 * loss + greatest(-change, 0)) / 14
    FROM averages a JOIN moves m ON m.symbol = a.symbol AND m.n = a.n + 1)
SELECT symbol, recorded_time, close, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi
FROM closes LEFT JOIN averages USING (symbol, n)
"""

PRICE_SWINGS = f"""
WITH RECURSIVE closes AS {_numbered_closes("minute")}, walk AS (
    SELECT symbol, n, recorded_time AS now, false AS turned, true AS rising,
           {{'price': close, 'time': recorded_time}} AS extreme, extreme AS previous
    FROM closes WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.n, c.recorded_time,
           if(w.rising, c.close <= 0.95 * w.extreme.price, c.close >= 1.05 * w.extreme.price)
               AS turns,
           w.rising <> turns,
           if(turns OR if(w.rising, c.close > w.extreme.price, c.close < w.extreme.price),
              {{'price': c.close, 'time': c.recorded_time}}, w.extreme),
           w.extreme
    FROM walk w JOIN closes c ON c.symbol = w.symbol AND c.n = w.n + 1)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY n) AS swing_no,
       if(rising, 'trough', 'peak') AS kind, previous.price AS price,
       previous.time AS recorded_time, now AS confirmed_time
FROM walk WHERE turned
"""

PAIR_RETURN_CORRELATION = f"""
WITH traded AS (
    SELECT * FROM {priced_candles("hour")} WHERE symbol IN (SELECT upper(symbol) FROM watchlist)
), every_hour AS (
    SELECT symbol,
           unnest(generate_series(min(recorded_time), max(recorded_time), INTERVAL 1 HOUR)) AS hour
    FROM traded GROUP BY symbol
), moves AS (
    SELECT h.symbol, hour, ln(close / lag(close) OVER (PARTITION BY h.symbol ORDER BY hour)) AS r
    FROM every_hour h ASOF JOIN traded t ON h.symbol = t.symbol AND h.hour >= t.recorded_time
    QUALIFY r IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       {pearson("a.r", "b.r")} AS correlation
FROM moves a JOIN moves b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY 1, 2
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE moves AS {consecutive_returns("day")}, linked AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS other
    FROM moves a JOIN moves b ON a.recorded_time = b.recorded_time AND a.symbol <> b.symbol
    GROUP BY 1, 2 HAVING count(*) >= 14 AND {pearson("a.log_return", "b.log_return")} >= 0.7
), reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM {PRICED_TRADES}
    UNION
    SELECT r.symbol, l.other FROM reach r JOIN linked l ON l.symbol = r.member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM linked l WHERE l.symbol = r.symbol) AS links
FROM reach r GROUP BY symbol
"""

CROSS_RATE_GAPS = f"""
WITH listed AS (
    SELECT *, date_trunc('hour', trade_time) AS hour
    FROM {PRICED_TRADES} JOIN pair_listings USING (symbol)
), worth AS (
    SELECT base_asset AS asset, hour, arg_max(price, (trade_time, seq)) AS worth
    FROM listed WHERE quote_asset = 'DOLQ' GROUP BY 1, 2
), crosses AS (
    SELECT symbol, base_asset, quote_asset, hour, arg_max(price, (trade_time, seq)) AS close
    FROM listed WHERE quote_asset <> 'DOLQ' GROUP BY 1, 2, 3, 4)
SELECT symbol, c.hour AS recorded_time, close, b.worth / q.worth AS implied_price,
       close / implied_price AS price_ratio
FROM crosses c JOIN worth b ON b.asset = base_asset AND b.hour = c.hour
               JOIN worth q ON q.asset = quote_asset AND q.hour = c.hour
"""

ASSET_CONVERSION_RATES = f"""
WITH RECURSIVE pairs AS (
    SELECT symbol, base_asset, quote_asset, count(*) AS traded,
           arg_max(price, (trade_time, seq)) AS price
    FROM {PRICED_TRADES} JOIN pair_listings USING (symbol) GROUP BY 1, 2, 3
), links AS MATERIALIZED (
    SELECT quote_asset AS nearer, base_asset AS asset, symbol, traded, price AS factor FROM pairs
    UNION ALL SELECT base_asset, quote_asset, symbol, traded, 1 / price FROM pairs
), routes(asset, hops, via_symbol, rate) USING KEY (asset) AS (
    SELECT 'DOLQ', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT l.asset, r.hops + 1, l.symbol, r.rate * l.factor
    FROM routes r JOIN links l ON l.nearer = r.asset
    WHERE l.asset NOT IN (SELECT asset FROM recurring.routes)
    QUALIFY row_number() OVER (PARTITION BY l.asset ORDER BY traded DESC, l.symbol) = 1)
SELECT * FROM (SELECT DISTINCT unnest([base_asset, quote_asset]) AS asset FROM pair_listings)
LEFT JOIN routes USING (asset)
"""
