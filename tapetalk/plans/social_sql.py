"""DuckDB SQL equivalents of the reports in `plans.social`."""

from tapetalk.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS
from tapetalk.plans.shared_sql import (
    POSTS,
    PRICED_TRADES,
    candles,
    consecutive_returns,
    mentions,
    pearson,
    priced_candles,
    score,
)


def _extract_matches(pattern: str) -> str:
    return f"list_transform(regexp_extract_all(content, '{pattern}', 1), lambda run: lower(run))"


_CASHTAGS = _extract_matches(r"\$([A-Za-z][A-Za-z0-9]*)")
_TERMS = _extract_matches("([A-Za-z]{3,})")
_UPPER_POSTS = f"(SELECT * REPLACE (upper(symbol) AS symbol) FROM {POSTS})"
_DISTINCT_POSTS = (
    f"(SELECT DISTINCT seq, symbol, recorded_time, sentiment FROM {_UPPER_POSTS})"
)
_HOURLY_MENTIONS = f"""(
    SELECT symbol, date_trunc('hour', recorded_time) AS recorded_time, count(*) AS tweet_count,
           sum(sentiment)::BIGINT AS sentiment, count(DISTINCT content) AS distinct_texts
    FROM {POSTS} GROUP BY 1, 2)"""
_LAST_PRICES = f"""(
    SELECT symbol, trade_time, arg_max(price, seq) AS price FROM {PRICED_TRADES} GROUP BY 1, 2)"""

HOURLY_TRENDING_RANKS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
                  PARTITION BY recorded_time ORDER BY tweet_count DESC, symbol)::INT AS rank
    FROM {_HOURLY_MENTIONS})
SELECT now.recorded_time, now.rank, now.symbol, now.tweet_count, now.sentiment,
       earlier.rank AS previous_rank
FROM ranked now LEFT JOIN ranked earlier
  ON earlier.symbol = now.symbol AND earlier.recorded_time = now.recorded_time - INTERVAL 1 HOUR
WHERE now.rank <= 10
"""

MENTION_SPIKES = f"""
SELECT symbol, recorded_time, tweet_count,
       coalesce(sum(tweet_count) OVER day_before, 0)::BIGINT AS previous_count, distinct_texts
FROM {_HOURLY_MENTIONS}
WINDOW day_before AS (PARTITION BY symbol ORDER BY recorded_time
                      RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY tweet_count >= 5 AND 8 * tweet_count >= previous_count
"""

SENTIMENT_STREAKS = f"""
WITH marked AS (
    SELECT *, sign(sentiment)::INT AS mood,
           (lag(recorded_time) OVER history = recorded_time - INTERVAL 1 HOUR
            AND sign(lag(sentiment) OVER history) = sign(sentiment)) IS NOT TRUE AS opens
    FROM {_HOURLY_MENTIONS} WINDOW history AS (PARTITION BY symbol ORDER BY recorded_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY symbol ORDER BY recorded_time) AS streak
    FROM marked)
SELECT symbol, min(recorded_time) AS first_hour, max(recorded_time) AS last_hour, mood,
       count(*) AS hours, sum(tweet_count)::BIGINT AS tweet_count,
       sum(sentiment)::BIGINT AS sentiment
FROM numbered GROUP BY symbol, streak, mood
"""

TOP_HASHTAGS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, hashtag)::INT AS rank,
       hashtag, count(*) AS tweet_count, sum(sentiment)::BIGINT AS sentiment
FROM (SELECT *, unnest(list_distinct({_extract_matches("#([A-Za-z0-9_]+)")})) AS hashtag FROM {POSTS})
GROUP BY symbol, hashtag QUALIFY rank <= 5
"""

SYMBOL_COMENTIONS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS post FROM {POSTS}), named AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS reach
    FROM (SELECT post, unnest(list_distinct([symbol] || {_CASHTAGS})) AS name FROM numbered))
SELECT a.name AS symbol_a, b.name AS symbol_b, count(*) AS tweet_count,
       count(*)::DOUBLE * (SELECT count(*) FROM numbered) / (a.reach * b.reach) AS lift
FROM named a JOIN named b ON a.post = b.post AND a.name < b.name
GROUP BY a.name, b.name, a.reach, b.reach
"""

SYMBOL_INFLUENCE_RANK = f"""
WITH RECURSIVE named AS MATERIALIZED (
    SELECT symbol AS source, unnest(list_distinct([symbol] || {_CASHTAGS})) AS target FROM {POSTS}
), nodes AS MATERIALIZED (
    SELECT target AS symbol, count(*) FILTER (source <> target) AS named_count FROM named GROUP BY 1
), links AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM named WHERE source <> target GROUP BY 1, 2
    UNION ALL SELECT symbol, symbol, 0 FROM nodes
), walk AS (
    SELECT 0 AS step, symbol, 1 / count(*) OVER () AS influence FROM nodes
    UNION ALL
    SELECT step + 1, target, followed + (1 - sum(followed) OVER ()) / count(*) OVER ()
    FROM (SELECT step, target, 0.85 * sum(influence * share) AS followed
          FROM walk JOIN links ON source = symbol WHERE step < 200 GROUP BY 1, 2))
SELECT symbol, influence, named_count FROM walk JOIN nodes USING (symbol) WHERE step = 200
"""

FREQUENT_TERMS_ESTIMATE = f"""
SELECT week_start, term, count(*) AS occurrences,
       (sum(count(*)) OVER (PARTITION BY week_start))::BIGINT AS total_terms
FROM (SELECT date_trunc('week', recorded_time)::DATE AS week_start, unnest({_TERMS}) AS term
      FROM {POSTS})
GROUP BY 1, 2 QUALIFY occurrences * 200 >= total_terms
"""

_EDITED_SCORE = score(
    [
        *(w for w in POSITIVE_WORDS if w not in ("top", "long")),
        "moon",
        "+EV",
        ":)",
        "\N{ROCKET}",
    ],
    [*(w for w in NEGATIVE_WORDS if w != "war"), "rug pull", "dumping", ":("],
)

LEXICON_RESCORE = f"""
SELECT symbol, recorded_time::DATE AS day, count(*) AS tweet_count,
       sum(sentiment)::BIGINT AS old_sentiment, sum(edited)::BIGINT AS new_sentiment,
       count(*) FILTER (sentiment <> edited) AS changed_posts
FROM (SELECT *, {_EDITED_SCORE} AS edited FROM {POSTS}) GROUP BY 1, 2
"""

LEXICON_HIT_REPORT = f"""
WITH words AS (
    SELECT unnest({list(POSITIVE_WORDS)}) AS word, 1 AS polarity
    UNION ALL SELECT unnest({list(NEGATIVE_WORDS)}), -1)
SELECT word, polarity, count(content) AS hits,
       count(*) FILTER (list_contains(regexp_extract_all(content, '[A-Za-z]+'), word))
           AS whole_word_hits,
       count(*) FILTER (rating IN (-1, 0, 1)) AS rated_hits,
       count(*) FILTER (rating = polarity) AS agreeing_hits
FROM words LEFT JOIN {POSTS} ON contains(content, word) GROUP BY 1, 2
"""

LEARNED_LEXICON = f"""
WITH rated AS (SELECT DISTINCT seq, content, rating FROM {POSTS} WHERE rating IN (1, -1))
SELECT word, count(*) FILTER (rating = 1) AS positive_posts,
       count(*) FILTER (rating = -1) AS negative_posts,
       ln(((positive_posts + 1) / (SELECT count(*) + 2 FROM rated WHERE rating = 1))
          / ((negative_posts + 1) / (SELECT count(*) + 2 FROM rated WHERE rating = -1))) AS weight,
       CASE WHEN word IN {POSITIVE_WORDS} THEN 1 WHEN word IN {NEGATIVE_WORDS} THEN -1 ELSE 0
       END AS listed
FROM (SELECT rating, unnest(list_distinct({_TERMS})) AS word FROM rated)
GROUP BY word HAVING count(*) >= 5
"""

PRICE_MENTION_CORRELATION = f"""
SELECT symbol, frequency, count(*) AS buckets, {pearson("posted", "close")} AS close_correlation,
       {pearson("posted", "volume")} AS volume_correlation
FROM (SELECT *, coalesce(tweet_count, 0) AS posted
      FROM {candles(PRICED_TRADES, names=["minute", "hour", "day"])}
      LEFT JOIN {mentions(_UPPER_POSTS)} USING (symbol, frequency, recorded_time))
GROUP BY 1, 2
"""

SENTIMENT_LEAD_LAG = f"""
SELECT m.symbol, lag_hours::INT AS lag_hours, count(*) AS hours,
       {pearson("sentiment", "log_return")} AS correlation
FROM (SELECT *, unnest(generate_series(-6, 6)) AS lag_hours FROM {mentions(_UPPER_POSTS)}
      WHERE frequency = 'hour') m
JOIN {consecutive_returns("hour")} r
  ON r.symbol = m.symbol AND r.recorded_time = m.recorded_time + to_hours(lag_hours)
GROUP BY 1, 2
"""

SENTIMENT_BACKTEST = f"""
WITH held AS (
    SELECT r.*, coalesce(sign(m.sentiment), 0) AS side
    FROM {consecutive_returns("hour")} r LEFT JOIN {mentions(_UPPER_POSTS)} m
      ON m.symbol = r.symbol AND frequency = 'hour'
     AND r.recorded_time = m.recorded_time + INTERVAL 1 HOUR)
SELECT now.symbol, count(*) AS hours, count(*) FILTER (now.side <> 0) AS hours_invested,
       count(*) FILTER (now.side * now.log_return > 0) AS hours_won,
       count(*) FILTER (now.side <> 0 AND earlier.side IS NULL) AS positions,
       sum(now.side * now.log_return) - 0.002 * positions AS strategy_return,
       sum(now.log_return) AS holding_return
FROM held now LEFT JOIN held earlier ON earlier.symbol = now.symbol AND earlier.side = now.side
 AND now.recorded_time = earlier.recorded_time + INTERVAL 1 HOUR
GROUP BY 1
"""

MARKET_BREADTH = f"""
WITH moves AS (
    SELECT recorded_time, count(*) FILTER (close > open) AS rising,
           count(*) FILTER (close < open) AS falling, count(*) FILTER (close = open) AS unchanged
    FROM {priced_candles("hour")} GROUP BY 1)
SELECT moves.*, coalesce(sum(tweet_count), 0)::BIGINT AS tweet_count,
       coalesce(sum(sentiment), 0)::BIGINT AS sentiment
FROM moves LEFT JOIN {_HOURLY_MENTIONS} USING (recorded_time) GROUP BY ALL
"""

VOLUME_MENTION_REGRESSION = f"""
SELECT symbol, count(*) AS hours,
       if(hours >= 3 AND min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(slope IS NOT NULL, regr_intercept(y, x), NULL) AS intercept,
       if(slope IS NOT NULL AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT symbol, ln(volume) AS y, ln(1 + coalesce(tweet_count, 0)) AS x
      FROM {priced_candles("hour")}
      LEFT JOIN {mentions(_UPPER_POSTS)} USING (symbol, frequency, recorded_time))
GROUP BY symbol
"""

POST_PRICE_ASOF = f"""
SELECT seq, p.symbol, recorded_time, price, trade_time
FROM {_DISTINCT_POSTS} p
ASOF LEFT JOIN {_LAST_PRICES} t ON p.symbol = t.symbol AND p.recorded_time >= t.trade_time
"""

POST_PRICE_IMPACT = f"""
WITH prices AS {_LAST_PRICES}, started AS (
    SELECT p.*, price AS start_price, unnest([5, 60, 1440]) AS horizon_minutes
    FROM {_DISTINCT_POSTS} p
    ASOF JOIN prices t ON p.symbol = t.symbol AND p.recorded_time >= t.trade_time)
SELECT s.symbol, sentiment, horizon_minutes, count(*) AS tweet_count,
       count(*) FILTER (price > start_price) AS rises, avg(price / start_price) AS mean_ratio
FROM started s ASOF JOIN prices t
  ON s.symbol = t.symbol AND s.recorded_time + to_minutes(horizon_minutes) >= t.trade_time
WHERE t.trade_time > s.recorded_time GROUP BY 1, 2, 3
"""

TRADING_AROUND_POSTS = f"""
SELECT p.seq, p.symbol, recorded_time,
       count(*) FILTER (trade_time < recorded_time) AS trades_before,
       coalesce(sum(quantity) FILTER (trade_time < recorded_time), 0) AS volume_before,
       count(*) FILTER (trade_time >= recorded_time) AS trades_after,
       coalesce(sum(quantity) FILTER (trade_time >= recorded_time), 0) AS volume_after
FROM {_DISTINCT_POSTS} p LEFT JOIN {PRICED_TRADES} t
  ON t.symbol = p.symbol AND trade_time >= recorded_time - INTERVAL 5 MINUTE
 AND trade_time < recorded_time + INTERVAL 5 MINUTE
GROUP BY 1, 2, 3
"""
