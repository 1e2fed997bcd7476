"""Batch validation and processing of dashboard requests in one pass over the rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.grains import GRAINS, MINUTE, period_number
from tapetalk.functions.instants import try_parse_instant
from tapetalk.operators.dashboard import TRENDING_COLUMNS, symbol_totals, with_color
from tapetalk.operators.mentions import fold_mentions
from tapetalk.operators.ranking import rank_by_mentions
from tapetalk.schemas import OHLCV
from tapetalk.sources.scratch import materialize

# Cell lengths in minutes. Each is 32 times the previous one, and the largest is about 64 years.
_FANOUT = 32
_CELL_MINUTES = tuple(_FANOUT**level for level in range(6))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's validation status as `verdict`, and normalise valid requests' arguments."""
    parsed = requests.withColumns(
        {
            "range_start": try_parse_instant(F.col("start_time")),
            "range_end": try_parse_instant(F.col("end_time")),
            "asked_symbol": F.trim("symbol"),
            "known_frequency": F.col("frequency").isin(*GRAINS),
        }
    )
    validation_sql = """
        CASE
          WHEN route = 'trending' THEN CASE
            WHEN coalesce(start_time, '') = '' OR coalesce(end_time, '') = '' THEN 'missing_time'
            WHEN range_start IS NULL OR range_end IS NULL THEN 'bad_time'
            WHEN range_end < range_start THEN 'end_before_start'
            ELSE 'ok' END
          WHEN route IN ('mentions', 'prices') THEN CASE
            WHEN coalesce(asked_symbol, '') = '' THEN 'missing_symbol'
            WHEN coalesce(frequency, '') = '' THEN 'missing_frequency'
            WHEN NOT known_frequency THEN 'unknown_frequency'
            ELSE 'ok' END
          ELSE 'unknown_route'
        END
    """
    return parsed.withColumn("verdict", F.expr(validation_sql)).selectExpr(
        "request_id",
        "route",
        "verdict",
        "frequency",
        "if(verdict = 'ok' AND route <> 'trending', upper(asked_symbol), NULL) AS symbol",
        "if(verdict = 'ok' AND route <> 'trending', lower(asked_symbol), NULL) AS post_symbol",
        "if(verdict = 'ok' AND route = 'trending', range_start, NULL) AS range_start",
        "if(verdict = 'ok' AND route = 'trending', range_end, NULL) AS range_end",
    )


def process_trending_requests(requests: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the full symbol ranking for each valid 'trending' request.

    A range join would read each minute once per request that covers it. Instead, mentions are
    pre-aggregated into aligned time buckets (cells) of several lengths, and each range is decomposed
    into a few cells of each length. This gives an equi-join whose size barely depends on range length.
    """
    ranges = validate_requests(requests).filter("verdict = 'ok' AND route = 'trending'")
    request_cells = ranges.withColumns(
        {
            "first": period_number("range_start", MINUTE),
            "last": period_number("range_end", MINUTE),
        }
    ).select("request_id", "range_start", "range_end", F.inline(_covering_cells()))

    # A range only partly covers its boundary minutes, so one-minute cells keep their timestamp.
    minute_mentions = mentions.filter("frequency = 'minute'").select(
        "*", F.explode(F.lit(list(_CELL_MINUTES))).alias("length")
    )
    cell_totals = fold_mentions(
        minute_mentions.withColumns(
            {
                "cell": F.floor(
                    period_number("recorded_time", MINUTE) / F.col("length")
                ),
                "instant": F.expr("if(length = 1, recorded_time, NULL)"),
            }
        ),
        ["length", "cell", "instant", "symbol"],
    )
    # Spark cannot estimate the cells per request. Materialize to avoid a broadcast on a bad estimate.
    totals_in_range = cell_totals.join(
        materialize(request_cells), ["length", "cell"]
    ).filter("length > 1 OR instant BETWEEN range_start AND range_end")
    ranked = rank_by_mentions(
        symbol_totals(totals_in_range, "request_id"), per=["request_id"]
    )
    return with_color(ranked).select("request_id", *TRENDING_COLUMNS)


def process_series_requests(
    requests: DataFrame, candles: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return the time series for each valid 'mentions' or 'prices' request."""
    valid_requests = validate_requests(requests).filter("verdict = 'ok'")
    post_mentions = mentions.withColumnRenamed("symbol", "post_symbol")
    mention_rows = (
        valid_requests.filter("route = 'mentions'")
        .join(post_mentions, ["post_symbol", "frequency"])
        .select("request_id", "recorded_time", "tweet_count", "sentiment")
    )

    # Deduplicate by chart key so that each requested chart is built only once.
    chart_key = ["symbol", "post_symbol", "frequency"]
    price_requests = valid_requests.filter("route = 'prices'").select(
        "request_id", *chart_key
    )
    distinct_charts = price_requests.select(*chart_key).distinct()
    post_counts = post_mentions.drop("sentiment").join(
        distinct_charts, ["post_symbol", "frequency"], "semi"
    )
    price_rows = (
        candles.join(distinct_charts, ["symbol", "frequency"])
        .join(post_counts, ["post_symbol", "frequency", "recorded_time"], "left")
        .join(price_requests, chart_key)
        .withColumn("tweet_count", F.zeroifnull("tweet_count"))
        .select("request_id", "recorded_time", *OHLCV, "tweet_count")
    )
    return price_rows.unionByName(mention_rows, allowMissingColumns=True)


def _covering_cells() -> Column:
    """Build the array of non-overlapping cells that cover the minutes `first` through `last`.

    Between the boundary minutes, a cell is used if it fits and its parent cell does not.
    """

    def build_cells_sql(length: int, cell_ids: str) -> str:
        return f"transform({cell_ids}, cell -> struct({length} AS length, cell))"

    def build_exclusive_range_sql(low: str, high: str) -> str:
        return f"if({high} - {low} > 1, sequence({low} + 1, {high} - 1), array())"

    cell_arrays = [build_cells_sql(1, "array_distinct(array(first, last))")]
    for length in _CELL_MINUTES:
        low, high, parent_length = (
            f"floor(first / {length})",
            f"floor(last / {length})",
            length * _FANOUT,
        )
        leading = build_exclusive_range_sql(
            low, f"least({high}, (floor(first / {parent_length}) + 1) * {_FANOUT})"
        )
        trailing = build_exclusive_range_sql(
            f"greatest({low}, floor(last / {parent_length}) * {_FANOUT} - 1)", high
        )
        edge_ids = f"array_union({leading}, {trailing})"
        cell_ids = (
            edge_ids
            if parent_length in _CELL_MINUTES
            else build_exclusive_range_sql(low, high)
        )
        cell_arrays.append(build_cells_sql(length, cell_ids))
    return F.expr(f"concat({', '.join(cell_arrays)})")
