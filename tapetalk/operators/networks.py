"""Graph and correlation analysis of symbols and assets. Trade amounts must be positive."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapetalk.functions.grains import DAY, HOUR, period_number
from tapetalk.functions.statistics import pearson
from tapetalk.functions.text import extract_cashtags
from tapetalk.operators.candles import (
    fold_candles,
    gap_filled_candles,
    ohlcv,
    partial_candles,
)
from tapetalk.operators.graphs import (
    connected_components,
    page_rank,
    iterate_until_converged,
)
from tapetalk.operators.ingest import filter_by_watchlist
from tapetalk.operators.reactions import compute_consecutive_returns
from tapetalk.sources.scratch import broadcast_if_small, materialize
from tapetalk.tasks import correlation

# Maximum number of symbols and of symbol-by-period cells on each side of a matrix tile.
MAX_TILE_SYMBOLS = 256
MAX_TILE_CELLS = 4_000_000


def compute_cross_rate_gaps(
    trades: DataFrame, listings: DataFrame, currency: str
) -> DataFrame:
    """Compare each cross pair's hourly close to the rate implied by its assets' `currency` pairs."""
    closes = materialize(
        ohlcv(trades, "hour")
        .select("symbol", "recorded_time", "close", "close_ms", "close_seq")
        .join(listings, "symbol")
    )
    is_direct_pair = F.col("quote_asset") == currency
    asset_prices = (
        closes.filter(is_direct_pair)
        .groupBy("base_asset", "recorded_time")
        .agg(F.max_by("close", F.struct("close_ms", "close_seq")))
    )
    cross_pairs = closes.filter(~is_direct_pair)
    for side in ("base", "quote"):
        join_key = [f"{side}_asset", "recorded_time"]
        cross_pairs = cross_pairs.join(
            asset_prices.toDF(*join_key, f"{side}_value"), join_key
        )
    return cross_pairs.selectExpr(
        "symbol",
        "recorded_time",
        "close",
        "base_value / quote_value AS implied_price",
        "try_divide(close, base_value / quote_value) AS price_ratio",
    )


def compute_conversion_rates(
    trades: DataFrame, listings: DataFrame, currency: str
) -> DataFrame:
    """Compute each listed asset's `rate` in `currency` via the shortest path of traded pairs.

    Ties on `hops` are broken by the asset's most traded pair, reported as `via_symbol`.
    Unreachable assets get nulls.
    """
    last_prices = fold_candles(partial_candles(trades, DAY), ["symbol"])
    edges_sql = """
        inline(array(
          struct(quote_asset AS asset, base_asset AS target, close AS times, 1D AS per, symbol),
          struct(base_asset AS asset, quote_asset AS target, 1D AS times, close AS per, symbol)))
    """
    assets = listings.selectExpr(
        "explode(array(base_asset, quote_asset)) AS asset"
    ).distinct()
    edges_with_self_loops = (
        listings.join(last_prices, "symbol")
        .selectExpr(edges_sql, "trade_count")
        .unionByName(
            assets.selectExpr("asset", "asset AS target"), allowMissingColumns=True
        )
    )
    edges = broadcast_if_small(materialize(edges_with_self_loops))
    # Breadth-first search: each step adds one hop, once the routes to all nearer assets are final.
    route_sql = """
        if(symbol IS NULL, route, struct(
          route.hops + 1 AS hops, -trade_count AS thinness, symbol AS via_symbol,
          route.rate * times / per AS rate))
    """

    def expand_routes(visited: DataFrame) -> DataFrame:
        return (
            visited.join(edges, "asset")
            .groupBy("target")
            .agg(
                F.expr(f"min({route_sql}) AS route"),
                F.expr("every(symbol IS NOT NULL) AS changed"),
            )
            .withColumnRenamed("target", "asset")
        )

    initial_routes = assets.filter(F.col("asset") == currency).selectExpr(
        "asset",
        "struct(0 AS hops, 0L AS thinness, string(NULL) AS via_symbol, 1D AS rate) AS route",
    )
    routes = iterate_until_converged(initial_routes, expand_routes, steps_per_pass=4)
    return assets.join(routes, "asset", "left").select(
        "asset", "route.hops", "route.via_symbol", "route.rate"
    )


def compute_symbol_pagerank(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank with an edge from each post's symbol to every other symbol it mentions."""
    mentioned_symbols = F.array_union(F.array("symbol"), extract_cashtags("content"))
    edges = materialize(
        posts.select(
            F.col("symbol").alias("source"),
            F.explode(mentioned_symbols).alias("target"),
        )
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = edges.groupBy(F.col("target").alias("node")).agg(
        F.expr("sum(if(source = target, 0, weight)) AS named_count")
    )
    return (
        page_rank(nodes, edges.filter("source <> target"), damping)
        .join(nodes, "node")
        .selectExpr("node AS symbol", "score AS influence", "named_count")
    )


def compute_watchlist_correlations(
    trades: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute correlations of hourly returns for watchlist symbols, one row per symbol pair.

    Prices are forward-filled between a symbol's first and last traded hours. Each hour has one
    row per symbol, so the size of the self-join does not depend on the number of trades.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("recorded_time")
    returns = gap_filled_candles(filter_by_watchlist(trades, watchlist), HOUR).select(
        "symbol",
        period_number("recorded_time", HOUR).alias("period"),
        F.ln(F.col("close") / F.lag("close").over(symbol_window)).alias("log_return"),
    )
    # The join fans out after this shuffle, so set the partition count to prevent AQE coalescing.
    parallelism = trades.sparkSession.sparkContext.defaultParallelism
    by_hour = returns.filter("log_return IS NOT NULL").repartition(
        parallelism, "period"
    )
    returns_b = by_hour.toDF("symbol_b", "period", "return_b").hint("shuffle_hash")
    return (
        by_hour.toDF("symbol_a", "period", "return_a")
        .join(returns_b, "period")
        .filter("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("hours"),
            pearson("return_a", "return_b").alias("correlation"),
        )
    )


def find_comovement_groups(
    trades: DataFrame, min_days: int = 14, min_correlation: float = 0.7
) -> DataFrame:
    """Group traded symbols into connected components of the daily return correlation graph.

    When the whole market is correlated, the graph is nearly complete. Each tile therefore emits
    only node degrees and a spanning forest, keeping its output linear in the number of symbols.
    """
    daily_returns = materialize(compute_consecutive_returns(trades, DAY))
    symbols = daily_returns.groupBy("symbol").agg(F.count("log_return").alias("days"))
    eligible_returns = daily_returns.filter("log_return IS NOT NULL").join(
        symbols.filter(F.col("days") >= min_days), "symbol", "semi"
    )
    forests = materialize(
        _apply_per_tile(
            eligible_returns,
            lambda tile: correlation.find_connected_components(
                tile, min_days, min_correlation
            ),
            correlation.FOREST_SCHEMA,
        )
    )
    groups = connected_components(
        forests.selectExpr("symbol AS source", "root AS target")
    ).toDF("symbol", "group_symbol")
    group_sizes = groups.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    degrees = forests.groupBy("symbol").agg(F.sum("links").alias("links"))
    connected_symbols = groups.join(group_sizes, "group_symbol").join(degrees, "symbol")
    return symbols.join(connected_symbols, "symbol", "left").selectExpr(
        "symbol",
        "coalesce(group_symbol, symbol) AS group_symbol",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(links, 0) AS links",
    )


def _apply_per_tile(
    returns: DataFrame, tile_func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `tile_func` to each tile of the symbol-by-symbol matrix of `returns`.

    Symbols are hashed into bands, and each tile contains the time series of two bands. Bands
    shrink as the number of periods grows, so a tile always fits in one task, which compares its
    series with a few matrix multiplications. The tile count is roughly the core count or higher.
    Rows per symbol pair and period are never generated.
    """
    num_symbols, num_periods = returns.agg(
        F.count_distinct("symbol"), F.count_distinct("period")
    ).first()
    band_size = max(1, min(MAX_TILE_SYMBOLS, MAX_TILE_CELLS // max(num_periods, 1)))
    parallelism = returns.sparkSession.sparkContext.defaultParallelism
    num_bands = max(math.ceil(num_symbols / band_size), math.isqrt(2 * parallelism))
    return (
        returns.selectExpr("*", f"pmod(xxhash64(symbol), {num_bands}) AS band")
        .selectExpr("*", f"explode(sequence(0, {num_bands - 1})) AS other")
        .selectExpr(
            "symbol",
            "period",
            "log_return",
            "band <= other AS is_row",
            "band >= other AS is_column",
            "least(band, other) AS tile_row",
            "greatest(band, other) AS tile_column",
        )
        .repartition(2 * parallelism, "tile_row", "tile_column")
        .groupBy("tile_row", "tile_column")
        .applyInArrow(tile_func, schema)
    )
