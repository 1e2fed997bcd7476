"""Reports on prices and trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapetalk.functions.grains import HOUR, MINUTE
from tapetalk.operators import candles, distributions, indicators, market, networks
from tapetalk.schemas import OHLCV, ROLLUP_KEY
from tapetalk.sources.capture import Capture

# Stablecoin used as the valuation currency.
CURRENCY = "DOLQ"
CHART_INTERVALS = {"5m": 5 * MINUTE, "15m": 15 * MINUTE, "4h": 4 * HOUR}


def custom_interval_candles(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Build candles for the additional chart intervals and for calendar days in `zone`."""
    trades = Capture(spark, data_dir).trades()
    candles_df = candles.interval_candles(trades, CHART_INTERVALS, {"local_day": zone})
    return candles_df.select(*ROLLUP_KEY, *OHLCV)


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly candle series per symbol."""
    return candles.gap_filled_candles(Capture(spark, data_dir).trades(), HOUR)


def tick_bars(
    spark: SparkSession, data_dir: str, trades_per_bar: int = 100
) -> DataFrame:
    """Build tick bars of `trades_per_bar` trades each."""
    return market.tick_bars(Capture(spark, data_dir).trades(), trades_per_bar)


def hourly_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly and cumulative intraday volume-weighted average price (VWAP)."""
    return market.hourly_vwap(Capture(spark, data_dir).priced_trades())


def rolling_day_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour ticker statistics as of the end of each minute with trades."""
    return market.rolling_ticker(Capture(spark, data_dir).priced_trades())


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realised volatility from minute closes."""
    return market.realized_volatility(Capture(spark, data_dir).priced_trades())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown per symbol."""
    return market.max_drawdown(Capture(spark, data_dir).priced_trades())


def daily_top_movers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each day's top gainers and losers with their mention counts."""
    capture = Capture(spark, data_dir)
    return market.daily_top_movers(capture.priced_trades(), capture.posts(), limit)


def volume_profile(
    spark: SparkSession, data_dir: str, band: float = 1.005
) -> DataFrame:
    """Compute each symbol's daily volume by price band and flag the highest-volume band."""
    return market.compute_volume_profile(Capture(spark, data_dir).priced_trades(), band)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price deviates from the hourly median by more than 10%."""
    return market.find_price_outliers(Capture(spark, data_dir).priced_trades())


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade size quantiles by day, week and month."""
    return distributions.trade_size_quantiles(Capture(spark, data_dir).priced_trades())


def moving_average_bands(
    spark: SparkSession, data_dir: str, periods: int = 20
) -> DataFrame:
    """Compute a moving average of hourly closes with Bollinger Bands."""
    return indicators.moving_average_bands(
        Capture(spark, data_dir).priced_trades(), periods
    )


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD trend indicator over minute closes."""
    return indicators.macd(Capture(spark, data_dir).priced_trades())


def relative_strength_index(
    spark: SparkSession, data_dir: str, periods: int = 14
) -> DataFrame:
    """Compute the relative strength index (RSI) over hourly closes."""
    return indicators.relative_strength_index(
        Capture(spark, data_dir).priced_trades(), periods
    )


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks and troughs from which the price reversed by at least 5%."""
    return indicators.price_swings(Capture(spark, data_dir).priced_trades())


def pair_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of hourly returns for the watchlist pairs."""
    capture = Capture(spark, data_dir)
    return networks.compute_watchlist_correlations(
        capture.priced_trades(), capture.table("watchlist")
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of symbols connected by correlated daily returns."""
    return networks.find_comovement_groups(Capture(spark, data_dir).priced_trades())


def cross_rate_gaps(
    spark: SparkSession, data_dir: str, currency: str = CURRENCY
) -> DataFrame:
    """Compare each cross pair's hourly close with the rate implied by its base and quote assets."""
    capture = Capture(spark, data_dir)
    listings = capture.table("pair_listings")
    return networks.compute_cross_rate_gaps(capture.priced_trades(), listings, currency)


def asset_conversion_rates(
    spark: SparkSession, data_dir: str, currency: str = CURRENCY
) -> DataFrame:
    """Compute each asset's conversion rate to `currency` via the shortest path of traded pairs."""
    capture = Capture(spark, data_dir)
    listings = capture.table("pair_listings")
    return networks.compute_conversion_rates(
        capture.priced_trades(), listings, currency
    )
