"""Market dashboards, screens and signals."""

from pyspark.sql import DataFrame, SparkSession

from candlelake.analytics import instruments, market, signals
from candlelake.queries.common import (
    read_enriched_bars,
    read_exchange_map,
    stored_bars,
    read_stored_series,
)
from candlelake.sources.inputs import read_inputs


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily advancers, decliners, unchanged symbols, volume and turnover per exchange."""
    return market.market_overview(
        read_stored_series(spark, folder), read_exchange_map(spark, folder)
    )


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten gainers, losers and most traded symbols."""
    return market.top_movers(read_stored_series(spark, folder))


def latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest bar, change, 52-week range and lag behind the market in days."""
    return market.latest_quotes(
        read_stored_series(spark, folder), read_exchange_map(spark, folder)
    )


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and yearly bars."""
    return market.resample(stored_bars(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market breadth, including new highs and lows and the advance-decline line."""
    return market.market_breadth(read_stored_series(spark, folder))


def equal_weight_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily rebalanced, equal-weight price index for each exchange."""
    return market.equal_weight_index(
        read_stored_series(spark, folder), read_exchange_map(spark, folder)
    )


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per exchange and year, for VaR."""
    return market.return_quantiles(
        read_stored_series(spark, folder), read_exchange_map(spark, folder)
    )


def indicator_screener(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the latest day for oversold, overbought, trending, breakout or high-volume symbols."""
    return signals.screen_latest_day(read_enriched_bars(spark, folder))


def crossover_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Find crossovers of the 50- and 200-bar moving averages, and of MACD and its signal line."""
    return signals.crossovers(read_enriched_bars(spark, folder))


def rsi_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each run of consecutive bars in which a symbol was overbought or oversold."""
    return signals.rsi_episodes(read_stored_series(spark, folder))


def band_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars where the close breaks out of its Bollinger bands, with the accompanying volume."""
    return signals.band_breakouts(read_stored_series(spark, folder))


def common_stock_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter stored rows to common stock, excluding warrants, bonds, funds and preferred stock."""
    return instruments.filter_common_stock(
        *read_inputs(spark, folder, "stored_bars", "instruments")
    )
