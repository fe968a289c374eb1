"""Technical indicators computed over each symbol's full stored history."""

from pyspark.sql import DataFrame, SparkSession

from candlelake.functions import numbers
from candlelake.operators import indicators
from candlelake.queries.common import (
    read_enriched_bars,
    stored_bars,
    read_stored_series,
)
from candlelake.schemas import BAR_KEY


def enrich_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return all 19 stored indicators for every symbol with at least 20 bars."""
    return read_enriched_bars(spark, folder)


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute simple moving averages of the close over 5, 10, 20, 50 and 200 bars."""
    ma_df = indicators.with_moving_averages(read_stored_series(spark, folder))
    return ma_df.select(*BAR_KEY, "close", "ma_5", "ma_10", "ma_20", "ma_50", "ma_200")


def exponential_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans 12 and 26."""
    ema_df = indicators.with_exponential_moving_averages(
        read_stored_series(spark, folder)
    )
    return ema_df.select(*BAR_KEY, "close", "ema_12", "ema_26")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    macd_df = indicators.with_macd(read_stored_series(spark, folder))
    return macd_df.select(*BAR_KEY, "close", "macd", "macd_signal", "macd_histogram")


def rsi_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RSI variant stored in the lake, from unweighted gains and losses over 14 bars."""
    return indicators.with_rsi(read_stored_series(spark, folder)).select(
        *BAR_KEY, "rsi"
    )


def rsi_wilder(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Wilder's RSI and a moving average of up to 20 closes, with no warm-up period."""
    indicators_df = indicators.with_query_indicators(read_stored_series(spark, folder))
    return indicators_df.select(*BAR_KEY, "ma20", "rsi14")


def query_ma20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the close and its moving average over up to 20 bars, to chart from the first bar."""
    indicators_df = indicators.with_query_indicators(read_stored_series(spark, folder))
    return indicators_df.select(*BAR_KEY, "close", "ma20")


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger bands two standard deviations around the 20-bar average close."""
    bands_df = indicators.with_bollinger_bands(read_stored_series(spark, folder))
    return bands_df.select(*BAR_KEY, "close", "bb_upper", "bb_lower", "bb_middle")


def volume_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 10-bar moving average of volume and each bar's ratio to it."""
    volume_df = indicators.with_volume_indicators(read_stored_series(spark, folder))
    return volume_df.select(*BAR_KEY, "volume", "volume_ma_10", "volume_ratio")


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's intraday price change and its return since the previous bar."""
    changes_df = indicators.with_price_change(read_stored_series(spark, folder))
    result_df = changes_df.select(
        *BAR_KEY, "price_change", "price_change_pct", "daily_return"
    )
    return numbers.nullify_non_finite(result_df)


def price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's open, close and intraday change, without using a window function."""
    changes_df = indicators.with_price_change(stored_bars(spark, folder))
    return numbers.nullify_non_finite(changes_df.drop("high", "low", "volume"))


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's close, previous close and daily return."""
    return read_stored_series(spark, folder).select(
        *BAR_KEY, "close", "previous_close", "daily_return"
    )


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing numeric values in the enriched bars with 0, for consumers that reject nulls."""
    return numbers.zero_fill(read_enriched_bars(spark, folder))


def nullify_infinite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-bar metrics that can overflow on extreme prices, with infinities as null."""
    changes_df = indicators.with_price_change(read_stored_series(spark, folder))
    metric_exprs = ("price_change_pct", "daily_return", "close * volume AS turnover")
    return numbers.nullify_non_finite(changes_df.selectExpr(*BAR_KEY, *metric_exprs))
