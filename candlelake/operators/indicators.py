"""Technical indicators as native window expressions.

Every ``with_`` function takes the output of ``series.as_series``. They all reuse its shuffle by
symbol, and Spark prunes indicators that are not used downstream. To compute all stored
indicators at once, see ``operators.enrichment``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_samp, try_divide

from candlelake.functions.windows import (
    SYMBOL_KEYS,
    full_window_aggregate,
    lagged_tile_aggregates,
    trailing_window,
)
from candlelake.operators.smoothing import Smoothing, with_exponential_means

# Parameters of the stored indicators. Windows and spans are measured in bars.
SHORT_SMA_WINDOWS = (5, 10, 20)
LONG_SMA_WINDOWS = (50, 200)
SMA_WINDOWS = SHORT_SMA_WINDOWS + LONG_SMA_WINDOWS
EMA_SPANS = (12, 26)
SIGNAL_SPAN = 9
RSI_WINDOW = 14
BOLLINGER_WINDOW = 20
BOLLINGER_NUM_STD = 2
VOLUME_WINDOW = 10


def with_moving_averages(series: DataFrame) -> DataFrame:
    """Add the close SMAs ``ma_5`` to ``ma_200``, each null until its window is full."""

    def derive_long_sma(bars: int) -> Column:
        tile_size = max(window for window in SHORT_SMA_WINDOWS if bars % window == 0)
        return reduce(
            add, lagged_tile_aggregates(f"ma_{tile_size}", tile_size, bars)
        ) / (bars // tile_size)

    short_smas = {
        f"ma_{bars}": full_window_aggregate(avg("close"), bars)
        for bars in SHORT_SMA_WINDOWS
    }
    long_smas = {f"ma_{bars}": derive_long_sma(bars) for bars in LONG_SMA_WINDOWS}
    return series.withColumns(short_smas).withColumns(long_smas)


def with_exponential_moving_averages(series: DataFrame) -> DataFrame:
    """Add ``ema_12`` and ``ema_26``, defined from the first bar onwards."""
    ema_specs = {
        f"ema_{span}": Smoothing.with_span("close", span) for span in EMA_SPANS
    }
    return with_exponential_means(series, ema_specs)


def with_macd(series: DataFrame) -> DataFrame:
    """Add both EMAs, their difference ``macd``, ``macd_signal`` and ``macd_histogram``."""
    macd_df = with_exponential_moving_averages(series).withColumn(
        "macd", expr("ema_12 - ema_26")
    )
    signal_spec = {"macd_signal": Smoothing.with_span("macd", SIGNAL_SPAN)}
    histogram = expr("macd - macd_signal")
    return with_exponential_means(macd_df, signal_spec).withColumn(
        "macd_histogram", histogram
    )


def _with_close_deltas(series: DataFrame) -> DataFrame:
    """Add the gain and absolute change of the close. Both are 0, not null, on the first bar."""
    return series.withColumns(
        {
            "_gain": expr("greatest(close - previous_close, 0)"),
            "_move": expr("coalesce(abs(close - previous_close), 0)"),
        }
    )


def with_rsi(series: DataFrame) -> DataFrame:
    """Add ``rsi``: gains as a percentage of absolute changes over 14 bars, null if closes are flat."""
    gains, abs_changes = (
        full_window_aggregate(F.sum(name), RSI_WINDOW) for name in ("_gain", "_move")
    )
    rsi = 100 * try_divide(gains, abs_changes)
    return _with_close_deltas(series).withColumn("rsi", rsi).drop("_gain", "_move")


def with_bollinger_bands(series: DataFrame) -> DataFrame:
    """Add the 20-bar SMA ``bb_middle`` and bands two sample standard deviations above and below."""
    middle_band = full_window_aggregate(avg("close"), BOLLINGER_WINDOW)
    band_offset = BOLLINGER_NUM_STD * stddev_samp("close").over(
        trailing_window(BOLLINGER_WINDOW)
    )
    bands = {
        "bb_upper": expr("bb_middle + _width"),
        "bb_lower": expr("bb_middle - _width"),
    }
    with_offset = series.withColumns({"bb_middle": middle_band, "_width": band_offset})
    return with_offset.withColumns(bands).drop("_width")


def with_volume_indicators(series: DataFrame) -> DataFrame:
    """Add the 10-bar average volume and ``volume_ratio``, which is null when the average is 0."""
    with_mean = series.withColumn(
        "volume_ma_10", full_window_aggregate(avg("volume"), VOLUME_WINDOW)
    )
    return with_mean.withColumn("volume_ratio", try_divide("volume", "volume_ma_10"))


def with_price_change(bars: DataFrame) -> DataFrame:
    """Add the open-to-close change, both in price units and as a percentage of the open."""
    return bars.withColumns(
        {
            "price_change": expr("close - open"),
            "price_change_pct": expr("100 * try_divide(close - open, open)"),
        }
    )


def with_query_indicators(
    series: DataFrame, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Add the indicators returned by history queries, which need no warm-up period.

    ``ma20`` is the mean of up to 20 closes. ``rsi14`` uses Wilder's smoothing seeded with 0 and is
    null until the close first changes. It is a ratio of two means with identical weights, so it
    does not depend on how the weights are normalised.
    """
    decay = 1 - 1 / RSI_WINDOW
    ema_specs = {
        "_mean_gain": Smoothing("_gain", decay),
        "_mean_move": Smoothing("_move", decay),
    }
    with_deltas = _with_close_deltas(series).withColumn(
        "ma20", avg("close").over(trailing_window(20, keys))
    )
    return (
        with_exponential_means(with_deltas, ema_specs, keys)
        .withColumn("rsi14", expr("100 * try_divide(_mean_gain, _mean_move)"))
        .drop("_gain", "_move", *ema_specs)
    )
