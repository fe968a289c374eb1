"""Backtests, risk metrics, correlations and models."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlelake.analytics import (
    anomalies,
    correlation,
    forecasts,
    performance,
    segments,
    signals,
)
from candlelake.analytics.vectors import build_return_vectors
from candlelake.operators.enrichment import enrich
from candlelake.operators.series import get_current_bars_for_year
from candlelake.queries.common import (
    read_enriched_bars,
    stored_bars,
    read_stored_series,
)
from candlelake.sources.inputs import read_input

BENCHMARK_SYMBOL = "QXBENCH"
CORRELATION_YEAR = 2024
TRAINING_CUTOFF = dt.date(2024, 7, 1)


def _load_return_vectors(spark: SparkSession, folder: str, year: int) -> DataFrame:
    bars_df = get_current_bars_for_year(read_input(spark, folder, "stored_bars"), year)
    return build_return_vectors(bars_df, year)


def crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a long-only 50/200-bar moving average crossover against buy-and-hold, per symbol."""
    return performance.crossover_backtest(read_stored_series(spark, folder))


def signal_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 5-, 20- and 60-bar forward returns for each crossover type."""
    return signals.forward_returns(read_enriched_bars(spark, folder))


def yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's yearly return, volatility and turnover, with its rank in that year."""
    return performance.yearly_performance(read_stored_series(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return performance.max_drawdown(read_stored_series(spark, folder))


def rolling_beta(
    spark: SparkSession, folder: str, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute each symbol's rolling 60-bar beta and correlation against the market benchmark."""
    return performance.rolling_beta(read_stored_series(spark, folder), benchmark)


def momentum_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly quintiles by six-month return, with each quintile's next-month return."""
    return performance.momentum_quintiles(read_stored_series(spark, folder))


def correlated_peers(
    spark: SparkSession, folder: str, year: int = CORRELATION_YEAR
) -> DataFrame:
    """Find each symbol's top five peers by daily return correlation."""
    return correlation.correlated_peers(_load_return_vectors(spark, folder, year))


def correlation_clusters(
    spark: SparkSession, folder: str, year: int = CORRELATION_YEAR
) -> DataFrame:
    """Cluster symbols into connected components linked by strongly correlated returns."""
    return correlation.correlation_clusters(_load_return_vectors(spark, folder, year))


def approx_correlated_pairs(
    spark: SparkSession, folder: str, year: int = CORRELATION_YEAR
) -> DataFrame:
    """Find strongly correlated pairs without an all-pairs comparison. A few may be missed."""
    return correlation.correlated_pairs(_load_return_vectors(spark, folder, year))


def market_factor(
    spark: SparkSession, folder: str, year: int = CORRELATION_YEAR
) -> DataFrame:
    """Compute each symbol's exposure to the first principal component of daily returns."""
    return correlation.market_factor(_load_return_vectors(spark, folder, year))


def next_day_direction(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a higher next close, training on indicators before ``cutoff``."""
    return forecasts.next_day_direction(
        enrich(stored_bars(spark, folder), min_bars=1), cutoff
    )


def volume_forecast(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast the next bar's volume, training on volumes and price moves before ``cutoff``."""
    return forecasts.volume_forecast(read_stored_series(spark, folder), cutoff)


def symbol_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols into four segments by risk and liquidity."""
    return segments.segment_symbols(
        segments.symbol_features(read_stored_series(spark, folder))
    )


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all bars by anomaly score to identify likely data errors or abnormal trading."""
    return anomalies.score_bars(read_stored_series(spark, folder))
