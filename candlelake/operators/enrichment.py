"""Compute all 19 stored indicators in a single pass.

``operators.indicators`` implements each indicator with native window functions, which is
preferable when only a few are needed. Computing all of them that way takes nine window passes
over increasingly wide rows and re-aggregates each window frame per row, at several times the cost
of this vectorised pass. Spark still handles the shuffle and sort. Each task holds only one Arrow
batch and one series in memory, and series length is bounded by the number of trading days.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlelake.functions.arrays import (
    discounted_sums,
    sliding_windows,
    run_ends,
    span_decay,
    ewm_weight_sums,
    rolling_mean,
)
from candlelake.operators.indicators import (
    BOLLINGER_WINDOW,
    BOLLINGER_NUM_STD,
    EMA_SPANS,
    SMA_WINDOWS,
    RSI_WINDOW,
    SIGNAL_SPAN,
    VOLUME_WINDOW,
)
from candlelake.operators.series import MIN_HISTORY_BARS, with_year
from candlelake.schemas import ENRICHED_BARS, INDICATORS, to_ddl

# Indicators that depend on a series' full history, and the longest lookback of the other ones.
RECURSIVE_INDICATORS = ("ema_12", "ema_26", "macd_signal")
MAX_WINDOW_BARS = max(SMA_WINDOWS)


def _rebatch_by_series(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no series spans two batches."""
    pending = []
    for batch in batches:
        bars = pa.concat_batches([*pending, batch])
        last_series_start = [0, *run_ends(bars, keys)][-2]
        if last_series_start:
            yield bars.slice(0, last_series_start)
        pending = [bars.slice(last_series_start)]
    yield from pending


def _compute_indicators(
    bars: pa.RecordBatch, bar_number: np.ndarray
) -> dict[str, np.ndarray]:
    """Return indicator arrays keyed by name. Undefined values are NaN or infinite."""
    opens, closes, volumes = (
        bars[name].to_numpy(zero_copy_only=False)
        for name in ("open", "close", "volume")
    )

    def sma(values: np.ndarray, window: int) -> np.ndarray:
        return rolling_mean(values, bar_number, window)

    def ema(values: np.ndarray, span: int, name: str) -> np.ndarray:
        decay, skipped = span_decay(span), 0
        sums = discounted_sums(values, bar_number, decay)
        if "skipped" in bars.schema.names:
            skipped, seed = (
                np.asarray(bars[column]) for column in ("skipped", f"last_{name}")
            )
            sums += np.where(
                skipped, seed * ewm_weight_sums(skipped, decay) * decay**bar_number, 0
            )
        return sums / ewm_weight_sums(skipped + bar_number, decay)

    prev_closes = np.where(bar_number > 1, np.roll(closes, 1), np.nan)
    gains = np.fmax(closes - prev_closes, 0)
    abs_changes = np.fmax(np.abs(closes - prev_closes), 0)
    fast_ema, slow_ema = (ema(closes, span, f"ema_{span}") for span in EMA_SPANS)
    signal = ema(fast_ema - slow_ema, SIGNAL_SPAN, "macd_signal")
    middle_band = sma(closes, BOLLINGER_WINDOW)
    band_offset = BOLLINGER_NUM_STD * sliding_windows(closes, BOLLINGER_WINDOW).std(
        axis=1, ddof=1
    )
    avg_volume = sma(volumes, VOLUME_WINDOW)
    return {f"ma_{window}": sma(closes, window) for window in SMA_WINDOWS} | {
        "ema_12": fast_ema,
        "ema_26": slow_ema,
        "rsi": 100 * (sma(gains, RSI_WINDOW) / sma(abs_changes, RSI_WINDOW)),
        "macd": fast_ema - slow_ema,
        "macd_signal": signal,
        "macd_histogram": fast_ema - slow_ema - signal,
        "bb_upper": middle_band + band_offset,
        "bb_lower": middle_band - band_offset,
        "bb_middle": middle_band,
        "volume_ma_10": avg_volume,
        "volume_ratio": volumes / avg_volume,
        "price_change": closes - opens,
        "price_change_pct": 100 * ((closes - opens) / opens),
        "daily_return": closes / prev_closes - 1,
    }


def enrich(
    bars: DataFrame,
    min_bars: int = MIN_HISTORY_BARS,
    tasks: int | None = None,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Add the year and all 19 stored indicators to deduplicated bars, dropping short series.

    Undefined values are null, never NaN or infinite. Extra input columns are placed last. Spark
    cannot push filters down through this step, so filter symbols beforehand. Bars are
    hash-partitioned by symbol into ``tasks`` partitions; by default Spark chooses the number.
    ``apart`` lists additional key columns that split a symbol's bars into separate series.

    To resume a series incrementally, supply the number of omitted earlier bars in ``skipped``, and
    the ``RECURSIVE_INDICATORS`` of the last omitted bar in ``last_ema_12`` and so on. All
    indicators are then correct from input bar number ``MAX_WINDOW_BARS`` onwards.
    """
    keys = ("symbol", *apart)

    def add_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_series(batches, keys):
            ends = run_ends(batch, keys)
            lengths = np.diff(ends, prepend=0)
            bar_number = np.arange(1, len(batch) + 1) - np.repeat(
                ends - lengths, lengths
            )
            with np.errstate(all="ignore"):
                values = _compute_indicators(batch, bar_number)
            for name in INDICATORS:
                masked_values = pa.array(values[name], mask=~np.isfinite(values[name]))
                batch = batch.append_column(name, masked_values)
            yield batch.filter(np.repeat(lengths >= min_bars, lengths))

    schema = to_ddl(dict(bars.dtypes) | dict.fromkeys(INDICATORS, "double"))
    partitioned = (
        bars.repartition(tasks, "symbol") if tasks else bars.repartition("symbol")
    )
    sorted_bars = partitioned.sortWithinPartitions(*keys, "date")
    extra_cols = [name for name in bars.columns if name not in ENRICHED_BARS]
    return with_year(sorted_bars.mapInArrow(add_indicators, schema)).select(
        *ENRICHED_BARS, *extra_cols
    )
