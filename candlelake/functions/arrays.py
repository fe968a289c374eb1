"""NumPy equivalents of window functions, for the two jobs that compute many indicators in one pass.

An array may hold several concatenated series. ``bar_no`` is the 1-based position within each.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sliding_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a view with one trailing window per value, left-padded with NaN."""
    padded = np.concatenate([np.full(window_size - 1, np.nan), values])
    return np.lib.stride_tricks.sliding_window_view(padded, window_size)


def rolling_mean(values: np.ndarray, bar_no: np.ndarray, period: int) -> np.ndarray:
    """Return the mean of the last ``period`` values, or NaN until the series has that many."""
    return np.where(
        bar_no >= period, sliding_windows(values, period).mean(axis=1), np.nan
    )


def discounted_sums(values: np.ndarray, bar_no: np.ndarray, decay: float) -> np.ndarray:
    """Compute ``s[t] = values[t] + decay * s[t - 1]`` per series with a doubling prefix scan."""
    sums = values.copy()
    offset = 1
    max_length = bar_no.max()
    while offset < max_length:
        sums[offset:] += np.where(
            bar_no[offset:] > offset, sums[:-offset] * decay**offset, 0
        )
        offset *= 2
    return sums


def span_decay(span: int) -> float:
    """Return the per-bar decay factor of an exponentially weighted mean with the given span."""
    return 1 - 2 / (span + 1)


def ewm_weight_sums(bar_no: np.ndarray, decay: float) -> np.ndarray:
    """Return the divisor that turns a discounted sum of ``bar_no`` values into a weighted mean."""
    return (1 - decay**bar_no) / (1 - decay)


def run_ends(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the exclusive end offset of each run of consecutive rows with equal ``keys``."""
    return np.unique(
        np.concatenate([pc.run_end_encode(batch[key]).run_ends for key in keys])
    )
