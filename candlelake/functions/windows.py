"""Window frames over a daily series. Frames count bars, not calendar days.

A series holds one row per date, so the number of dates bounds the size of every window partition
regardless of skew in the raw input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, lag, when

SYMBOL_KEYS = ("symbol",)


def date_window(keys: Sequence[str] = SYMBOL_KEYS) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def trailing_window(window_size: int, keys: Sequence[str] = SYMBOL_KEYS) -> WindowSpec:
    """Return a window over the last ``window_size`` rows, or fewer at the start of a series."""
    return date_window(keys).rowsBetween(1 - window_size, Window.currentRow)


def expanding_window(keys: Sequence[str] = SYMBOL_KEYS) -> WindowSpec:
    """Return a window over the current row and all preceding rows."""
    return date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(keys: Sequence[str] = SYMBOL_KEYS) -> WindowSpec:
    """Return a window over the whole series, ordered like the others so they share one pass."""
    return date_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def full_window_aggregate(aggregate: Column, window_size: int) -> Column:
    """Aggregate the last ``window_size`` rows; return null until ``bar_no`` reaches that size."""
    return when(
        col("bar_no") >= window_size, aggregate.over(trailing_window(window_size))
    )


def lagged_tile_aggregates(
    column: str, tile_size: int, window_size: int
) -> list[Column]:
    """Return the lags of a ``tile_size``-bar aggregate that cover the last ``window_size`` bars.

    Spark recomputes a sliding frame for every row, so composing a long frame from short ones is
    much cheaper. The last tile overlaps unless ``tile_size`` divides ``window_size``.
    """
    window = date_window()
    offsets = [
        min(offset, window_size - tile_size)
        for offset in range(tile_size, window_size, tile_size)
    ]
    return [col(column), *(lag(column, offset).over(window) for offset in offsets)]
