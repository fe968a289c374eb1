"""Build price series from stored rows: one valid bar per symbol and date, in date order."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, row_number

from candlelake.functions.windows import SYMBOL_KEYS, date_window, unbounded_window
from candlelake.operators.keyed import keep_max_by, keep_last
from candlelake.schemas import BAR_KEY, BAR_VALUES

# Series with fewer bars get no indicators and are not published to the lake.
MIN_HISTORY_BARS = 20


def keep_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close and non-negative volume; open, high and low are unchecked."""
    return bars.filter("close > 0 AND volume >= 0")


def with_year(bars: DataFrame) -> DataFrame:
    """Add the calendar ``year``, the partition column for stored bars."""
    return bars.withColumn("year", F.year("date"))


def repartition_by_symbol(bars: DataFrame) -> DataFrame:
    """Repartition deduplicated bars by symbol; co-located series compress much better."""
    return bars.repartition("symbol")


def get_latest_writes(stored_bars: DataFrame) -> DataFrame:
    """Deduplicate by symbol and date, keeping the row with the highest ``row_id``."""
    return keep_max_by(
        stored_bars.select(*BAR_KEY, *BAR_VALUES, "row_id"), BAR_KEY, "row_id"
    )


def current_bars(stored_bars: DataFrame) -> DataFrame:
    """Return the latest valid version of every stored bar."""
    return get_latest_writes(keep_valid_bars(stored_bars)).drop("row_id")


def get_current_bars_for_year(stored_bars: DataFrame, year: int) -> DataFrame:
    """Return the current bars for ``year``, plus each symbol's last bar before that year.

    The prior bar is needed to compute the first return. Earlier years are reduced map-side to one
    row per symbol instead of being shuffled in full.
    """
    date = col("date")
    year_start = dt.date(year, 1, 1)
    prior_bars = keep_last(
        keep_valid_bars(stored_bars).filter(date < year_start),
        ["symbol"],
        ["date", "row_id"],
    )
    year_bars = stored_bars.filter(date.between(year_start, dt.date(year, 12, 31)))
    return current_bars(year_bars).unionByName(prior_bars.drop("row_id"))


def as_series(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEYS) -> DataFrame:
    """Add ``bar_no``, ``series_bars``, ``previous_close`` and ``daily_return`` to unique bars.

    This is the input format for indicators and analytics; Spark prunes any unused columns. An
    existing ``daily_return`` is preserved because it may depend on a bar that precedes the input.
    """
    window = date_window(keys)
    series = bars.withColumns(
        {
            "bar_no": row_number().over(window),
            "series_bars": count("*").over(unbounded_window(keys)),
            "previous_close": lag("close").over(window),
        }
    )
    if "daily_return" in bars.columns:
        return series
    return series.withColumn("daily_return", expr("close / previous_close - 1"))


def filter_min_history(
    series: DataFrame, min_bars: int = MIN_HISTORY_BARS
) -> DataFrame:
    """Drop series with fewer than ``min_bars`` bars."""
    return series.filter(col("series_bars") >= min_bars)


def filter_date_range(
    bars: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Keep bars within the optional, inclusive bounds.

    Spark cannot infer ``year`` from ``date``, so the bounds are also applied to ``year`` to enable
    partition pruning.
    """
    if start is not None:
        bars = bars.filter((col("date") >= start) & (col("year") >= start.year))
    if end is not None:
        bars = bars.filter((col("date") <= end) & (col("year") <= end.year))
    return bars
