"""Ad hoc queries for notebooks, services and the command line.

Arguments become literals, so filters are pushed down to the Parquet scan and limits become top-k
sorts. Invalid arguments raise ``ValueError``; unknown symbols or exchanges raise ``LookupError``.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_like, upper

from candlelake.functions.numbers import zero_fill
from candlelake.functions.text import wildcard_to_regex
from candlelake.operators.history import QUERY_INDICATORS
from candlelake.operators.indicators import with_query_indicators
from candlelake.operators.ranking import top_n_per_group
from candlelake.operators.requests import DEFAULT_LIMIT, public_entries
from candlelake.operators.search import MAX_SEARCH_RESULTS
from candlelake.operators.series import as_series, filter_date_range
from candlelake.schemas import INDEX_KEY


def _apply_limit(df: DataFrame, limit: int) -> DataFrame:
    return df if limit < 0 else df.limit(limit)


def list_symbols(index: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return distinct symbol and exchange pairs, sorted. A negative limit returns all rows."""
    pairs = index.select("symbol", "exchange").distinct()
    return _apply_limit(pairs.orderBy("symbol", "exchange"), limit)


def _first_entries(entries: DataFrame, limit: int, distinct_symbols: bool) -> DataFrame:
    """Sort and limit entries. ``distinct_symbols`` keeps only each symbol's first yearly entry."""
    if distinct_symbols:
        entries = top_n_per_group(entries, ["symbol"], ["file_path"], 1)
    return _apply_limit(public_entries(entries).orderBy(*INDEX_KEY), limit)


def search_symbols(
    index: DataFrame,
    text: str,
    limit: int = MAX_SEARCH_RESULTS,
    distinct_symbols: bool = False,
) -> DataFrame:
    """Return the first entries whose symbol contains ``text``; ``%`` and ``_`` are wildcards."""
    if not text.strip():
        raise ValueError("The search text is blank.")
    is_match = regexp_like(
        upper("symbol"), wildcard_to_regex(lit(text.strip().upper()))
    )
    return _first_entries(index.filter(is_match), limit, distinct_symbols)


def symbols_by_exchange(
    index: DataFrame,
    exchange: str,
    limit: int = DEFAULT_LIMIT,
    distinct_symbols: bool = False,
) -> DataFrame:
    """Return the first entries of an exchange (case-insensitive). A negative limit returns all."""
    entries = index.filter(upper("exchange") == exchange.upper())
    if entries.isEmpty():
        raise LookupError(f"The catalog has no exchange {exchange!r}.")
    return _first_entries(entries, limit, distinct_symbols)


def price_history(
    enriched_bars: DataFrame,
    index: DataFrame,
    symbol: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    include_indicators: bool = True,
    fill_missing: bool = True,
) -> DataFrame:
    """Return one symbol's bars within an optional date range, sorted by date.

    With ``include_indicators``, ``ma20`` and ``rsi14`` are computed over that range. If
    ``fill_missing`` is also set, missing numeric values are then replaced with 0.
    """
    if index.filter(col("symbol") == symbol).isEmpty():
        raise LookupError(f"The catalog has no symbol {symbol!r}.")
    bars = filter_date_range(enriched_bars.filter(col("symbol") == symbol), start, end)
    if include_indicators:
        bars = with_query_indicators(as_series(bars)).select(
            *bars.columns, *QUERY_INDICATORS
        )
        if fill_missing:
            bars = zero_fill(bars)
    return bars.orderBy("date")
