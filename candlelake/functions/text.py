"""Normalisation of symbols and search text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    translate,
    upper,
    when,
)

# Every character that Python treats as whitespace; the highest is U+3000 (ideographic space).
WHITE_SPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_symbol(ticker: Column | str) -> Column:
    """Strip and upper-case a ticker. Blank tickers become null; ``NAN`` is a valid symbol."""
    ticker = col(ticker) if isinstance(ticker, str) else ticker
    # Fast path: nearly every ticker is already normalised, and checking is cheaper than stripping.
    is_clean = ticker.rlike(r"\A[A-Z0-9]++\z")
    return when(is_clean, ticker).otherwise(nullif(upper(strip(ticker)), lit("")))


def wildcard_to_regex(pattern: Column | str) -> Column:
    """Convert a pattern with SQL LIKE wildcards (``%`` and ``_``) to an unanchored regex."""
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    return concat(lit("(?s)"), translate(regexp_replace(escaped, "%+", ".*"), "_", "."))
