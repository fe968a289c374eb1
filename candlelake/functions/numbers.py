"""Strict number parsing and handling of non-finite values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, regexp_substr, when

INFINITY = float("inf")


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal literal, optionally padded with spaces; return null otherwise.

    A plain cast also accepts ``NaN``, ``inf``, ``12.5d`` and hexadecimal numbers. Each of these
    contains a character that no decimal literal has, so one character check rejects them all.
    """
    text = col(text) if isinstance(text, str) else text
    number = when(~text.rlike(r"[^0123456789.eE+\- ]"), text).try_cast("double")
    return nullif(nullif(number, lit(INFINITY)), lit(-INFINITY))


def parse_count(text: Column | str) -> Column:
    """Parse a string of ASCII digits as a bigint; return null otherwise."""
    return regexp_substr(text, lit(r"\A[0-9]+\z")).try_cast("bigint")


def _double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]


def nullify_non_finite(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and infinities with null, by default in every double column."""
    names = _double_columns(df) if columns is None else columns
    # Spark orders NaN above infinity, so one comparison covers both.
    return df.withColumns(
        {
            name: expr(f"if(abs(`{name}`) < double('inf'), `{name}`, NULL)")
            for name in names
        }
    )


def zero_fill(df: DataFrame, condition: str = "true") -> DataFrame:
    """Replace null, NaN and infinite doubles with 0 in rows that match the SQL ``condition``."""
    return df.withColumns(
        {
            name: expr(
                f"if(NOT ({condition}) OR abs(`{name}`) < double('inf'), `{name}`, 0)"
            )
            for name in _double_columns(df)
        }
    )
