"""Instrument classification from registry notices, falling back to ticker patterns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, nullif

from candlelake.functions.labels import first_matching_label
from candlelake.functions.text import normalize_symbol, strip
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.keyed import keep_last

SHARE = "share"

INSTRUMENT_PATTERNS = {
    # C, the underlying ticker, then year and issue number: CABC2401.
    "warrant": r"C[A-Z]{3,}[0-9]{4}|C[A-Z][A-Z0-9]{2}[0-9]{4}",
    # The issuer, then at least five digits for type, year and issue: ABC12509.
    "bond": r"[A-Z][A-Z0-9]*[0-9]{5}",
    # Exchange-traded and closed-end funds: FUEABC30, E1ABCD30.
    "fund": r"(FU[EC][A-Z0-9]|E1[A-Z]{2})[A-Z0-9]{4}",
    # A stock ticker with a preferred-stock suffix: ABC-P.
    "preferred": r".+[-.]PR?[A-Z]?",
}


def instrument_type(patterns: Mapping[str, str] = INSTRUMENT_PATTERNS) -> Column:
    """Return the first type whose pattern fully matches ``symbol``, defaulting to ``SHARE``."""
    symbol = col("symbol")
    rules = {
        kind: symbol.rlike(rf"\A(?:{pattern})\z") for kind, pattern in patterns.items()
    }
    return coalesce(first_matching_label(rules), lit(SHARE))


def latest_instrument_types(notices: DataFrame) -> DataFrame:
    """Return the latest non-empty ``kind`` for each ``symbol`` in the notices."""
    kind = nullif(lower(strip("kind")), lit(""))
    valid_df = notices.withColumns(
        {"symbol": normalize_symbol("symbol"), "kind": kind}
    ).dropna()
    return keep_last(valid_df, ["symbol"], ["published_at", "notice_id"]).select(
        "symbol", "kind"
    )


def filter_common_stock(
    df: DataFrame, notices: DataFrame, patterns: Mapping[str, str] = INSTRUMENT_PATTERNS
) -> DataFrame:
    """Keep only common stock rows. Symbols with no notice and no matching pattern are kept."""
    types_df = (
        df.select("symbol")
        .distinct()
        .join(latest_instrument_types(notices), "symbol", "left")
    )
    common_stock_df = types_df.filter(
        coalesce("kind", instrument_type(patterns)) == SHARE
    )
    return skew_safe_join(df, common_stock_df, "symbol", how="left_semi").select(
        *df.columns
    )
