"""Data quality checks on stored bars: errors missed by cleaning, gaps and restated histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    median,
    row_number,
)

from candlelake.functions.labels import all_matching_labels
from candlelake.functions.windows import date_window
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.keyed import union_all
from candlelake.operators.series import (
    MIN_HISTORY_BARS,
    as_series,
    get_latest_writes,
    keep_valid_bars,
)
from candlelake.schemas import BAR_KEY, BAR_VALUES

ROW_QUALITY_CHECKS = {
    "missing_value": " OR ".join(f"{name} IS NULL" for name in BAR_VALUES),
    "price_not_positive": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "outside_range": "high >= low AND (greatest(open, close) > high OR least(open, close) < low)",
}


def audit_bars(stored_bars: DataFrame, jump_factor: float = 2.0) -> DataFrame:
    """Return one row per stored row and failed quality check.

    In addition to the row-level checks, a row is flagged as ``repeated`` if a later write has the
    same symbol and date, and as a ``jump`` if its close rises or falls from the previous close of
    its series by a factor of more than ``jump_factor``.
    """
    row_violations = stored_bars.withColumn(
        "fault", explode(all_matching_labels(ROW_QUALITY_CHECKS))
    )
    duplicate_keys = (
        stored_bars.groupBy(*BAR_KEY)
        .agg(F.max("row_id").alias("last_row_id"), count("*").alias("writes"))
        .filter("writes > 1")
    )
    duplicates = skew_safe_join(stored_bars, duplicate_keys, *BAR_KEY).filter(
        "row_id < last_row_id"
    )
    close = col("close")
    previous_close = col("previous_close")
    jumps = as_series(get_latest_writes(keep_valid_bars(stored_bars))).filter(
        (close > previous_close * jump_factor) | (close < previous_close / jump_factor)
    )
    violations = (
        row_violations,
        duplicates.withColumn("fault", lit("repeated")),
        jumps.withColumn("fault", lit("jump")),
    )
    return union_all(*(df.select("row_id", "fault", *BAR_KEY) for df in violations))


def _build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each distinct trading ``date`` with its sequential ``day_no``.

    There is one row per date regardless of the number of symbols, so the result is safe to sort
    in a single task and to broadcast.
    """
    day_no = row_number().over(Window.orderBy("date")).cast("bigint")
    return broadcast(bars.select("date").distinct().withColumn("day_no", day_no))


def build_aligned_panel(bars: DataFrame) -> DataFrame:
    """Return one row per symbol and trading day, from the symbol's first bar through its last.

    Missing days are forward-filled with the last close as all four prices and zero volume.
    ``source_date`` is the date of the source bar, and ``stale_days`` counts the trading days since.
    """
    calendar = _build_trading_calendar(bars)
    span_days = coalesce(
        lead("day_no").over(date_window()) - col("day_no"), lit(1)
    ).cast("int")
    forward_filled = (
        bars.join(calendar, "date")
        .withColumn("lasts", span_days)
        .selectExpr("*", "explode(sequence(0, lasts - 1)) AS stale_days")
        .selectExpr(
            "symbol",
            "day_no + stale_days AS day_no",
            *(
                f"if(stale_days = 0, {name}, close) AS {name}"
                for name in BAR_VALUES[:4]
            ),
            "if(stale_days = 0, volume, 0) AS volume",
            "date AS source_date",
            "stale_days",
        )
    )
    return forward_filled.join(calendar, "day_no").select(
        *BAR_KEY, *BAR_VALUES, "source_date", "stale_days"
    )


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Return the gaps between a symbol's consecutive bars during which other symbols traded."""
    return (
        bars.join(_build_trading_calendar(bars), "date")
        .select(
            "symbol",
            lag("date").over(date_window()).alias("date_before"),
            col("date").alias("date_after"),
            (col("day_no") - lag("day_no").over(date_window()) - 1).alias(
                "missing_days"
            ),
        )
        .filter("missing_days > 0")
    )


def detect_price_adjustments(
    old_bars: DataFrame,
    new_bars: DataFrame,
    min_days: int = MIN_HISTORY_BARS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Find symbols whose close history was restated, e.g. by a split, and the adjustment factor.

    The factor is the median ratio of new to old close, so isolated corrections are ignored.
    """
    return (
        old_bars.selectExpr(*BAR_KEY, "close AS old_close")
        .join(new_bars, list(BAR_KEY))
        .groupBy("symbol")
        .agg(
            median(expr("close / old_close")).alias("factor"),
            count("*").alias("shared_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(col("shared_days") >= min_days)
        .filter(~col("factor").between(1 - tolerance, 1 + tolerance))
    )
