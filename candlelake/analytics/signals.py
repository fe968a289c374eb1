"""Screens and trading signals from the stored indicators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from candlelake.analytics.market import FLOAT_TOLERANCE
from candlelake.functions.labels import all_matching_labels, first_matching_label
from candlelake.functions.windows import date_window, expanding_window
from candlelake.operators.indicators import (
    with_bollinger_bands,
    with_rsi,
    with_volume_indicators,
)
from candlelake.operators.ranking import exact_median, with_row_number
from candlelake.workspace import pin

OVERBOUGHT, OVERSOLD = 70, 30
VOLUME_SURGE_RATIO = 2

# Margin by which a close or RSI must cross a threshold, so that touching it does not count.
CROSSOVER_TOLERANCE = 1e-6

# SQL expression for the spread between the two lines of each crossover type.
CROSSOVER_SPREADS = {"ma": "ma_50 - ma_200", "macd": "macd - macd_signal"}

HORIZONS = (5, 20, 60)


def _exceeds(x: str | int, y: str | int) -> str:
    return f"{x} - {y} > {FLOAT_TOLERANCE} * greatest(abs({x}), abs({y}))"


SCREEN_COLUMNS = (
    "close rsi bb_upper bb_lower ma_50 ma_200 ema_12 ema_26 volume_ratio".split()
)
SCREENS = {
    "overbought": _exceeds("rsi", OVERBOUGHT),
    "oversold": _exceeds(OVERSOLD, "rsi"),
    "above_band": _exceeds("close", "bb_upper"),
    "below_band": _exceeds("bb_lower", "close"),
    "uptrend": f"{_exceeds('close', 'ma_50')} AND {_exceeds('ma_50', 'ma_200')}",
    "downtrend": f"{_exceeds('ma_200', 'ma_50')} AND {_exceeds('ma_50', 'close')}",
    "macd_positive": _exceeds("ema_12", "ema_26"),
    "volume_surge": _exceeds("volume_ratio", VOLUME_SURGE_RATIO),
}


def screen_latest_day(enriched: DataFrame) -> DataFrame:
    """Return one row per symbol and matching screen on the market's latest date."""
    latest_values = [expr(f"max_by({name}, date) AS {name}") for name in SCREEN_COLUMNS]
    last_bars_df = pin(
        enriched.groupBy("symbol").agg(F.max("date").alias("date"), *latest_values)
    )
    latest_day_df = last_bars_df.filter(
        col("date") == last_bars_df.agg(F.max("date")).scalar()
    )
    screen = explode(all_matching_labels(SCREENS)).alias("screen")
    return latest_day_df.select(
        "symbol", screen, "date", "close", "rsi", "volume_ratio"
    )


def crossovers(enriched: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every moving-average and MACD crossover, with the ``extra_columns`` of its bar.

    Bars where the two lines are equal within tolerance are skipped, so directions alternate.
    """
    preceding_window = date_window().rowsBetween(Window.unboundedPreceding, -1)

    def build_crossover_state(kind: str, spread: str) -> Column:
        direction = first_matching_label(
            {
                "up": f"{spread} > {FLOAT_TOLERANCE} * close",
                "down": f"{spread} < -{FLOAT_TOLERANCE} * close",
            }
        )
        previous_direction = last(direction, ignorenulls=True).over(preceding_window)
        return struct(
            lit(kind).alias("kind"),
            direction.alias("direction"),
            previous_direction.alias("before"),
        )

    return (
        enriched.withColumn(
            "sides",
            array(
                *(build_crossover_state(*item) for item in CROSSOVER_SPREADS.items())
            ),
        )
        .select("symbol", "date", "close", *extra_columns, inline("sides"))
        .filter("direction != before")
        .select("symbol", "kind", "date", "direction", "close", *extra_columns)
    )


def forward_returns(
    enriched: DataFrame, horizons: tuple[int, ...] = HORIZONS
) -> DataFrame:
    """Summarise market-wide forward returns by crossover kind, direction and horizon in bars.

    There are only a dozen groups, so the exact median uses a distributed ranking instead of
    an aggregate that would collect a whole group in one task.
    """
    horizon_returns = [
        struct(
            lit(horizon).alias("horizon"),
            (lead("close", horizon).over(date_window()) / col("close") - 1).alias(
                "gain"
            ),
        )
        for horizon in horizons
    ]
    group_keys = ["kind", "direction", "horizon"]
    returns_df = (
        crossovers(enriched.withColumn("outcomes", array(*horizon_returns)), "outcomes")
        .select("kind", "direction", "symbol", "date", inline("outcomes"))
        .filter("gain IS NOT NULL")
    )
    return (
        with_row_number(returns_df, group_keys, ["gain", "symbol", "date"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("signals"),
            avg("gain").alias("mean_return"),
            exact_median("gain").alias("median_return"),
            expr("count_if(gain > 0) / count(*) AS share_up"),
        )
    )


def rsi_episodes(series: DataFrame) -> DataFrame:
    """Return one row per run of consecutive overbought or oversold bars for each symbol."""
    zone_rules = {
        "overbought": col("rsi") > OVERBOUGHT + CROSSOVER_TOLERANCE,
        "oversold": col("rsi") < OVERSOLD - CROSSOVER_TOLERANCE,
    }
    zone_changed = ~col("zone").eqNullSafe(lag("zone").over(date_window()))
    return (
        with_rsi(series)
        .withColumn("zone", first_matching_label(zone_rules))
        .withColumn("entered", when(zone_changed, col("date")))
        .filter("zone IS NOT NULL")
        .withColumn("start_date", F.max("entered").over(expanding_window()))
        .groupBy("symbol", "start_date", "zone")
        .agg(
            expr("max(date) AS end_date"),
            expr("count(*) AS bars"),
            expr("if(zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi"),
            expr("bool_or(bar_no = series_bars) AS ongoing"),
        )
        .select(
            "symbol", "start_date", "end_date", "zone", "bars", "extreme_rsi", "ongoing"
        )
    )


def band_breakouts(series: DataFrame) -> DataFrame:
    """Return Bollinger band breakouts. Consecutive closes beyond the same band count once."""
    side_rules = {
        "above": f"close - bb_upper > {CROSSOVER_TOLERANCE} * close",
        "below": f"bb_lower - close > {CROSSOVER_TOLERANCE} * close",
        "inside": "bb_upper IS NOT NULL",
    }
    band_expr = "if(side = 'above', bb_upper, bb_lower) AS band"
    return (
        with_volume_indicators(with_bollinger_bands(series))
        .withColumn("side", first_matching_label(side_rules))
        .withColumn("before", lag("side").over(date_window()))
        .filter("side != 'inside' AND side != before")
        .selectExpr("symbol", "date", "side", "close", band_expr, "volume_ratio")
    )
