"""Per-symbol anomaly scoring of bars, used to prioritise manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    log,
    percentile_approx,
    when,
)

from candlelake.functions.labels import first_matching_label
from candlelake.functions.windows import date_window, unbounded_window
from candlelake.operators.ranking import with_row_number
from candlelake.workspace import spilled

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
MAD_TO_DEVIATION = 1.4826

# Lower bound on each feature's scale, so that a flat series does not make every tick an outlier.
MIN_SCALE = {"move": 0.01, "span": 0.01, "surge": 0.5}

# Number of preceding bars in the volume baseline.
RECENT_BARS = 20

ANOMALY_THRESHOLD = 6.0

_SCORE_COLUMNS = [f"{feature}_score" for feature in MIN_SCALE]


def _with_log_features(series: DataFrame) -> DataFrame:
    """Add log features: ``move`` (return), ``span`` (daily range), ``surge`` (relative volume)."""
    baseline_log_volume = avg("log_volume").over(
        date_window().rowsBetween(-RECENT_BARS, -1)
    )
    price_columns = "open, high, low, close"
    return series.withColumns(
        {
            "log_volume": log("volume"),
            "move": expr("ln(close) - ln(previous_close)"),
            "span": expr(f"ln(greatest({price_columns})) - ln(least({price_columns}))"),
        }
    ).withColumns(
        {
            "previous_move": lag("move").over(date_window()),
            "next_move": lead("move").over(date_window()),
            "surge": col("log_volume") - baseline_log_volume,
        }
    )


def _with_robust_scores(features_df: DataFrame) -> DataFrame:
    """Add ``<feature>_score``: the absolute robust z-score from the symbol's median and MAD."""

    def median(name: str) -> Column:
        return percentile_approx(name, 0.5, 1000).over(unbounded_window())

    deviations, scores = {}, {}
    for score_col, (feature, min_scale) in zip(_SCORE_COLUMNS, MIN_SCALE.items()):
        deviations[score_col] = F.abs(col(feature) - median(feature))
        scores[score_col] = col(score_col) / greatest(
            MAD_TO_DEVIATION * median(score_col), lit(min_scale)
        )
    return features_df.withColumns(deviations).withColumns(scores)


def score_bars(series: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return every bar with its anomaly ``score``, market-wide ``rank`` and ``reason``, if any.

    The score is the largest robust z-score of the bar's return, range and volume. The baseline
    uses medians so that outliers cannot mask themselves. Invalid prices add ``threshold`` to the
    score, and bars scoring at least ``threshold`` get a reason. A large move that reverses on the
    next bar is a ``price_spike``, typical of a misplaced decimal point; one that persists is a
    ``price_jump``, as after a stock split.
    """
    has_invalid_prices = "least(open, high, low) <= 0 OR close > high OR close < low"
    reason_rules = {
        "spike_reversal": "large_move AND abs(move + previous_move) < abs(move) / 2",
        "price_spike": "large_move AND abs(move + next_move) < abs(move) / 2",
        "price_jump": "large_move",
        "impossible_prices": has_invalid_prices,
        "wide_range": "span_score >= coalesce(surge_score, 0)",
        "unusual_volume": "true",
    }
    score = greatest(*_SCORE_COLUMNS, lit(0)) + when(
        expr(has_invalid_prices), threshold
    ).otherwise(0)
    scored_df = (
        _with_robust_scores(_with_log_features(series))
        .withColumns({"large_move": col("move_score") >= threshold, "score": score})
        .withColumn(
            "reason",
            when(col("score") >= threshold, first_matching_label(reason_rules)),
        )
        .select("symbol", "date", "close", "volume", *_SCORE_COLUMNS, "score", "reason")
    )
    with spilled(series.sparkSession, scored_df) as materialized_df:
        ranked_df = with_row_number(
            materialized_df, [], [desc("score"), "symbol", "date"]
        )
    return ranked_df.select(*scored_df.columns, col("position").alias("rank"))
