"""Next-bar forecasts from a single market-wide linear model.

Features are backward-looking and independent of the price scale. Models train only on examples
whose label was known before the cutoff, and score bars on or after the cutoff.
"""

import datetime as dt
from collections.abc import Mapping

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    log1p,
    tanh,
)

from candlelake.functions.windows import (
    date_window,
    expanding_window,
    trailing_window,
    unbounded_window,
)
from candlelake.operators.indicators import VOLUME_WINDOW
from candlelake.operators.series import filter_min_history
from candlelake.workspace import pin

# Features are scaled by their typical magnitude and bounded, so that an outlier such as a
# misplaced decimal point cannot dominate the fit. Nulls are imputed as 0.
DIRECTION_FEATURES = {
    "return": "tanh(daily_return / 0.02)",
    "return_size": "tanh(abs(daily_return) / 0.02)",
    "unchanged": "double(daily_return = 0)",
    "idle": "double(volume = 0)",
    "intraday_change": "tanh(price_change_pct / 2)",
    "gap_to_ma_5": "tanh((close - ma_5) / close / 0.03)",
    "gap_to_ma_20": "tanh((close - ma_20) / close / 0.06)",
    "strength": "rsi / 50 - 1",
    "momentum": "tanh(macd_histogram / close / 0.01)",
    "band_width": "tanh((bb_upper - bb_lower) / close / 0.1)",
    "relative_volume": "tanh(volume_ratio - 1)",
}

# ``naive`` is the bar's log volume and ``usual`` its 10-bar moving average. The model predicts
# the deviation from ``usual``, which generalises to unseen symbols.
VOLUME_FEATURES = {
    "today": "naive - usual",
    "yesterday": "yesterday - usual",
    "long_run": "long_run - usual",
    "idle": "double(volume = 0)",
    "return_size": "tanh(abs(daily_return) / 0.02)",
}

L2_REG_PARAM = 1e-4

# Train until the loss changes by less than ``tol``, with effectively no iteration limit.
CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 2**31 - 1}

# Task completion order is non-deterministic and affects the last digits of a fit. Coefficients
# are rounded to this many decimals so that scores are reproducible.
COEFFICIENT_DECIMALS = 6


def _feature_array(features: Mapping[str, str]) -> Column:
    return array(*(expr(f"coalesce({sql}, 0D)") for sql in features.values())).alias(
        "features"
    )


def _fit_linear_predictor(estimator: Estimator, train_df: DataFrame) -> Column:
    """Return the fitted linear predictor over ``features``, or 0 without two distinct labels."""
    if not train_df.agg(expr("min(label) < max(label)")).first()[0]:
        return lit(0.0)
    model = estimator.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )
    coefficients = np.round(
        [model.intercept, *model.coefficients.toArray()], COEFFICIENT_DECIMALS
    )
    intercept, *weights = coefficients.tolist()
    return sum(
        (get("features", i) * weight for i, weight in enumerate(weights)), intercept
    )


def next_day_direction(enriched: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict the probability of a higher next close for bars on or after ``cutoff``.

    Training data comes from all of ``enriched``, which should include short series: filtering on
    whether a series grows long enough to be published would introduce look-ahead bias. Only
    series with the minimum history are scored, and bars without a next bar are skipped.
    """
    date = col("date")
    examples_df = pin(
        enriched.select(
            "symbol",
            "date",
            _feature_array(DIRECTION_FEATURES),
            (lead("close").over(date_window()) > col("close")).alias("went_up"),
            lead("date").over(date_window()).alias("next_date"),
            count("*").over(unbounded_window()).alias("series_bars"),
        ).filter("next_date IS NOT NULL")
    )
    is_label_known = col("next_date") < cutoff
    train_df = examples_df.filter(is_label_known).withColumn(
        "label", expr("double(went_up)")
    )
    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=L2_REG_PARAM, **CONVERGENCE_PARAMS), train_df
    )
    probability = ((1 + tanh(log_odds / 2)) / 2).alias("probability")
    test_df = filter_min_history(examples_df).filter(date >= cutoff)
    return test_df.select("symbol", "date", "went_up", probability)


def volume_forecast(series: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the actual, naive and predicted next-bar log volume for bars from ``cutoff`` on."""
    output_columns = ("symbol", "date", "actual", "naive")
    examples_df = pin(
        series.withColumn("naive", log1p("volume"))
        .withColumns(
            {
                "actual": lead("naive").over(date_window()),
                "next_date": lead("date").over(date_window()),
                "yesterday": lag("naive").over(date_window()),
                "usual": avg("naive").over(trailing_window(VOLUME_WINDOW)),
                "long_run": avg("naive").over(expanding_window()),
            }
        )
        .filter((col("bar_no") >= VOLUME_WINDOW) & isnotnull("next_date"))
        .select(*output_columns, "next_date", "usual", _feature_array(VOLUME_FEATURES))
    )
    history_df = examples_df.filter(col("next_date") < cutoff)
    train_df = history_df.withColumn("label", expr("actual - usual"))
    deviation = _fit_linear_predictor(
        LinearRegression(regParam=L2_REG_PARAM, solver="normal"), train_df
    )
    predicted = greatest(col("usual") + deviation, lit(0.0)).alias("predicted")
    return examples_df.filter(col("date") >= cutoff).select(*output_columns, predicted)
