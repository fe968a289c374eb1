"""K-means segmentation of symbols by risk and liquidity."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    explode,
    expr,
    get,
    lit,
    stddev_pop,
    when,
)

from candlelake.operators.series import filter_min_history
from candlelake.workspace import pin

FEATURE_COLUMNS = ("volatility", "log_volume", "idle_share")

# Floating-point sums depend on task order, so centroids are rounded for reproducibility.
CENTROID_DECIMALS = 9


def symbol_features(series: DataFrame, min_bars: int = 60) -> DataFrame:
    """Compute each symbol's log-return volatility, mean log volume and zero-volume bar fraction."""
    return (
        filter_min_history(series, min_bars)
        .groupBy("symbol")
        .agg(
            expr("stddev_samp(ln(close / previous_close)) AS volatility"),
            expr("avg(log1p(volume)) AS log_volume"),
            expr("count_if(volume = 0) / count(*) AS idle_share"),
        )
    )


def _with_nearest_centroid(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``segment`` and squared ``distance`` of each point's nearest centroid per ``run``."""
    _, num_segments, num_features = centroids.shape
    centroid_template = (
        f"centres[(run * {num_segments} + segment) * {num_features} + {{0}}]"
    )
    squared_distance = " + ".join(
        f"pow(point[{i}] - {centroid_template.format(i)}, 2)"
        for i in range(num_features)
    )
    distances = expr(
        f"transform(sequence(0, {num_segments - 1}), segment -> {squared_distance})"
    )
    return (
        points_df.withColumn("centres", lit(centroids.ravel()))
        .withColumn("distances", distances)
        .withColumn("distance", array_min("distances"))
        .withColumn("segment", expr("int(array_position(distances, distance)) - 1"))
    )


def _aggregate_per_run(points_df: DataFrame, agg_expr: Column) -> np.ndarray:
    return np.array(
        [value for _, value in sorted(points_df.groupBy("run").agg(agg_expr).collect())]
    )


def _init_centroids(points_df: DataFrame, num_segments: int) -> np.ndarray:
    """Run k-means++ seeding, sampling by symbol hash so results do not depend on partitioning."""
    centroids = []
    distances_df = points_df.withColumn("distance", lit(1.0))
    for i in range(num_segments):
        uniform_draw = f"(pmod(xxhash64(symbol, run, {i}), 1e12) + 0.5) / 1e12"
        centroids.append(
            _aggregate_per_run(
                distances_df,
                expr(f"max((distance / -ln({uniform_draw}), point)).point"),
            )
        )
        distances_df = _with_nearest_centroid(points_df, np.stack(centroids, axis=1))
    return np.stack(centroids, axis=1).round(CENTROID_DECIMALS)


def segment_symbols(
    features_df: DataFrame, num_segments: int = 4, restarts: int = 5
) -> DataFrame:
    """Add each symbol's ``segment`` from the best of several k-means runs on standardised features.

    All runs share each pass over the data and iterate until the centroids converge.
    """
    features_df = pin(features_df)
    moments = features_df.agg(
        *(
            when(F.min(c) < F.max(c), array(avg(c), stddev_pop(c)))
            for c in FEATURE_COLUMNS
        )
    ).first()
    feature_stats = {
        name: stats for name, stats in zip(FEATURE_COLUMNS, moments) if stats
    }
    if not feature_stats:
        return features_df.withColumn("segment", lit(0))

    point = array(
        *((col(name) - mean) / stddev for name, (mean, stddev) in feature_stats.items())
    )
    run = explode(lit([*range(restarts)]))
    points_df = features_df.withColumn("point", point).withColumn("run", run)
    centroids = _init_centroids(points_df, num_segments)
    seen = set()
    while centroids.tobytes() not in seen:
        seen.add(centroids.tobytes())
        means = array(*(avg(get("point", i)) for i in range(len(feature_stats))))
        clusters = _with_nearest_centroid(points_df, centroids).groupBy(
            "run", "segment"
        )
        for run, segment, mean in clusters.agg(means).collect():
            centroids[run, segment] = np.round(mean, CENTROID_DECIMALS)
    assigned_df = _with_nearest_centroid(points_df, centroids)
    best_run = (
        _aggregate_per_run(assigned_df, avg("distance"))
        .round(CENTROID_DECIMALS)
        .argmin()
    )
    return assigned_df.filter(col("run") == int(best_run)).select(
        *features_df.columns, "segment"
    )
