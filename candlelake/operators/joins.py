"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    max_by,
    when,
)

from candlelake.functions.evaluation import projection_barrier

MICROSECONDS_PER_HOUR = 3_600_000_000

# Maximum row count for broadcasting a narrow DataFrame (a few short values per row).
BROADCAST_ROWS = 500_000

REQUESTS_PER_SALT = 64


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is at most ``BROADCAST_ROWS``."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a
    shuffle, which is not the case for a lookup just aggregated by the join key. The projection
    barrier hides that partitioning from the planner. A small lookup is still broadcast.
    """
    return df.join(lookup_df.select(projection_barrier("*")), list(keys), how)


def salted_fan_out_join(
    requests: DataFrame,
    results: DataFrame,
    keys: Sequence[str],
    requests_per_salt: int = REQUESTS_PER_SALT,
    few_popular: bool = False,
) -> DataFrame:
    """Join each request, identified by ``request_id``, to all result rows for its key.

    AQE splits partitions with large join input, but here a hot key only inflates the output. Each
    key therefore gets a number of salts proportional to its request count, and its result rows,
    which must be bounded per key, are replicated once per salt. The output keeps the ``salt``
    column and is partitioned by the keys and salt, so downstream per-request operations need no
    shuffle.

    With ``few_popular``, the keys that need multiple salts are broadcast so that ``results`` is
    shuffled only once.
    """
    keys = list(keys)
    salt_counts = requests.groupBy(*keys).agg(
        ceil(count("*") / requests_per_salt).alias("_salts")
    )
    salted_requests = skew_safe_join(requests, salt_counts, *keys).select(
        *requests.columns, expr("pmod(xxhash64(request_id), _salts) AS salt")
    )
    if few_popular:
        with_salt_counts = results.join(
            broadcast(salt_counts.filter("_salts > 1")), keys, "left"
        )
    else:
        with_salt_counts = results.join(salt_counts, keys)
    replicated_results = with_salt_counts.select(
        *results.columns, expr("explode(sequence(0, coalesce(_salts, 1) - 1)) AS salt")
    )
    return replicated_results.join(salted_requests.hint("merge"), [*keys, "salt"])


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    value: str,
) -> DataFrame:
    """Add to each event the ``value`` of its key's latest version at or before the event time.

    Ties on version time resolve to the greatest value; events with no matching version get null.
    Events and versions are unioned into one timeline and bucketed by hour. Values are
    forward-filled within each bucket, then across buckets by a second window over one row per hour.
    """
    timeline = (
        events.select(key, col(event_time).alias("_time"))
        .unionByName(
            versions.select(key, col(version_time).alias("_time"), value),
            allowMissingColumns=True,
        )
        .groupBy(key, "_time")
        .agg(F.max(value).alias(value))
        .withColumn("_hour", expr(f"unix_micros(_time) div {MICROSECONDS_PER_HOUR}"))
    )
    last_value = last(value, ignorenulls=True)
    within_hour = Window.partitionBy(key, "_hour").orderBy("_time")
    prior_hours = (
        Window.partitionBy(key)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hour_start_values = (
        timeline.groupBy(key, "_hour")
        .agg(max_by(value, when(isnotnull(value), col("_time"))).alias(value))
        .select(key, "_hour", last_value.over(prior_hours).alias("_carried"))
    )
    forward_filled = timeline.join(hour_start_values, [key, "_hour"]).select(
        key,
        col("_time").alias(event_time),
        coalesce(last_value.over(within_hour), "_carried").alias(value),
    )
    return skew_safe_join(events, forward_filled, key, event_time, how="left")
