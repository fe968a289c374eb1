"""Ranking within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from candlelake.workspace import pin


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark pushes a small rank limit down into each task before the shuffle, so even a very large
    group shuffles only ``limit`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window would sort each group in a single task. Instead, range partitioning spreads the sorted
    rows evenly, and the window runs only over the per-partition row counts. The partitions are
    materialized because their boundaries come from sampling. ``group_by`` may be empty, but its
    columns must not contain nulls.
    """
    partitioned = pin(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    running_window = Window.partitionBy(*group_by).orderBy("_slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(count("*").alias("_rows"), F.max("_row").alias("_last_row"))
        .select(
            *group_by,
            "_slice",
            (F.sum("_rows").over(running_window) - col("_last_row")).alias("_offset"),
            F.sum("_rows").over(full_window).alias("group_size"),
        )
    )
    if not group_by:
        # Safe to broadcast: there is only one row per shuffle partition.
        offsets = broadcast(offsets)
    return partitioned.join(offsets, [*group_by, "_slice"]).select(
        *df.columns, expr("_row + _offset AS position"), "group_size"
    )


def exact_median(column: str) -> Column:
    """Return an exact median aggregate for rows that ``with_row_number`` ordered by ``column``."""
    return avg(when(expr("2 * position - group_size BETWEEN 0 AND 2"), col(column)))
