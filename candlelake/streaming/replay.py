"""Replay stored tables through a stream to backfill its outputs or test restarts."""

import datetime as dt
from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_date, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from candlelake.session import bounded_tasks
from candlelake.streaming.runner import read_landing_stream

_EPOCH = dt.date(1970, 1, 1)

# A row group cannot be split across tasks, so it must be smaller than a task's target input size.
_ROW_GROUP_BYTES = 4 * 1024**2


def split_by_arrival(deliveries: DataFrame) -> list[DataFrame]:
    """Split deliveries into earlier and later halves at the approximate median ``landed_at``."""
    arrival_seconds = unix_seconds("landed_at")
    median = deliveries.agg(percentile_approx(arrival_seconds, 0.5)).first()[0] or 0
    return [
        deliveries.filter(arrival_seconds <= median),
        deliveries.filter(arrival_seconds > median),
    ]


def split_by_file_arrival(records: DataFrame, files: DataFrame) -> list[DataFrame]:
    """Split records into those from the earlier half of ``files`` and all the rest."""
    early_file_ids = split_by_arrival(files)[0].select("file_id")
    return [
        records.join(early_file_ids, "file_id", how)
        for how in ("left_semi", "left_anti")
    ]


def split_by_date(bars: DataFrame, parts: int) -> list[DataFrame]:
    """Split bars into ``parts`` ascending date ranges with similar row counts."""
    quantiles = [i / parts for i in range(1, parts)]
    epoch_days = (
        bars.agg(percentile_approx(unix_date("date"), quantiles, 100)).first()[0] or []
    )
    boundaries = [None, *(_EPOCH + dt.timedelta(days=day) for day in epoch_days), None]
    date, unbounded = col("date"), lit(True)
    return [
        bars.filter(
            (date > lower if lower else unbounded)
            & (date <= upper if upper else unbounded)
        )
        for lower, upper in pairwise(boundaries)
    ]


def replay(
    parts: Iterable[DataFrame],
    folder: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Append each part under ``folder``, running the stream to completion after each write.

    ``start_query`` receives the landing stream and a checkpoint location. It is called once per
    part, so every run after the first resumes from the checkpoint.
    """
    landing_path = f"{folder}/landing"
    checkpoint = f"{folder}/checkpoint"
    for part in parts:
        # Input splits are planned with this session's settings after the stream has started.
        with bounded_tasks(part.sparkSession):
            part.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                landing_path, "append"
            )
            stream_df = read_landing_stream(
                part.sparkSession, landing_path, dict(part.dtypes)
            )
            start_query(stream_df, checkpoint).awaitTermination()
