"""Helpers for reading landing folders as streams and running queries once or continuously.

These streams do not use watermarks: a snapshot may correct a bar of any age, and dropping late
data would lose that correction.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from candlelake.schemas import Columns, to_ddl
from candlelake.session import bounded_tasks, stream_settings


def file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a reader that reads each file once. ``batch_bytes`` is a soft limit on batch size."""
    # By default, Spark ignores files with an old modification time.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def read_landing_stream(
    spark: SparkSession, folder: str, columns: Columns, batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream; see ``file_stream_reader``."""
    return (
        file_stream_reader(spark, batch_bytes).schema(to_ddl(columns)).parquet(folder)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint``.

    ``every`` is the trigger interval, such as ``"1 hour"``. If it is None, the query processes
    all available files and stops.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with stream_settings(spark):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new or updated rows.

    Spark retries the last micro-batch after a failure, so ``process_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession

    def process_with_bounded_tasks(batch_df: DataFrame, _: int) -> None:
        with bounded_tasks(spark):
            process_batch(batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_with_bounded_tasks
    )
    # Micro-batches run in a cloned session, which captures its settings when the query starts.
    with bounded_tasks(spark):
        return start(spark, writer, checkpoint, every)
