"""Streaming ingestion of snapshots into the lake.

The lake tracks each bar's lineage, so a late-arriving older snapshot fills gaps without
overwriting newer data, and reprocessing a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlelake.operators.snapshots import bar_versions, get_latest_bars
from candlelake.plans.ingest import file_report, load_snapshots
from candlelake.plans.lake import Lake
from candlelake.sources import snapshots
from candlelake.streaming.runner import file_stream_reader, for_each_batch
from candlelake.workspace import spilled


def ingest_records(
    records: DataFrame,
    checkpoint: str,
    files: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Clean, merge and enrich a stream of raw records, using source metadata from ``files``."""

    def merge_batch(batch_df: DataFrame) -> None:
        lake.merge(get_latest_bars(bar_versions(batch_df, files)))

    return for_each_batch(records, merge_batch, checkpoint, every)


def ingest_skipped_files(
    folder: str, lake: Lake, names: DataFrame | None = None
) -> None:
    """Load hidden and empty history files, which Spark's file source skips, if not yet loaded."""
    file_report(lake).recover()
    loaded_files = file_report(lake).read_or_empty().filter("error IS NULL")
    skipped_files = snapshots.list_snapshots(lake.spark, folder, names).filter(
        snapshots.is_skipped_by_scan()
    )
    with spilled(
        lake.spark, skipped_files.join(loaded_files, "path", "left_anti")
    ) as pending_files:
        if not pending_files.isEmpty():
            with snapshots.parsed_snapshots(pending_files, folder) as parsed:
                load_snapshots(parsed, lake)


def watch_folder(
    folder: str,
    checkpoint: str,
    lake: Lake,
    every: str | None = None,
    batch_bytes: int | None = None,
    names: DataFrame | None = None,
) -> StreamingQuery:
    """Load history CSV files as they arrive under ``folder``. A reissued file needs a new path.

    Spark's file source tracks processed files in ``checkpoint``, so a restart does not reread
    them. Files that the source skips are loaded at startup and, when the stream runs continuously,
    after each micro-batch. If ``batch_bytes`` is set, a backlog is processed in micro-batches of
    about that size. ``names`` supplies the names of restored files; see ``list_snapshots``.
    """
    if names is not None and (batch_bytes or every):
        raise ValueError("The sections of a restored file must be loaded in one batch.")

    def load_batch(batch_df: DataFrame) -> None:
        with snapshots.parsed_batch(batch_df, folder, names) as parsed:
            load_snapshots(parsed, lake)
        if every:
            ingest_skipped_files(folder, lake)

    ingest_skipped_files(folder, lake, names)
    lines = snapshots.scan_lines(
        lake.spark, folder, file_stream_reader(lake.spark, batch_bytes)
    )
    return for_each_batch(lines, load_batch, checkpoint, every)
