"""Replay the input tables through the streaming jobs in batches, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlelake.plans.lake import Lake
from candlelake.queries.common import read_snapshot_tables
from candlelake.sources import landing
from candlelake.sources.inputs import read_input
from candlelake.streaming import health, indicators, ingest, intake, quotes, totals
from candlelake.streaming.replay import (
    replay,
    split_by_arrival,
    split_by_date,
    split_by_file_arrival,
)
from candlelake.workspace import create_scratch_folder


def _replay_snapshots(spark: SparkSession, folder: str, job: partial) -> None:
    records_df, files_df = read_snapshot_tables(spark, folder)
    batches = split_by_file_arrival(records_df, files_df)
    replay(
        batches, create_scratch_folder(spark, "stream"), partial(job, files=files_df)
    )


def stream_ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream snapshot CSV files from a landing folder into a new lake and return its bars."""
    records_df, files_df = read_snapshot_tables(spark, folder)
    landing_dir = create_scratch_folder(spark, "landing")
    checkpoint_dir = create_scratch_folder(spark, "stream")
    file_mapping_df = landing.assign_snapshot_locations(records_df, files_df)
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    for batch_df in split_by_arrival(file_mapping_df):
        landing.write_snapshot_files(records_df, batch_df, landing_dir)
        ingest.watch_folder(
            landing_dir, checkpoint_dir, lake, names=file_mapping_df
        ).awaitTermination()
    return lake.enriched.read()


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest price and change, updated as snapshots and corrections arrive."""
    table = quotes.get_quote_table(
        spark, f"{create_scratch_folder(spark, 'live')}/quotes"
    )
    _replay_snapshots(spark, folder, partial(quotes.track_quotes, quotes=table))
    return table.read().select(*quotes.QUOTES)


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market totals per trading day incrementally, handling duplicates and corrections."""
    tables = totals.TotalsTables(spark, create_scratch_folder(spark, "live"))
    _replay_snapshots(spark, folder, partial(totals.track_totals, tables=tables))
    return tables.totals.read().select(*totals.TOTALS)


def stream_ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report snapshot data volume, rejected records and freshness per landing day and exchange."""
    tables = health.HealthTables(spark, create_scratch_folder(spark, "live"))
    _replay_snapshots(spark, folder, partial(health.track_health, tables=tables))
    return tables.report.read()


def stream_archive_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Build the registry of distinct archives, with validation results and delivery counts."""
    registry_table = intake.get_registry_table(
        spark, f"{create_scratch_folder(spark, 'live')}/register"
    )
    job = partial(intake.register_archives, register=registry_table)
    batches = split_by_arrival(read_input(spark, folder, "archives"))
    replay(batches, create_scratch_folder(spark, "stream"), job)
    return registry_table.read()


def stream_running_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute indicators incrementally, replaying the stored bars as an append-only feed."""
    output_dir = create_scratch_folder(spark, "live")
    job = partial(indicators.extend_indicators, target=output_dir)
    batches = split_by_date(read_input(spark, folder, "stored_bars"), parts=3)
    replay(batches, create_scratch_folder(spark, "stream"), job)
    return indicators.read_bars_by_outcome(spark, output_dir)
