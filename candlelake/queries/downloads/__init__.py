"""Queries for download decisions, the download ledger and its JSON manifests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlelake.functions.dates import to_day_first
from candlelake.operators import keyed, ledger, ledger_history, links, manifests
from candlelake.plans.downloads import (
    DownloadRecords,
    Downloads,
    refresh_daily,
    sync_ledger,
)
from candlelake.plans.lake import Lake
from candlelake.plans.staging import StagingArea
from candlelake.queries.common import stored_bars
from candlelake.schemas import DOWNLOAD_LEDGER, LEDGER_KEY
from candlelake.sources.inputs import read_input, read_inputs
from candlelake.workspace import pin, create_scratch_folder

BACKFILL_END = dt.date(2025, 2, 28)

_RUN_COLUMNS = ("run_id", *LEDGER_KEY)
_INPUT_TABLES = (
    "download_runs",
    "download_ledger",
    "listing_pages",
    "file_inventory",
    "archives",
)


def _read_dated_runs(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.filter_dated_runs(read_input(spark, folder, "download_runs"))


def _create_download_store(spark: SparkSession, folder: str) -> DownloadRecords:
    store = DownloadRecords(spark, create_scratch_folder(spark, "downloads"))
    store.ledger.write(read_input(spark, folder, "download_ledger"))
    return store


def snapshot_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's snapshot date in both formats, or null if the run will be rejected."""
    runs = ledger.with_date_keys(read_input(spark, folder, "download_runs"))
    day_first_date = to_day_first("date_str").alias("ddmmyyyy")
    return runs.select("run_id", "feed", "date_arg", "date_str", day_first_date)


def extract_archive_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the link to each date's cumulative archive from every fetched listing page."""
    return links.find_archive_links(read_input(spark, folder, "listing_pages"))


def resolve_source_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each run's URL and archive name from the listing page, falling back to a template."""
    pages = read_input(spark, folder, "listing_pages")
    resolved = ledger.resolve_sources(_read_dated_runs(spark, folder), pages)
    return resolved.select(*_RUN_COLUMNS, "url", "source", "archive_name")


def archive_name_from_url(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the file name that each ledger entry's archive would get if downloaded again."""
    archive_name = ledger.archive_name("url").alias("archive_name")
    return read_input(spark, folder, "download_ledger").select(
        *LEDGER_KEY, "url", archive_name
    )


def detect_changed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run can skip its source as unchanged, and why."""
    ledger_and_inventory = read_inputs(
        spark, folder, "download_ledger", "file_inventory"
    )
    decisions = ledger.detect_changes(
        _read_dated_runs(spark, folder), *ledger_and_inventory
    )
    return decisions.select(*_RUN_COLUMNS, "skip", "reason")


def ledger_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the ledger rows that pending runs will write: skipped, failed or downloaded."""
    return ledger.build_ledger_updates(
        *read_inputs(spark, folder, *_INPUT_TABLES)
    ).select(*DOWNLOAD_LEDGER)


def upsert_download_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the ledger after applying the pending runs, without writing it."""
    current_ledger = read_input(spark, folder, "download_ledger")
    return keyed.upsert(current_ledger, pin(ledger_status(spark, folder)), LEDGER_KEY)


def sync_download_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the runs to the stored ledger, save the manifests and return the ledger."""
    store = _create_download_store(spark, folder)
    sync_ledger(Downloads.read(spark, folder), store)
    return store.ledger.read()


def stage_fetched_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the fetched archives into their feeds' staging areas and list every member."""
    staging = StagingArea(spark, create_scratch_folder(spark, "staging"))
    sync_ledger(
        Downloads.read(spark, folder),
        _create_download_store(spark, folder),
        staging=staging,
    )
    return staging.report()


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline on a lake seeded with the stored bars and return its enriched bars."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    lake.merge(stored_bars(spark, folder))
    for step in refresh_daily(
        Downloads.read(spark, folder), _create_download_store(spark, folder), lake
    ):
        if not step.ok:
            raise step.error
    return lake.enriched.read()


def replay_download_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger's change history, replaying each run against the previous run's state."""
    return ledger_history.replay_runs(*read_inputs(spark, folder, *_INPUT_TABLES))


def backfill_plan(
    spark: SparkSession, folder: str, end: dt.date = BACKFILL_END
) -> DataFrame:
    """List each feed's dates to backfill: never attempted, failed, or with a missing file."""
    ledger_and_inventory = read_inputs(
        spark, folder, "download_ledger", "file_inventory"
    )
    return ledger.backfill_plan(*ledger_and_inventory, end)


def manifest_import(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the saved JSON manifests into typed ledger rows, treating malformed ones as empty."""
    return manifests.import_manifests(read_input(spark, folder, "manifests"))


def manifest_ledger_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences between each feed's latest manifest and the ledger."""
    return manifests.detect_manifest_drift(
        *read_inputs(spark, folder, "manifests", "download_ledger")
    )
