"""The daily pipeline: record download runs in the ledger, then load the fetched archives."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators.ledger import (
    DownloadPolicy,
    build_ledger_updates,
    with_date_keys,
)
from candlelake.operators.manifests import export_manifests, import_manifests
from candlelake.plans.ingest import load_archives
from candlelake.plans.lake import Lake
from candlelake.plans.staging import StagingArea
from candlelake.schemas import DOWNLOAD_LEDGER, LEDGER_KEY
from candlelake.sources.documents import read_manifest_file, write_manifests
from candlelake.sources.inputs import read_inputs
from candlelake.sources.table import ParquetTable
from candlelake.workspace import SharedPath, spilled

log = logging.getLogger(__name__)


class Downloads(NamedTuple):
    """Input tables from the downloader: runs, listing pages, file inventory and archives."""

    runs: DataFrame
    pages: DataFrame
    inventory: DataFrame
    archives: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Downloads":
        tables = ("download_runs", "listing_pages", "file_inventory", "archives")
        return cls(*read_inputs(spark, folder, *tables))


class DownloadRecords:
    """A directory containing the ledger, one JSON manifest per feed, and two logs of archive IDs.

    An archive is appended to the ``fetched`` log before the ledger marks it as downloaded, and to
    the ``loaded`` log after it is merged into the lake. Even if a later run skips its source as
    unchanged, the difference between the logs still identifies it as pending.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ledger = ParquetTable(spark, f"{path}/ledger", DOWNLOAD_LEDGER, LEDGER_KEY)
        self.manifests = f"{path}/manifests"
        self.fetched, self.loaded = (
            ParquetTable(
                spark, f"{path}/{name}", {"archive_id": "bigint"}, ("archive_id",), ()
            )
            for name in ("fetched", "loaded")
        )

    def save(self, entries: DataFrame) -> None:
        """Upsert ledger rows, including null values, and rewrite the affected feeds' manifests.

        If the manifest directory does not exist yet, manifests are written for all feeds.
        """
        self.ledger.upsert(entries)
        ledger = self.ledger.read()
        if SharedPath(self.spark, self.manifests).exists():
            ledger = ledger.join(entries.select("feed").distinct(), "feed", "left_semi")
        write_manifests(export_manifests(ledger), self.manifests)

    def waiting_archives(self) -> DataFrame:
        """Return the IDs of archives that were fetched and unpacked but not yet loaded."""
        fetched = self.fetched.read_or_empty().distinct()
        return fetched.join(self.loaded.read_or_empty(), "archive_id", "left_anti")


def sync_ledger(
    downloads: Downloads,
    store: DownloadRecords,
    policy: DownloadPolicy = DownloadPolicy(),
    staging: StagingArea | None = None,
) -> None:
    """Apply the latest run of each feed and date to the ledger, and save the manifests.

    Failed fetches and unreadable archives are recorded in the ledger like any other outcome. Valid
    archives are first unpacked into the ``staging`` area, if one is given.
    """
    runs, pages, inventory, archives = downloads
    if rejected_count := with_date_keys(runs).filter("date_str IS NULL").count():
        log.warning("Rejected %d download runs with an invalid date.", rejected_count)
    store.ledger.recover()
    ledger = store.ledger.read_or_empty()
    updates = build_ledger_updates(runs, ledger, pages, inventory, archives, policy)
    with spilled(store.spark, updates) as materialized_updates:
        downloaded = materialized_updates.filter("status = 'downloaded'")
        store.fetched.append(downloaded)
        if staging:
            staging.unpack(downloaded, archives)
        store.save(materialized_updates)


def import_manifest_file(path: str, feed: str, store: DownloadRecords) -> None:
    """Import a feed's manifest file into the ledger so that its dates are not fetched again."""
    store.save(import_manifests(read_manifest_file(store.spark, path, feed)))


def load_pending_archives(
    archives: DataFrame, store: DownloadRecords, lake: Lake
) -> None:
    """Merge every archive that was downloaded but not yet loaded into the lake."""
    with spilled(store.spark, store.waiting_archives()) as pending_ids:
        pending_archives = archives.join(pending_ids, "archive_id", "left_semi")
        load_archives(pending_archives, lake)
        store.loaded.append(pending_archives)


class StepResult(NamedTuple):
    """The outcome of one step of the daily pipeline."""

    step: str
    error: Exception | None

    @property
    def ok(self) -> bool:
        return self.error is None


def _run_step(step: str, action: Callable[[], None]) -> StepResult:
    try:
        action()
    except Exception as error:
        log.exception("The %s step failed.", step)
        return StepResult(step, error)
    log.info("The %s step succeeded.", step)
    return StepResult(step, None)


def refresh_daily(
    downloads: Downloads,
    store: DownloadRecords,
    lake: Lake,
    policy: DownloadPolicy = DownloadPolicy(),
) -> list[StepResult]:
    """Run the download step and, if it succeeds, the processing step; return their results."""
    download_result = _run_step(
        "download", lambda: sync_ledger(downloads, store, policy)
    )
    if not download_result.ok:
        return [download_result]
    process_result = _run_step(
        "process", lambda: load_pending_archives(downloads.archives, store, lake)
    )
    return [download_result, process_result]
