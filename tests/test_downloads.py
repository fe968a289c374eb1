"""Tests for the daily download pipeline, its ledger and its manifests."""

import pytest

from candlelake.operators.ledger import filter_dated_runs, detect_changes
from candlelake.operators.manifests import import_manifests
from candlelake.plans import downloads as chain
from candlelake.plans.downloads import (
    DownloadRecords,
    Downloads,
    refresh_daily,
    sync_ledger,
)
from candlelake.plans.staging import StagingArea
from candlelake.schemas import DOWNLOAD_LEDGER, to_ddl
from candlelake.sources.inputs import INPUT_TABLES
from tests.support.awkward import make_timestamp, make_zip_bytes
from tests.support.bars import make_df, collect_tuples


@pytest.fixture
def table(spark):
    return lambda name, *rows: make_df(spark, to_ddl(INPUT_TABLES[name]), list(rows))


def run(run_id, etag, last_modified=None, content_length=None, date="20250102"):
    return (
        run_id,
        "feed",
        make_timestamp(3),
        date,
        True,
        etag,
        last_modified,
        content_length,
        None,
        1,
    )


def test_strict_change_detection_uses_only_strongest_validator_and_retries_failures(
    table,
):
    entry = (None, "kept.zip", None, 100, "m1", "e1", None)
    ledger = table(
        "download_ledger",
        ("feed", "20250102", *entry, "downloaded", None, None),
        ("feed", "20250103", *entry, "failed", None, "extract_failed"),
    )
    cases = [
        (run(1, "e1", "m2", "200"), "etag", "etag"),
        (run(2, "e2", "m1", "200"), "last_modified", "changed"),
        (run(3, "e2", "m2", "100"), "size", "changed"),
        (run(4, None, "m1", "200"), "last_modified", "last_modified"),
        (run(5, None), "changed", "changed"),
        (run(6, "e1", date="20250103"), "etag", "retry"),
    ]
    runs, lenient_reasons, strict_reasons = zip(*cases)
    inventory = table("file_inventory", ("kept.zip", 100, make_timestamp(1)))
    for is_strict, expected in ((False, lenient_reasons), (True, strict_reasons)):
        dated_runs = filter_dated_runs(table("download_runs", *runs))
        decisions = detect_changes(dated_runs, ledger, inventory, is_strict)
        assert collect_tuples(decisions, "run_id", "reason") == list(
            enumerate(expected, start=1)
        )


def test_staging_keeps_latest_content_when_runs_arrive_out_of_order(
    spark, tmp_path, table
):
    large_content = bytes(range(256)) * 2500
    archives = [
        make_zip_bytes(("../../a.csv", large_content), ("empty", "")),
        make_zip_bytes(("../../a.csv", "older")),
    ]
    staging = StagingArea(spark, f"{tmp_path}/area")
    store = DownloadRecords(spark, str(tmp_path))
    for run_id, content in zip((2, 1), archives):
        runs = table("download_runs", run(run_id, "e", date=f"2025010{run_id}"))
        archives_df = table("archives", (1, "in/1.zip", make_timestamp(3), content))
        downloads = Downloads(
            runs, table("listing_pages"), table("file_inventory"), archives_df
        )
        sync_ledger(downloads, store, staging=staging)
    *parts, empty_member = collect_tuples(
        staging.files.read(), "member", "part_no", "content"
    )
    assert b"".join(
        content for *_, content in parts
    ) == large_content and empty_member == ("empty", 0, b"")
    assert collect_tuples(staging.report(), "date_str", "member_no", "state") == [
        ("20250101", 1, "replaced"),
        ("20250102", 1, "staged"),
        ("20250102", 2, "staged"),
    ]


def test_save_rewrites_manifests_only_for_affected_feeds(spark, tmp_path, table):
    store = DownloadRecords(spark, str(tmp_path))
    entries = [(feed, "20250102", *[None] * 10) for feed in ("a", "b")]
    store.save(table("download_ledger", *entries))
    initial_files = set(tmp_path.glob("manifests/*/part-*"))
    store.save(table("download_ledger", entries[0]))
    assert [
        file.parent.name for file in initial_files & set(tmp_path.glob("manifests/*/*"))
    ] == ["feed=b"]
