"""Tests for ingesting folders of CSV and ZIP files. All data, including corruption, is synthetic."""

import hashlib
import os
from itertools import product

import pandas as pd
import pytest

from candlelake.operators import archives
from candlelake.plans.ingest import (
    LoadFailed,
    archive_report,
    file_report,
    ingest_archives,
    ingest_folder,
    ingest_log_table,
    ingest_new_files,
    load_snapshots,
)
from candlelake.plans.lake import Lake
from candlelake.queries.common import read_snapshot_tables
from candlelake.schemas import RAW_BARS, SNAPSHOT_FILES, to_ddl
from candlelake.sources import scans, snapshots
from candlelake.sources.landing import (
    LINES_PER_CHUNK,
    SNAPSHOT_HEADER,
    restore_snapshot_files,
)
from candlelake.sources.snapshots import list_snapshots, parsed_snapshots
from candlelake.workspace import pin
from tests.support.awkward import (
    make_timestamp,
    make_csv_text,
    make_csv_lines,
    make_dates,
    make_zip_bytes,
)
from tests.support.bars import list_data_files, make_df, write_file, collect_tuples
from tests.support.compare import assert_same_rows


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing 100%"


def test_ingest_loads_nested_files_with_per_file_headers_and_reports_them(
    landing, lake
):
    reordered_header = (
        "\ufeff<Close>,<Volume>,<Note>,<DTYYYYMMDD>,<Ticker>,<Open>,<High>,<Low>"
    )
    files = {
        "x.HSX.Upto31.12.2024.csv": make_csv_text(
            *make_csv_lines("AAA", make_dates(20)), "", "AAA,2024,1,1,1,1,1"
        ),
        "a+b/[c] 5%/x.hnx.Upto01.01.2025.csv": make_csv_text(
            '77,5,"a, b",20231220,aaa,1,1,1', "too,short", header=reordered_header
        ),
        "historical_no_open.csv": make_csv_text(
            "AAA,20231221,9", header="Ticker,Date,Close"
        ),
        "Historical.csv": make_csv_text(),
        "binary.Upto.csv": b"\x00\xff\xfe\n\x01",
        "_old/.Upto.csv": make_csv_text(*make_csv_lines("AAA", make_dates(21))[20:]),
        ".held/_Upto.csv": make_csv_text(*make_csv_lines("AAA", make_dates(22))[21:]),
        "empty.Upto.csv": b"",
        "x.HSX.01.01.2025.csv": make_csv_text(
            *make_csv_lines("ONEDAY", make_dates(20))
        ),
    }
    for name, content in files.items():
        write_file(landing, name, content)
    report = collect_tuples(ingest_folder(str(landing), lake).drop("file_id", "error"))
    assert report == [
        (".held/_Upto.csv", "UNKNOWN", True, 1, 1, 1, 0, True),
        ("Historical.csv", "UNKNOWN", True, 0, 0, 0, 0, True),
        ("_old/.Upto.csv", "UNKNOWN", True, 1, 1, 1, 0, True),
        ("a+b/[c] 5%/x.hnx.Upto01.01.2025.csv", "HNX", True, 2, 1, 1, 0, True),
        ("binary.Upto.csv", "UNKNOWN", False, 1, 0, 0, 0, False),
        ("empty.Upto.csv", "UNKNOWN", False, 0, 0, 0, 0, False),
        ("historical_no_open.csv", "UNKNOWN", False, 1, 0, 0, 0, False),
        ("x.HSX.Upto31.12.2024.csv", "HSX", True, 21, 20, 19, 1, False),
    ]
    loaded = lake.enriched.read().orderBy("date").toArrow()
    assert loaded["close"].to_pylist()[:2] == [77, 11]

    assert (
        collect_tuples(ingest_folder(str(landing), lake).drop("file_id", "error"))
        == report
    )
    assert_same_rows(lake.enriched.read(), loaded)


def test_file_corrected_in_place_updates_bars_even_if_line_numbers_change(
    landing, lake
):
    write_file(
        landing,
        "Upto.csv",
        make_csv_text(
            *make_csv_lines("A", make_dates(1)), *make_csv_lines("B", make_dates(1))
        ),
    )
    ingest_folder(str(landing), lake)
    write_file(
        landing, "Upto.csv", make_csv_text(*make_csv_lines("B", make_dates(1), 77))
    )
    ingest_folder(str(landing), lake)
    assert collect_tuples(lake.plain.read(), "symbol", "close") == [
        ("A", 10),
        ("B", 77),
    ]


@pytest.mark.parametrize(
    ("split_bytes", "end"), [(19, "\r\n"), (700, "\r"), (70_000, "\n")]
)
def test_only_first_line_is_header_and_line_numbers_are_stable_across_split_sizes(
    spark, landing, configure, monkeypatch, split_bytes, end
):
    lines = [f"A,20240102,1,1,1,{n},1" for n in range(2, 300)]
    write_file(landing, "Upto.csv", make_csv_text(*lines).replace("\n", end))
    invalid_header = SNAPSHOT_HEADER.replace("Close", "Trades")
    write_file(
        landing,
        "stray.Upto.csv",
        make_csv_text(*lines, SNAPSHOT_HEADER, header=invalid_header),
    )
    original_scan = snapshots._stored_scan
    conf_key = "spark.sql.files.maxPartitionBytes"

    def scan_in_splits(*args):
        configure({conf_key: split_bytes, "spark.sql.files.maxPartitionNum": 8})
        scanned = original_scan(*args)
        configure({conf_key: "128m"})
        return scanned

    monkeypatch.setattr(snapshots, "_stored_scan", scan_in_splits)
    if split_bytes > len(SNAPSHOT_HEADER):
        # No split is empty at this size, so the Python file reader must not be used.
        monkeypatch.delattr(snapshots, "read_files")
    with parsed_snapshots(
        pin(list_snapshots(spark, str(landing))), str(landing)
    ) as parsed:
        actual = collect_tuples(
            parsed.with_origin(parsed.records), "path", "line_no", "close"
        )
        assert collect_tuples(parsed.files, "path", "usable")[1] == (
            "stray.Upto.csv",
            False,
        )
        assert parsed.splits.count() > 7000 / split_bytes
    assert actual == [
        *(("Upto.csv", n, n) for n in range(2, 300)),
        *(("stray.Upto.csv", n, None) for n in range(2, 301)),
    ]


def test_hidden_and_regular_files_parse_identically_with_any_line_ending(landing, lake):
    line_endings = ("\n", "\r\n", "\r")
    prefixes = ("", "_", "12:00 ")
    for i, (line_ending, prefix) in enumerate(product(line_endings, prefixes)):
        text = make_csv_text(
            *make_csv_lines(f"S{i}", make_dates(25)), "", "not,a,bar"
        ).replace("\n", line_ending)
        write_file(landing, f"{prefix}{i}.Upto.csv", text.encode("utf-8-sig") + b"\xff")
    report = ingest_folder(str(landing), lake)
    assert collect_tuples(report, "rows_in", "rows_out", "ok") == [(27, 25, True)] * 9
    assert collect_tuples(lake.plain.read().groupBy("line_no").count()) == [
        (n, 9) for n in range(2, 27)
    ]


@pytest.mark.parametrize("fails_the_scan", [False, True])
def test_file_deleted_after_listing_is_reported_and_other_files_load(
    spark, landing, lake, monkeypatch, fails_the_scan
):
    write_file(landing, "Upto.csv", make_csv_text(*make_csv_lines("A", make_dates(20))))
    file_to_delete = write_file(
        landing, "gone.Upto.csv", make_csv_text(*make_csv_lines("B", make_dates(20)))
    )

    def scan_and_delete_file(reader, folder, glob):
        scan = (
            reader.load(folder)
            if fails_the_scan
            else scans.scan_folder(reader, folder, glob)
        )
        file_to_delete.unlink()
        return scan

    monkeypatch.setattr(snapshots, "scan_folder", scan_and_delete_file)
    with parsed_snapshots(
        pin(list_snapshots(spark, str(landing))), str(landing)
    ) as parsed:
        load_snapshots(parsed, lake)
    report = collect_tuples(file_report(lake).read(), "path", "rows_out", "ok", "error")
    assert report == [
        ("Upto.csv", 20, True, None),
        ("gone.Upto.csv", 0, False, "missing"),
    ]


def test_file_deleted_between_splits_loads_no_records(
    spark, landing, configure, monkeypatch
):
    file = write_file(
        landing, "Upto.csv", make_csv_text(*make_csv_lines("A", make_dates(4000)))
    )
    configure({"spark.sql.files.maxPartitionBytes": file.stat().st_size // 2})

    def scan_first_split(scan, files, folder, hold):
        lines = hold(snapshots._with_row_numbers(scan.where("start = 0")))
        file.unlink()
        return lines

    monkeypatch.setattr(snapshots, "_stored_scan", scan_first_split)
    with parsed_snapshots(
        pin(list_snapshots(spark, str(landing))), str(landing)
    ) as parsed:
        assert (
            collect_tuples(parsed.files, "error") == [("missing",)]
            and parsed.records.isEmpty()
        )


def test_failed_file_is_retried_without_overwriting_newer_data_then_skipped(
    spark, tmp_path, landing, lake
):
    old_path = "Upto01.01.2025.csv"
    new_path = "Upto02.01.2025.csv"
    file_rows = [(1, old_path, old_path), (2, new_path, new_path)]
    names = make_df(spark, "file_id long, location string, path string", file_rows)
    log = ingest_log_table(spark, f"{tmp_path}/log")

    def run_ingest(day):
        attempts_df = ingest_new_files(
            str(landing), lake, log, make_timestamp(day), names
        )
        return collect_tuples(
            attempts_df, "file_id", "status", "rows_in", "rows_out", "error"
        )

    write_file(
        landing, new_path, make_csv_text(*make_csv_lines("A", make_dates(5), 77))
    )
    assert run_ingest(1) == [
        (1, "failed", None, None, "missing"),
        (2, "loaded", 5, 0, None),
    ]
    write_file(landing, old_path, make_csv_text(*make_csv_lines("A", make_dates(20))))
    write_file(
        landing, new_path, make_csv_text(*make_csv_lines("READAGAIN", make_dates(20)))
    )
    assert run_ingest(2) == [(1, "loaded", 20, 15, None)]
    files_before = list_data_files(tmp_path)
    assert run_ingest(3) == [] and list_data_files(tmp_path) == files_before
    assert collect_tuples(log.read(), "file_id", "status") == [
        (1, "loaded"),
        (2, "loaded"),
    ]
    closes = [
        close for _, close in collect_tuples(lake.enriched.read(), "date", "close")
    ]
    assert (len(closes), closes[0], closes[5]) == (20, 77, 15)


def test_large_snapshot_is_restored_in_chunks_and_loaded_as_one_file(
    spark, landing, lake
):
    path = "../../x y.hnx.Upto02.01.2025.csv"
    files = make_df(spark, to_ddl(SNAPSHOT_FILES), [(1, path, make_timestamp(1))])
    line_numbers = [2, 3, 9 * LINES_PER_CHUNK, 10 * LINES_PER_CHUNK]
    records = [
        (1, n, "A", "20240102", None, "", "1,5", str(n), "1")
        for n in line_numbers[::-1]
    ]
    names = restore_snapshot_files(
        make_df(spark, to_ddl(RAW_BARS), records), files, str(landing)
    )
    restored = sorted(landing.glob("*/*.hnx.Upto02.01.2025.csv"))
    assert len(restored) == 3
    assert [
        close for file in restored for close in pd.read_csv(file)["<Close>"]
    ] == line_numbers
    report = ingest_folder(str(landing), lake, names=names)
    assert collect_tuples(report, "file_id", "path", "rows_in") == [(1, path, 4)]
    assert collect_tuples(lake.plain.read(), "path", "line_no", "close") == [
        (path, 5, line_numbers[-1])
    ]


def test_restored_files_report_matches_recorded_status(spark, tables, landing, lake):
    names = restore_snapshot_files(
        *read_snapshot_tables(spark, tables.folder), str(landing)
    )
    expected = tables.stated("ingest_file_status")
    report = ingest_folder(str(landing), lake, names=names)
    assert_same_rows(report.select(*expected.column_names), expected)


def test_extra_columns_come_from_latest_record(landing, lake):
    header = f"{SNAPSHOT_HEADER},<OI>"
    lines_with_oi = [
        f"{line},{i}" for i, line in enumerate(make_csv_lines("A", make_dates(20)))
    ]
    write_file(
        landing, "1/Upto01.01.2025.csv", make_csv_text(*lines_with_oi, header=header)
    )
    write_file(
        landing,
        "2/Upto02.01.2025.csv",
        make_csv_text(*make_csv_lines("A", make_dates(18))),
    )
    write_file(
        landing,
        "2/Upto03.01.2025.csv",
        make_csv_text(lines_with_oi[19] + "0", header=header),
    )
    for folder in ("1", "2", "1"):
        ingest_folder(f"{landing}/{folder}", lake, keep_extras=True)
    actual = collect_tuples(lake.extra_columns(), "date", "name", "value", "line_no")
    assert actual == [
        (make_dates(20)[18], "oi", "18", 20),
        (make_dates(20)[19], "oi", "190", 2),
    ]


def test_rejected_load_raises_and_writes_nothing(landing, lake):
    write_file(landing, "notes.csv", make_csv_text(*make_csv_lines("A", make_dates(1))))
    with pytest.raises(LoadFailed, match="no history file"):
        ingest_folder(str(landing), lake)
    write_file(landing, "Upto.csv", make_csv_text("A,20240230,1,1,1,1,1"))
    with pytest.raises(LoadFailed, match="valid bar"):
        ingest_folder(str(landing), lake)
    write_file(
        landing, "more.Upto.csv", make_csv_text(*make_csv_lines("A", make_dates(1)))
    )
    with pytest.raises(LoadFailed, match="Line 2 of Upto.csv"):
        ingest_folder(str(landing), lake, fail_on_bad_dates=True)
    assert not lake.plain.exists()


def test_later_archive_takes_precedence_and_problems_are_reported_until_fixed(
    landing, lake
):
    name = "x.HSX.Upto02.01.2025.csv"
    older_archive = write_file(
        landing,
        "b.zip",
        make_zip_bytes((name, make_csv_text(*make_csv_lines("A", make_dates(20))))),
    )
    os.utime(older_archive, (0, 0))
    correction = (name, make_csv_text(*make_csv_lines("A", make_dates(1), 77)))
    write_file(
        landing,
        "_a/.a.zip",
        make_zip_bytes(correction, ("historical.csv", "Ticker,Date,Open,High,Low")),
    )
    write_file(landing, "cut.zip", older_archive.read_bytes()[:-9])
    write_file(landing, "a/empty.zip", b"")
    problems = collect_tuples(
        ingest_archives(str(landing), lake), "problem", "member", "missing"
    )
    assert problems == [
        ("missing_columns", "historical.csv", ["close", "volume"]),
        ("unreadable_archive", None, None),
        ("unreadable_archive", None, None),
    ]
    loaded = lake.enriched.read().orderBy("date").toArrow()
    assert loaded["close"].to_pylist()[:2] == [77, 11]
    contents = [file.read_bytes() for file in landing.rglob("*.zip")]
    digests = sorted(
        (hashlib.sha256(content).hexdigest(), len(content)) for content in contents
    )
    assert collect_tuples(archive_report(lake).read(), "sha256", "size") == digests

    write_file(landing, "cut.zip", make_zip_bytes())
    assert ingest_archives(str(landing), lake).count() == 2
    assert_same_rows(lake.enriched.read(), loaded)


def test_large_archive_member_is_extracted_in_blocks_without_losing_lines(spark):
    lines = [f"đ{i}" * (i % 5) for i in range(1, 59_999)]
    archives_df = make_df(
        spark,
        "id int, content binary",
        [(1, make_zip_bytes(("a", "\r\n".join(lines))))],
    )
    blocks = archives.extract_text_blocks(archives_df)
    assert blocks.count() > 2
    assert collect_tuples(
        archives.explode_block_lines(blocks), "line_no", "line"
    ) == list(enumerate(lines, 1))
