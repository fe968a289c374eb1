"""Ingest snapshot CSV files and ZIP archives into the lake."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from candlelake.functions.labels import first_matching_label
from candlelake.operators.archives import (
    parse_member_headers,
    parse_member_records,
    extract_text_blocks,
    with_checksum,
)
from candlelake.operators.cleaning import filter_accepted_records, parse_records
from candlelake.operators.confirmations import winning_counts
from candlelake.operators.keyed import keep_max_by, union_all
from candlelake.operators.snapshots import (
    build_file_status,
    get_latest_bars,
    count_records,
)
from candlelake.plans.lake import (
    Lake,
    read_confirmations_since,
    merging,
    min_snapshot_date,
)
from candlelake.schemas import BAR_FIELDS, BAR_KEY, RECORD_LINEAGE, Columns, to_ddl
from candlelake.session import bounded_tasks
from candlelake.sources.archives import read_archive_blocks, list_archives
from candlelake.sources.snapshots import SnapshotScan, list_snapshots, parsed_snapshots
from candlelake.sources.table import ParquetTable
from candlelake.workspace import spilled, temporary_pins

_COUNT_COLUMNS = ("rows_in", "rows_clean", "rows_out")

FILE_REPORT_COLUMNS: Columns = {
    "path": "string",
    "exchange": "string",
    "usable": "boolean",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "bad_dates": "bigint",
    "ok": "boolean",
    "file_id": "bigint",
    "error": "string",
}

INGEST_LOG_COLUMNS: Columns = {
    "file_id": "bigint",
    "path": "string",
    "status": "string",
    "processed_at": "timestamp",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "error": "string",
}

ARCHIVE_PROBLEM_COLUMNS: Columns = {
    "member_no": "int",
    "member": "string",
    "missing": "array<string>",
    "problem": "string",
}


class LoadFailed(RuntimeError):
    """Raised when a load is rejected. The lake is left unchanged."""


def file_report(lake: Lake) -> ParquetTable:
    """Return the table of read, valid and stored row counts from each CSV file's latest load.

    For a file that could not be opened, ``error`` is ``missing`` or ``forbidden``.
    """
    path = f"{lake.path}/file_report"
    return ParquetTable(lake.spark, path, FILE_REPORT_COLUMNS, ("path",), ("exchange",))


def ingest_log_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the log of each CSV file's last attempt time and status (``loaded`` or ``failed``)."""
    return ParquetTable(spark, path, INGEST_LOG_COLUMNS, ("path",))


def archive_report(lake: Lake) -> ParquetTable:
    """Return the table of each archive's checksum and problems.

    Every archive gets a row, so reloading a repaired archive clears its earlier problems.
    """
    problems_type = f"array<struct<{to_ddl(ARCHIVE_PROBLEM_COLUMNS)}>>"
    columns = {
        "path": "string",
        "sha256": "string",
        "size": "bigint",
        "problems": problems_type,
    }
    return ParquetTable(lake.spark, f"{lake.path}/archive_report", columns, ("path",))


def read_archive_problems(lake: Lake) -> DataFrame:
    """Return unreadable archives and members whose header is missing a column."""
    return archive_report(lake).read().select("path", inline("problems"))


def _merge_into_lake(bars: DataFrame, lake: Lake) -> None:
    """Merge deduplicated bars from fully read files into the lake, with ``extras`` if present."""
    if "extras" not in bars.columns:
        lake.merge(bars, whole_files=True)
        return
    with spilled(lake.spark, bars) as materialized_bars:
        lake.merge(materialized_bars, whole_files=True)
        with merging(lake.extras, materialized_bars, whole_files=True, keep_lines=True):
            pass


def load_snapshots(snapshots: SnapshotScan, lake: Lake) -> None:
    """Merge valid records from parsed snapshot files into the lake and update the file report."""
    valid_records = filter_accepted_records(snapshots.records)
    _merge_into_lake(
        snapshots.with_origin(keep_max_by(valid_records, BAR_KEY, "precedence")), lake
    )
    confirmations = read_confirmations_since(
        lake.plain, snapshots.splits.agg(min_snapshot_date()).first()[0]
    )
    stored_counts = winning_counts(lake.plain.buckets_of(valid_records), confirmations)
    split_counts = count_records(snapshots.records, "split")
    sum_exprs = (
        F.sum(name).alias(name) for name in split_counts.columns if name != "split"
    )
    file_counts = snapshots.with_origin(split_counts).groupBy("path").agg(*sum_exprs)
    report = build_file_status(snapshots.files, file_counts, stored_counts, "path")
    file_report(lake).upsert(report.withColumn("ok", expr("ok AND usable")))


def ingest_folder(
    folder: str,
    lake: Lake,
    fail_on_bad_dates: bool = False,
    keep_extras: bool = False,
    names: DataFrame | None = None,
) -> DataFrame:
    """Load every history CSV file under ``folder`` into the lake and return the file report.

    Invalid records and files are counted and skipped. The job fails only if there are no history
    files, no file has a valid bar, or ``fail_on_bad_dates`` is set and a date cannot be parsed.
    Restored files are ordered and reported by their recorded ``names``; see ``list_snapshots``.
    """
    with spilled(lake.spark, list_snapshots(lake.spark, folder, names)) as files:
        if files.isEmpty():
            raise LoadFailed(f"There is no history file under {folder}.")
        with parsed_snapshots(
            files, folder, keep_extras, is_whole_folder=True
        ) as snapshots:
            if filter_accepted_records(snapshots.records).isEmpty():
                raise LoadFailed(f"No history file under {folder} holds a valid bar.")
            bad_date_records = snapshots.with_origin(
                snapshots.records.filter("bad_date")
            )
            if fail_on_bad_dates and (bad_record := bad_date_records.first()):
                raise LoadFailed(
                    f"Line {bad_record.line_no} of {bad_record.path} has an unreadable date."
                )
            load_snapshots(snapshots, lake)
    return file_report(lake).read()


def ingest_new_files(
    folder: str,
    lake: Lake,
    log: ParquetTable,
    as_of: dt.datetime,
    names: DataFrame | None = None,
) -> DataFrame:
    """Load history files not yet marked ``loaded`` in ``log`` and return its rows for ``as_of``.

    A file that cannot be opened is logged as ``failed`` with null counts and retried on the next
    run. Late-arriving files never overwrite a newer snapshot. The log is written last, so an
    interrupted run's files are retried, which is safe because loading is idempotent. A run with no
    new files is not an error.
    """
    log.recover()
    loaded_files = log.read_or_empty().filter("status = 'loaded'")
    pending_files = list_snapshots(lake.spark, folder, names).join(
        loaded_files, "path", "left_anti"
    )
    with spilled(lake.spark, pending_files) as files:
        if not files.isEmpty():
            with parsed_snapshots(files, folder) as snapshots:
                load_snapshots(snapshots, lake)
            log_columns = {
                name: expr(f"if(error IS NULL, {name}, NULL)")
                for name in _COUNT_COLUMNS
            } | {
                "status": expr("if(error IS NULL, 'loaded', 'failed')"),
                "processed_at": lit(as_of),
            }
            attempted_files = file_report(lake).read().join(files, "path", "left_semi")
            log.upsert(attempted_files.withColumns(log_columns))
    return log.read_or_empty().filter(col("processed_at") == as_of)


def _load_blocks(blocks: DataFrame, lake: Lake, keep_extras: bool) -> None:
    """Merge materialized archive text blocks into the lake and update the archive report.

    The row with ``member_no = 0`` holds each archive's own status.
    """
    blocks = blocks.withColumnRenamed("landed_at", "archive_landed_at")
    records = parse_member_records(blocks).select(
        *RECORD_LINEAGE, *BAR_FIELDS, *["extras"] * keep_extras
    )
    _merge_into_lake(
        get_latest_bars(filter_accepted_records(parse_records(records))), lake
    )
    status_rows = union_all(
        blocks.filter("member_no = 0"),
        parse_member_headers(blocks).filter("NOT usable"),
    )
    content_problem = first_matching_label(
        {"unreadable_archive": "NOT ok", "missing_columns": "NOT usable"}
    )
    problem = coalesce(expr("error || '_archive'"), content_problem)
    problems = collect_set(when(isnotnull("problem"), struct(*ARCHIVE_PROBLEM_COLUMNS)))
    checksum_exprs = [F.max(name).alias(name) for name in ("sha256", "size")]
    by_archive = status_rows.withColumn("problem", problem).groupBy("path")
    archive_report(lake).upsert(
        by_archive.agg(*checksum_exprs, problems.alias("problems"))
    )


def load_archives(archives: DataFrame, lake: Lake, keep_extras: bool = False) -> None:
    """Merge the history members of ``archives`` into the lake and record any problems."""
    checksummed = with_checksum(
        archives.select("archive_id", "path", "landed_at", "content")
    )
    extracted = extract_text_blocks(checksummed, mark_sound=True)
    with bounded_tasks(lake.spark), spilled(lake.spark, extracted) as blocks:
        _load_blocks(
            blocks.withColumn("error", expr("string(NULL)")), lake, keep_extras
        )


def ingest_archives(
    folder: str,
    lake: Lake,
    use_file_times: bool = True,
    keep_extras: bool = False,
    names: DataFrame | None = None,
) -> DataFrame:
    """Load every ZIP archive under ``folder`` into the lake and return the problem report."""
    archives = list_archives(lake.spark, folder, use_file_times, names)
    with bounded_tasks(lake.spark), temporary_pins(lake.spark) as pin:
        _load_blocks(read_archive_blocks(archives, folder, pin), lake, keep_extras)
    return read_archive_problems(lake)
