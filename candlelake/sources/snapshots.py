"""Read snapshot CSV files with Spark's text source, mapping columns by each file's header.

The text source splits large files and handles LF, CRLF and CR, but it skips hidden and empty files
and silently ignores missing ones. A full listing identifies the files it missed, and only those
are opened individually.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamReader

from candlelake.functions.paths import HISTORY_GLOB, file_name, is_hidden
from candlelake.operators.archives import BLOCK_BYTES
from candlelake.operators.cleaning import parse_records
from candlelake.operators.headers import parse_csv_fields, describe_headers
from candlelake.operators.joins import broadcast_if_small, skew_safe_join
from candlelake.operators.ranking import with_row_number
from candlelake.operators.snapshots import filter_history_files
from candlelake.schemas import BAR_FIELDS
from candlelake.session import bounded_tasks
from candlelake.sources.files import list_files, read_files
from candlelake.sources.scans import relative_location, scan_folder, skip_files
from candlelake.workspace import Materializer, temporary_pins

_BLOCK_SCHEMA = pa.schema({"first_row": pa.int64(), "text": pa.string()})

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_SPLIT = 1 << 33


class SnapshotScan(NamedTuple):
    """Result of a scan: the attempted ``files``, their input ``splits`` and all parsed ``records``.

    A file has an ``error`` if it could not be opened. Each record carries its ``split`` and its
    ``line_no`` in the file. Among duplicates of a bar, the highest ``precedence`` wins.
    """

    files: DataFrame
    splits: DataFrame
    records: DataFrame

    def with_origin(self, df: DataFrame) -> DataFrame:
        """Replace ``split`` with the source file's path and snapshot date."""
        source_files = self.splits.select("split", "snapshot_date", "path")
        return skew_safe_join(df, source_files, "split").drop("split")


def _resolve_history_files(
    listing: DataFrame, names: DataFrame | None, how: str
) -> DataFrame:
    if names is None:
        return filter_history_files(
            listing.selectExpr("*", "location AS path", "bigint(NULL) AS file_id")
        )
    return filter_history_files(
        listing.join(names.select("location", "path", "file_id"), "location", how)
    )


def list_snapshots(
    spark: SparkSession, folder: str, names: DataFrame | None = None
) -> DataFrame:
    """Recursively list the history files under ``folder``, each with its relative ``location``.

    ``path`` defaults to the location. If ``names`` is given, it maps each location to a ``path``
    and ``file_id`` and determines which files are listed, even if they are missing from the folder.
    Locations that share a path are chunks of one file, ordered by location.
    """
    listing = list_files(spark, folder).selectExpr("path AS location", "length")
    return _resolve_history_files(listing, names, "right")


def is_skipped_by_scan() -> Column:
    """Return whether ``scan_lines`` always skips a file, based on its ``location`` and ``length``."""
    return is_hidden("location") | _has_colon() | (col("length") == 0)


def _has_colon() -> Column:
    """Match file names with a colon, which Hadoop parses as a URI scheme and fails to open."""
    return file_name("location").contains(":")


def scan_lines(
    spark: SparkSession, folder: str, stream: DataStreamReader | None = None
) -> DataFrame:
    """Read each ``line`` of the history files with its file ``location`` and split byte range."""
    lines = scan_folder(
        (stream or spark.read).format("text"), folder, HISTORY_GLOB
    ).select(
        relative_location(spark, folder),
        col("_metadata.file_size").alias("length"),
        col("_metadata.file_block_start").alias("start"),
        col("_metadata.file_block_length").alias("bytes"),
        make_valid_utf8("value").alias("line"),
    )
    return lines.filter(~_has_colon())


def _read_text_blocks(file: BinaryIO, place: dict) -> Iterator[dict]:
    """Yield blocks of complete lines normalized to LF, or nothing if the file was already scanned."""
    reader = io.TextIOWrapper(file, "utf-8-sig", "replace")
    first_row = 0
    while not place["scanned"] and (lines := reader.readlines(BLOCK_BYTES)):
        yield {"first_row": first_row, "text": "".join(lines).removesuffix("\n")}
        first_row += len(lines)


def _with_row_numbers(scanned: DataFrame) -> DataFrame:
    """Add ``row`` numbers, which are consecutive within a split as one task reads it in order."""
    return scanned.withColumn("row", monotonically_increasing_id())


def _get_split_row_ranges(lines: DataFrame) -> DataFrame:
    split_columns = [name for name in lines.columns if name not in ("line", "row")]
    return lines.groupBy(split_columns).agg(
        F.min("row").alias("first_row"), F.max("row").alias("last_row")
    )


def _stored_scan(
    scan: DataFrame, files: DataFrame, folder: str, hold: Materializer
) -> DataFrame:
    """Materialize the scan with row numbers, retrying without unreadable files if it fails.

    Some storage systems fail the whole scan when access to a single file is denied.
    """
    try:
        return hold(_with_row_numbers(scan))
    except Py4JJavaError:
        unreadable_files = hold(read_files(files, folder, lambda *_: (), pa.schema([])))
        if unreadable_files.isEmpty():
            raise
        return hold(_with_row_numbers(skip_files(scan, unreadable_files)))


def _read_unscanned_files(
    files: DataFrame,
    lines: DataFrame,
    split_ranges: DataFrame,
    folder: str,
    hold: Materializer,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Open the files that the scan did not fully cover, and add an ``error`` column to all files.

    Skipped files are read in full. Partly scanned files are only opened, since they may have been
    deleted mid-scan or may just have a split in which no line begins.
    """
    scanned_bytes = split_ranges.groupBy("location").agg(
        F.sum("bytes").alias("scanned")
    )
    unscanned_files = files.join(scanned_bytes, "location", "left").filter(
        "(scanned >= length) IS NOT TRUE"
    )
    lines, split_ranges = (df.drop("length", "bytes") for df in (lines, split_ranges))
    if unscanned_files.isEmpty():
        return files.withColumn("error", expr("string(NULL)")), lines, split_ranges
    blocks = hold(read_files(unscanned_files, folder, _read_text_blocks, _BLOCK_SCHEMA))
    fallback_lines = blocks.selectExpr(
        "*", r"posexplode(split(text, '\n')) AS (at, line)"
    )
    fallback_lines = fallback_lines.selectExpr(
        "location", "0L AS start", "line", "first_row + at AS row"
    )
    errors = blocks.filter("error IS NOT NULL").select("location", "error")
    files = files.join(errors, "location", "left")
    return (
        files,
        lines.union(fallback_lines),
        split_ranges.union(hold(_get_split_row_ranges(fallback_lines))),
    )


def _parse_snapshot_lines(
    files: DataFrame,
    lines: DataFrame,
    split_ranges: DataFrame,
    extras: bool,
    hold: Materializer,
) -> SnapshotScan:
    """Parse the materialized ``lines`` into typed records, skipping ``files`` with an ``error``."""
    split_count = split_ranges.count()
    header_keys = split_ranges.filter("start = 0").selectExpr(
        "location", "first_row AS row"
    )
    headers = lines.join(
        broadcast_if_small(header_keys, split_count), ["row", "location"], "left_semi"
    )
    layouts = describe_headers(
        headers.selectExpr("location", "line AS header")
    ).selectExpr("location", "if(usable, layout, NULL) AS layout")
    file_window = Window.partitionBy("path")
    chunks = hold(
        files.join(layouts, "location", "left").withColumn(
            "error", F.max("error").over(file_window)
        )
    )
    # Every chunk has a header, but only the first one counts toward the file's line numbers.
    cumulative_rows = expr("sum(last_row - first_row + 1)").over(
        file_window.orderBy("location", "start")
    )
    splits = (
        chunks.filter("error IS NULL")
        .join(split_ranges, "location")
        .withColumn("first_row", expr("first_row + int(start = 0)"))
        .withColumn("shift", 1 + cumulative_rows - col("last_row"))
    )
    splits = with_row_number(splits, [], ["snapshot_date", "path", "location", "start"])
    splits = hold(splits.withColumnRenamed("position", "split"))

    split_metadata = splits.select(
        "location", "start", "split", "first_row", "shift", "layout"
    )
    data_lines = (
        lines.join(
            broadcast_if_small(split_metadata, split_count), ["location", "start"]
        )
        .filter("row >= first_row AND line != ''")
        .selectExpr(
            *("split", "line", "layout", "row + shift AS line_no"),
            f"split * {_ROWS_PER_SPLIT} + row - first_row AS precedence",
        )
    )
    output_columns = [
        "split",
        "line_no",
        "precedence",
        *BAR_FIELDS,
        "bad_date",
        "reason",
    ]
    records = hold(
        parse_records(parse_csv_fields(data_lines)).select(
            *output_columns, *["extras"] * extras
        )
    )
    is_usable = expr("bool_and(layout IS NOT NULL) AS usable")
    file_statuses = chunks.groupBy(
        "path", "exchange", "snapshot_date", "file_id", "error"
    ).agg(is_usable)
    return SnapshotScan(file_statuses, splits, records)


@contextmanager
def parsed_snapshots(
    files: DataFrame, folder: str, extras: bool = False, is_whole_folder: bool = False
) -> Iterator[SnapshotScan]:
    """Read and parse materialized ``files`` from ``list_snapshots`` once, for use in a with block.

    Line 1 is always treated as the header. If it lacks a required column, the file is not
    ``usable`` and all its records are invalid. With ``extras``, records keep their extra columns.
    """
    spark = files.sparkSession
    scan = scan_lines(spark, folder)
    scan = scan if is_whole_folder else skip_files(scan, files, others=True)
    with bounded_tasks(spark), temporary_pins(spark) as pin_result:
        with temporary_pins(spark) as pin_intermediate:
            lines = _stored_scan(scan, files, folder, pin_intermediate)
            parse_inputs = _read_unscanned_files(
                files,
                lines,
                pin_intermediate(_get_split_row_ranges(lines)),
                folder,
                pin_intermediate,
            )
            snapshots = _parse_snapshot_lines(*parse_inputs, extras, pin_result)
        yield snapshots


@contextmanager
def parsed_batch(
    scanned: DataFrame, folder: str, names: DataFrame | None = None
) -> Iterator[SnapshotScan]:
    """Parse the files in one micro-batch of a ``scan_lines`` stream, as in ``parsed_snapshots``."""
    with temporary_pins(scanned.sparkSession) as pin_result:
        lines = pin_result(_with_row_numbers(scanned))
        split_ranges = pin_result(_get_split_row_ranges(lines))
        files = _resolve_history_files(
            split_ranges.select("location", "length").distinct(), names, "inner"
        )
        yield _parse_snapshot_lines(
            *_read_unscanned_files(files, lines, split_ranges, folder, pin_result),
            extras=False,
            hold=pin_result,
        )
