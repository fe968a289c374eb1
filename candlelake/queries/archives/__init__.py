"""Queries for inspecting downloaded archives."""

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import archives
from candlelake.schemas import BAR_FIELDS
from candlelake.sources.inputs import read_input

_LINE_COLUMNS = ("archive_id", "member_no", "line_no", "member")


def _read_archive_contents(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "archives").select("archive_id", "content")


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Check each archive's integrity and list its members."""
    return archives.inspect_archives(_read_archive_contents(spark, folder))


def unzip_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per text line of each member, plus one row per unreadable archive."""
    lines = archives.explode_block_lines(
        archives.extract_text_blocks(_read_archive_contents(spark, folder))
    )
    return lines.select(*_LINE_COLUMNS, "line", "ok")


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history CSV member's normalized header, with its missing and extra columns."""
    headers = archives.parse_member_headers(
        archives.extract_text_blocks(_read_archive_contents(spark, folder))
    )
    return headers.select(
        "archive_id",
        "member_no",
        "member",
        "column_names",
        "missing",
        "extra",
        "usable",
    )


def scan_bars_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the records of all usable members as strings, matching columns by header name."""
    records = archives.parse_member_records(
        archives.extract_text_blocks(_read_archive_contents(spark, folder))
    )
    extras_expr = (
        "transform(extras, extra -> extra.name || '=' || extra.value) AS extras"
    )
    return records.selectExpr(*_LINE_COLUMNS, *BAR_FIELDS, extras_expr, "malformed")


def file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each landed file's checksum and identify duplicate deliveries."""
    checksums = archives.with_checksum(read_input(spark, folder, "archives")).drop(
        "content"
    )
    return archives.find_duplicate_files(checksums).select(
        "archive_id", "path", "sha256", "size", "copies", "first_archive_id"
    )
