"""Restore a landing folder from the tables of recorded deliveries.

This lets the file-based jobs rebuild a lake after the original files are gone. Recorded paths are
treated as data and never used as output paths: each file is named with a sequence number that
preserves its precedence, followed by the recognized tokens of its original name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    expr,
    floor,
    format_string,
    lit,
    regexp_extract_all,
)

from candlelake.functions.csv import join_csv
from candlelake.functions.paths import (
    FILE_EXCHANGES,
    HISTORY_MARKERS,
    SNAPSHOT_DATE,
    file_name,
)
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.keyed import union_all
from candlelake.operators.ranking import with_row_number
from candlelake.schemas import RAW_FIELDS
from candlelake.sources.files import write_files
from candlelake.workspace import pin

# The header line of the feeds' snapshot files.
SNAPSHOT_HEADER = "<Ticker>,<DTYYYYMMDD>,<Open>,<High>,<Low>,<Close>,<Volume>"

FILES_PER_FOLDER = 1000
LINES_PER_CHUNK = 100_000

_PATH_TOKEN_PATTERN = "|".join(
    [
        SNAPSHOT_DATE,
        *HISTORY_MARKERS,
        *(f"(?i:{code})" for code in FILE_EXCHANGES),
        r"(?<=\.)csv\z",
    ]
)


def _with_path_prefix(files: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``serial``, a relative path prefix that sorts in the same order as ``order_by``."""
    subfolder = floor(col("position") / FILES_PER_FOLDER)
    prefix = format_string("%09d/%012d", subfolder, "position")
    return with_row_number(files, [], order_by).withColumn("serial", prefix)


def _with_chunk_number(records: DataFrame) -> DataFrame:
    return records.withColumn("section", expr(f"line_no div {LINES_PER_CHUNK}"))


def assign_snapshot_locations(records: DataFrame, files: DataFrame) -> DataFrame:
    """Assign the recorded ``files`` a ``location``, the join key a load uses to get their metadata.

    Each file has a single writer, so large snapshots get one file per consecutive chunk.
    """
    chunks = _with_chunk_number(records).select("file_id", "section").distinct()
    prefixed_chunks = _with_path_prefix(
        files.join(chunks, "file_id", "left"), ["path", "section"]
    )
    tokens = array_distinct(
        regexp_extract_all(file_name("path"), lit(_PATH_TOKEN_PATTERN), 0)
    )
    location = concat_ws(".", "serial", tokens).alias("location")
    return pin(prefixed_chunks.select(location, "section", *files.columns))


def write_snapshot_files(
    records: DataFrame,
    locations: DataFrame,
    folder: str,
    line_sep: Column | None = None,
) -> None:
    """Write the chunks listed in ``locations`` as CSV files, with records in line order.

    ``line_sep`` may reference the columns of ``locations`` and defaults to a line feed.
    """
    line_sep = (lit("\n") if line_sep is None else line_sep).alias("line_end")
    locations = locations.select(
        "file_id", "section", col("location").alias("name"), line_sep
    )
    headers = locations.select("name", "line_end", lit(SNAPSHOT_HEADER).alias("line"))
    lines = skew_safe_join(
        _with_chunk_number(records), locations, "file_id", "section"
    ).select(
        "name",
        "line_end",
        col("line_no").alias("part_no"),
        join_csv(*RAW_FIELDS).alias("line"),
    )
    # Headers have a null part_no, so they sort first.
    parts = union_all(headers, lines)
    write_files(
        parts.selectExpr("name", "part_no", "binary(line || line_end) AS content"),
        folder,
    )


def restore_snapshot_files(
    records: DataFrame, files: DataFrame, folder: str
) -> DataFrame:
    """Write all recorded snapshots as CSV and return the ``assign_snapshot_locations`` mapping."""
    locations = assign_snapshot_locations(records, files)
    write_snapshot_files(records, locations, folder)
    return locations


def restore_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each recorded archive as a ``.zip`` file and return its metadata and ``location``."""
    metadata = _with_path_prefix(archives.drop("content"), ["landed_at", "archive_id"])
    locations = metadata.selectExpr(
        "serial || '.zip' AS location", "archive_id", "path", "landed_at"
    )
    archive_files = archives.join(locations, "archive_id")
    write_files(
        archive_files.selectExpr("location AS name", "0 AS part_no", "content"), folder
    )
    return locations
