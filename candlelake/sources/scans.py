"""Recursive scans using Spark's built-in file sources, with paths that match the file listing.

A job lists the whole folder, scans it with Spark, and individually opens only the listed files that
the scan missed.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, substr, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from candlelake.functions.paths import decode_file_uri
from candlelake.workspace import SharedPath

# Maximum number of files in an IN filter.
MAX_FILTER_FILES = 50_000


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def scan_folder(
    reader: DataFrameReader | DataStreamReader, folder: str, glob: str
) -> DataFrame:
    """Recursively load the files whose names match ``glob``, ignoring missing files."""
    return reader.load(
        escape_glob_path(folder),
        recursiveFileLookup=True,
        pathGlobFilter=glob,
        ignoreMissingFiles=True,
    )


def relative_location(
    spark: SparkSession, folder: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Convert the file URI in ``uri_col`` to a ``location`` relative to ``folder``."""
    root = str(SharedPath(spark, folder)).rstrip("/")
    uri_col = col(uri_col)
    path = when(uri_col.contains("%"), decode_file_uri(uri_col)).otherwise(uri_col)
    return substr(path, lit(len(root) + 2)).alias("location")


def skip_files(scan: DataFrame, files: DataFrame, others: bool = False) -> DataFrame:
    """Prune ``files`` from a scan by ``location``, or prune all other files if ``others`` is set.

    Spark pushes the filter down to its file listing. If there are more than ``MAX_FILTER_FILES``
    files, the scan is returned unfiltered.
    """
    hash_rows = files.select(xxhash64("location")).limit(MAX_FILTER_FILES + 1).collect()
    if len(hash_rows) > MAX_FILTER_FILES:
        return scan
    hash_literals = ", ".join(f"{value}L" for (value,) in hash_rows)
    is_listed = expr(
        f"xxhash64(location) IN ({hash_literals})" if hash_rows else "false"
    )
    return scan.filter(is_listed if others else ~is_listed)
