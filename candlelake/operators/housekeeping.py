"""Storage and cleanup reports over a file inventory. This module never deletes files."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    greatest,
    lit,
    regexp_extract,
    substring_index,
)

from candlelake.functions.labels import first_matching_label
from candlelake.functions.paths import is_data_file, partition_value, partition_year

MIB = 1024 * 1024

# Top-level directories included in the storage usage report.
STORAGE_AREAS = ("staging", "parquet", "metadata", "logs")

# File name suffixes of temporary files and backups.
TEMP_SUFFIXES = (".part", ".tmp", ".temp", "~")
BACKUP_SUFFIXES = (".bak", ".backup", ".old")

# Retention periods for logs and backups.
LOG_RETENTION_DAYS = 30
BACKUP_RETENTION_DAYS = 7


def storage_usage(inventory: DataFrame) -> DataFrame:
    """Return the file count and total size in bytes and MiB per storage area."""
    area = regexp_extract("path", r"\A([^/]*)/", 1)
    return (
        inventory.filter(area.isin(*STORAGE_AREAS))
        .groupBy(area.alias("area"))
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
        .withColumn("mib", bround(col("bytes") / MIB, 1))
    )


def list_lake_files(inventory: DataFrame) -> DataFrame:
    """List the lake's non-hidden Parquet files with their symbol and year partition values."""
    return (
        inventory.filter(col("path").startswith("parquet/") & is_data_file("path"))
        .select(
            "path",
            partition_value("path", "symbol").alias("symbol"),
            partition_year("path").alias("year"),
            "length",
        )
        .filter("symbol != ''")
    )


def find_superseded_archives(
    inventory: DataFrame, size_threshold_bytes: int = MIB
) -> DataFrame:
    """Find small ZIP files directly under a staging folder that has an extracted history file."""
    path = col("path")
    with_folder = inventory.withColumn("folder", substring_index(path, "/", 2))
    archives = with_folder.filter(path.rlike(r"\Astaging/[^/]+/[^/]*\.zip\z"))
    history_files = with_folder.filter(
        path.rlike(r"\Astaging/[^/]+/historical/[^/]*Upto[^/]*\.csv\z")
    )
    return (
        archives.filter(col("length") < size_threshold_bytes)
        .join(history_files.select("folder").distinct(), "folder", "left_semi")
        .select("path", "length")
    )


def build_cleanup_plan(
    inventory: DataFrame,
    as_of: dt.datetime,
    log_days: int = LOG_RETENTION_DAYS,
    deep: bool = False,
) -> DataFrame:
    """List the files that a cleanup at ``as_of`` would delete, with the reason for each.

    Expired backups are included only when ``deep`` is set.
    """
    path = col("path")

    def has_suffix(suffixes: tuple[str, ...]) -> Column:
        return greatest(*(path.endswith(suffix) for suffix in suffixes))

    def is_older_than(days: int) -> Column:
        return col("modified_at") < as_of - dt.timedelta(days=days)

    rules = {
        "temporary": has_suffix(TEMP_SUFFIXES),
        "litter": path.startswith("staging/") & path.endswith("/.DS_Store"),
        "old_log": path.rlike(r"\Alogs/[^/]*\.log\z") & is_older_than(log_days),
    }
    if deep:
        rules["old_backup"] = has_suffix(BACKUP_SUFFIXES) & is_older_than(
            BACKUP_RETENTION_DAYS
        )
    classified = inventory.select(
        "path", "length", first_matching_label(rules).alias("reason")
    )
    # No rule above matches a name ending in ".zip", so the union cannot produce duplicates.
    archives = find_superseded_archives(inventory).withColumn(
        "reason", lit("superseded_archive")
    )
    return classified.filter("reason IS NOT NULL").unionByName(archives)
