"""Reports on the file inventory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import housekeeping
from candlelake.plans.cleanup import plan_cleanup
from candlelake.queries.common import RUN_TIME
from candlelake.sources.inputs import read_input


def _read_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "file_inventory")


def storage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report storage usage for the staging area, lake, metadata and logs."""
    return housekeeping.storage_usage(_read_file_inventory(spark, folder))


def partition_keys_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """List the lake's data files with the symbol and year partition values from their paths."""
    return housekeeping.list_lake_files(_read_file_inventory(spark, folder))


def superseded_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Find small staged archives whose folder already contains an extracted history file."""
    return housekeeping.find_superseded_archives(_read_file_inventory(spark, folder))


def storage_cleanup_plan(
    spark: SparkSession,
    folder: str,
    as_of: dt.datetime = RUN_TIME,
    log_days: int = housekeeping.LOG_RETENTION_DAYS,
    deep: bool = True,
) -> DataFrame:
    """List the files that a cleanup would delete and the reason for each (dry run)."""
    return plan_cleanup(_read_file_inventory(spark, folder), as_of, log_days, deep)
