"""Convert bars between the one-file-per-symbol-year layout and the compact yearly layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, max_by

from candlelake.operators.keyed import keep_last
from candlelake.operators.series import with_year
from candlelake.plans.lake import LAYOUTS, bar_table
from candlelake.schemas import BAR_KEY, BASE_BARS, STORED_BARS, Columns
from candlelake.session import get_task_count
from candlelake.sources.scans import escape_glob_path
from candlelake.sources.small_files import (
    append_partition_files,
    read_rows,
    list_visible_files,
)
from candlelake.sources.table import ParquetTable
from candlelake.workspace import SharedPath

# Spark writes empty and null partition values to the same folder. Symbols are never null, so a
# null read back is an empty symbol.
_SYMBOL_SQL = "coalesce(symbol, '')"


def publish_by_symbol(bars: DataFrame, folder: str) -> ParquetTable:
    """Write one date-sorted file per symbol and year, overwriting any existing one."""
    table = bar_table(bars.sparkSession, folder, dict(bars.dtypes), "symbol_year")
    bars_with_year = with_year(bars)
    if SharedPath(table.spark, folder).is_empty():
        append_partition_files(
            bars_with_year.repartition("symbol"), folder, table.partition_by, "date"
        )
    else:
        table.write(bars_with_year)
    return table


def append_by_symbol(bars: DataFrame, folder: str) -> None:
    """Append bars to their symbol-year partitions without deduplicating.

    Skewed partitions are split across tasks.
    """
    partition_by = LAYOUTS["symbol_year"]
    num_tasks = get_task_count(bars.sparkSession, bars.count())
    repartitioned = with_year(bars).repartitionByRange(
        num_tasks, *partition_by, F.hash(*bars.columns)
    )
    append_partition_files(repartitioned, folder, partition_by, "date")


def describe_partitions(table: ParquetTable) -> DataFrame:
    """Read back each symbol-year partition and return its summary statistics."""
    return (
        read_rows(
            list_visible_files(table.spark, table.path), table.path, table.columns
        )
        .groupBy(expr(_SYMBOL_SQL).alias("symbol"), "year")
        .agg(
            count_distinct("file_no").alias("files"),
            count("*").alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("volume").alias("volume"),
            max_by("close", "date").alias("last_close"),
        )
    )


def _infer_stored_columns(files: DataFrame, folder: str) -> Columns:
    """Return the declared bar schema plus any additional columns found in the first file."""
    first_file = files.agg(F.min("location")).first()[0]
    if first_file is None:
        return STORED_BARS
    reader = files.sparkSession.read.option("basePath", folder)
    inferred = dict(reader.parquet(escape_glob_path(f"{folder}/{first_file}")).dtypes)
    declared = STORED_BARS if "row_id" in inferred else BASE_BARS
    return declared | {
        name: dtype for name, dtype in inferred.items() if name not in declared
    }


def compact(spark: SparkSession, source: str, target: str) -> ParquetTable:
    """Deduplicate bars and compact them into a few large files per year, keeping all columns.

    Deduplication keeps the highest ``row_id``, or the row that sorts last if there is no such
    column. Files are range-partitioned by symbol, so reading one symbol needs one file per year.
    A corrupt source file fails the job, because skipping it would cause permanent data loss.
    """
    if str(SharedPath(spark, source)) == str(SharedPath(spark, target)):
        raise ValueError(
            "Compaction leaves its source intact and needs another target."
        )
    files = list_visible_files(spark, source)
    columns = _infer_stored_columns(files, source)
    stored = read_rows(files, source, columns).select(*columns)
    order_by = ["row_id"] if "row_id" in columns else []
    bars = with_year(
        keep_last(stored.withColumn("symbol", expr(_SYMBOL_SQL)), BAR_KEY, order_by)
    )
    compacted = bar_table(spark, target, columns, "year")
    compacted.write(bars.repartitionByRange("year", "symbol"), shuffle=False)
    return compacted
