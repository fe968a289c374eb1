"""Profile a lake's data files, reporting corrupt files without failing the job.

A Spark scan aggregates the valid files. Files it skips or only partly reads are opened individually.
"""

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, nullif, when, year

from candlelake.functions.labels import first_matching_label
from candlelake.functions.paths import (
    PARQUET_GLOB,
    is_data_file,
    is_hidden,
    partition_value,
    partition_year,
)
from candlelake.operators.keyed import union_all
from candlelake.session import bounded_tasks
from candlelake.sources.files import list_files, read_files
from candlelake.sources.scans import relative_location, scan_folder
from candlelake.workspace import Materializer, pin

_FILE_STATS_SCHEMA = pa.schema(
    {
        "readable": pa.bool_(),
        "symbol": pa.string(),
        "first_date": pa.date32(),
        "last_date": pa.date32(),
        "record_count": pa.int64(),
    }
)


def _iter_symbol_year_stats(file: pq.ParquetFile) -> Iterator[dict]:
    """Yield each batch's date range and row count per symbol and year, reading only two columns."""
    for batch in file.iter_batches(columns=["symbol", "date"], use_threads=False):
        symbols, dates = (
            (
                batch[name].cast(dtype)
                if name in batch.column_names
                else pa.nulls(len(batch), dtype)
            )
            for name, dtype in (("symbol", pa.string()), ("date", pa.date32()))
        )
        table = pa.table({"symbol": symbols, "year": pc.year(dates), "date": dates})
        aggregations = [("date", "min"), ("date", "max"), ([], "count_all")]
        stats = table.group_by(["symbol", "year"], use_threads=False).aggregate(
            aggregations
        )
        yield from stats.drop_columns("year").rename_columns(
            _FILE_STATS_SCHEMA.names[1:]
        ).to_pylist()


def _read_file_stats(file: BinaryIO, _: dict) -> list[dict]:
    try:
        stats = list(_iter_symbol_year_stats(pq.ParquetFile(file)))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return [{"readable": False}]
    return [{"readable": True, **row} for row in stats or [{}]]


def _symbol_from_path(path_col: str) -> Column:
    return nullif(partition_value(path_col, "symbol"), lit(""))


def scan_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range and row count per ``location``, symbol and year for fully read files.

    The scan silently stops reading a file at the point of corruption. A second scan reads only the
    footer row counts, with no columns, to verify which files were read completely.
    """
    reader = spark.read.format("parquet").schema("symbol string, date date")
    df = scan_folder(reader.option("ignoreCorruptFiles", True), folder, PARQUET_GLOB)
    df = df.select("symbol", "date", "_metadata.file_path")
    footer_counts = df.groupBy("file_path").count()
    return (
        df.groupBy("file_path", "symbol", year("date"))
        .agg(
            *map(
                expr,
                [
                    "min(date) first_date",
                    "max(date) last_date",
                    "count(*) record_count",
                ],
            )
        )
        .withColumn("read", F.sum("record_count").over(Window.partitionBy("file_path")))
        .join(footer_counts, "file_path")
        .filter("read = count")
        .select(
            relative_location(spark, folder, "file_path"), *_FILE_STATS_SCHEMA.names[1:]
        )
    )


def profile_lake_files(
    spark: SparkSession,
    folder: str,
    symbol_column: bool = False,
    skip_hidden: bool = False,
    hold: Materializer = pin,
) -> DataFrame:
    """Return stats per ``symbol`` and year, and a ``status``, for each data file under ``folder``.

    Files are listed recursively, excluding those whose own name starts with a dot. The status is
    ``unreadable`` (corrupt, missing or access denied), ``empty``, ``no_symbol`` or ``indexed``. With
    ``skip_hidden``, files that lake readers ignore, such as those left by an interrupted write, are
    marked ``hidden`` instead. The symbol is parsed from the path; with ``symbol_column``, it falls
    back to the ``symbol`` column to support multi-symbol files.
    """
    listing = list_files(spark, folder).filter(is_data_file("path"))
    listing = listing.selectExpr("path AS location", "length")
    with bounded_tasks(spark):
        files = hold(listing.join(scan_file_stats(spark, folder), "location", "left"))
    is_skipped = lit(skip_hidden) & is_hidden("location")
    needs_fallback = isnull("record_count") & ~is_skipped
    fallback_stats = read_files(
        files.filter(needs_fallback).select(listing.columns),
        folder,
        _read_file_stats,
        _FILE_STATS_SCHEMA,
    )
    path_symbol = _symbol_from_path("location")
    status_conditions = {
        "hidden": is_skipped,
        "unreadable": "NOT readable OR error IS NOT NULL",
        "empty": "record_count IS NULL",
        "no_symbol": "symbol IS NULL",
        "indexed": "true",
    }
    return (
        union_all(files.filter(~needs_fallback), hold(fallback_stats))
        .withColumn(
            "symbol", coalesce(path_symbol, when(lit(symbol_column), col("symbol")))
        )
        .select(
            col("location").alias("path"),
            first_matching_label(status_conditions).alias("status"),
            "*",
        )
        .drop("location", "length", "readable", "error")
    )


def build_lake_file_report(file_profiles: DataFrame) -> DataFrame:
    """Aggregate ``profile_lake_files`` output per file, taking the symbol and year from the path."""
    symbol = _symbol_from_path("path")
    indexed_filter = "FILTER (WHERE status = 'indexed')"
    return file_profiles.groupBy(
        "path",
        symbol.alias("symbol"),
        when(symbol.isNotNull(), partition_year("path")).alias("year"),
        "status",
    ).agg(
        expr(f"sum(record_count) {indexed_filter} AS record_count"),
        expr(f"min(first_date) {indexed_filter} AS first_date"),
        expr(f"max(last_date) {indexed_filter} AS last_date"),
    )
