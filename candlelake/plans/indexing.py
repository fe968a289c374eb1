"""Index a lake into the stored symbol catalog."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from candlelake.functions.paths import PARQUET_GLOB
from candlelake.operators.catalog import (
    build_index,
    index_summary,
    merge_partial_statistics,
)
from candlelake.operators.exchanges import symbol_exchange_map
from candlelake.plans.lake import bar_table
from candlelake.schemas import INDEX_KEY, BASE_BARS, SYMBOL_INDEX, Columns
from candlelake.sources.lake_files import profile_lake_files
from candlelake.sources.snapshots import list_snapshots, parsed_snapshots
from candlelake.sources.table import ParquetTable
from candlelake.workspace import SharedPath, pin, spilled, temporary_pins

log = logging.getLogger(__name__)

SUMMARY_COLUMNS: Columns = {
    "position": "int",
    "exchange": "string",
    "entries": "bigint",
    "symbols": "bigint",
    "first_date": "date",
    "last_date": "date",
}


def index_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the symbol catalog table."""
    return ParquetTable(spark, path, SYMBOL_INDEX, INDEX_KEY)


def summary_table(index: ParquetTable) -> ParquetTable:
    """Return the last indexing run's coverage table: totals at position 0, then per exchange."""
    return ParquetTable(
        index.spark,
        f"{index.path}/_reports/summary",
        SUMMARY_COLUMNS,
        ("position",),
        (),
    )


def skipped_files_table(index: ParquetTable) -> ParquetTable:
    """Return the table of files that the last indexing run fully or partially skipped.

    The ``status`` column gives the reason.
    """
    columns = {"path": "string", "status": "string"}
    return ParquetTable(
        index.spark, f"{index.path}/_reports/skipped", columns, ("path",), ()
    )


def scan_readable_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bars under ``folder``, in any layout, each with its source ``file``.

    Hidden, empty and unreadable files are skipped so that one corrupt file cannot fail the whole
    scan. Use ``profile_lake_files`` to identify such files.
    """
    table = bar_table(spark, folder, BASE_BARS, "year")
    bars = table.scan(pathGlobFilter=PARQUET_GLOB, ignoreCorruptFiles="true")
    return bars.selectExpr(*table.columns, "_metadata.file_path AS file").dropna(
        subset="symbol"
    )


def load_exchange_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """Map symbols to exchanges using the CSV files under ``folder``; return None if it is missing."""
    if not SharedPath(spark, folder).exists():
        log.warning("There is no folder %s, so all exchanges will be unknown.", folder)
        return None
    with (
        spilled(spark, list_snapshots(spark, folder)) as files,
        parsed_snapshots(files, folder, is_whole_folder=True) as (_, splits, records),
    ):
        tickers = records.selectExpr("split AS file_id", "symbol AS ticker")
        return pin(
            symbol_exchange_map(tickers, splits.selectExpr("split AS file_id", "path"))
        )


def refresh_index(
    folder: str, index: ParquetTable, exchange_map: DataFrame | None, as_of: dt.datetime
) -> DataFrame:
    """Upsert an entry per symbol and year of the bars under ``folder``, and summarise the index.

    Entries whose bars no longer exist are retained. Without ``exchange_map``, every exchange is
    ``UNKNOWN``. The summary and the list of skipped files, including orphans from interrupted
    writes, are written alongside the catalog.
    """
    skipped = skipped_files_table(index)
    summary = summary_table(index)
    with temporary_pins(index.spark) as temporary_pin:
        file_profiles = profile_lake_files(
            index.spark,
            folder,
            symbol_column=True,
            skip_hidden=True,
            hold=temporary_pin,
        )
        status = expr(
            "if(status = 'indexed' AND first_date IS NULL, 'no_date', status)"
        )
        file_profiles = file_profiles.withColumn("status", status)
        statistics = merge_partial_statistics(
            file_profiles.filter("status = 'indexed'")
        )
        index.upsert(build_index(statistics, exchange_map, as_of))
        skipped.write(
            file_profiles.filter("status != 'indexed'")
            .select(*skipped.columns)
            .distinct()
        )
    if skipped_count := skipped.read().count():
        log.warning("Skipped %d files, which %s lists.", skipped_count, skipped.path)
    summary.write(index_summary(index.read()))
    # Safe to collect: there is only one row per exchange, plus the total.
    for row in sorted(summary.read().collect()):
        scope = f"Exchange {row.exchange!r}" if row.position else "The catalog"
        metrics = (row.symbols, row.entries, row.first_date, row.last_date)
        log.info("%s has %d symbols in %d entries, from %s to %s.", scope, *metrics)
    return summary.read().orderBy("position")
