"""Input readers and default parameters shared across queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators.enrichment import enrich
from candlelake.operators.exchanges import symbol_exchange_map
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.series import as_series, current_bars
from candlelake.operators.snapshots import rank_history_files, deduplicate_records
from candlelake.sources.inputs import read_input, read_inputs

# Queries use a fixed run time instead of the system clock to keep results deterministic.
RUN_TIME = dt.datetime(2025, 3, 15, tzinfo=dt.UTC)


def read_snapshot_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the raw records and the table of their source files."""
    return read_inputs(spark, folder, "raw_bars", "snapshot_files")


def read_snapshot_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of every bar in the snapshots, with its lineage."""
    records, files = read_snapshot_tables(spark, folder)
    ranked_files = rank_history_files(files)
    return skew_safe_join(
        deduplicate_records(records, ranked_files),
        ranked_files.drop("position"),
        "file_id",
    )


def read_exchange_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symbol-to-exchange map derived from the snapshots."""
    return symbol_exchange_map(*read_snapshot_tables(spark, folder))


def stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of every stored bar."""
    return current_bars(read_input(spark, folder, "stored_bars"))


def read_stored_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bars as time series."""
    return as_series(stored_bars(spark, folder))


def read_enriched_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bars enriched with all indicators."""
    return enrich(stored_bars(spark, folder))
