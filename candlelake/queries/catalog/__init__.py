"""Queries for the symbol-to-exchange map and the symbol catalog."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import catalog, exchanges, keyed
from candlelake.operators.series import with_year
from candlelake.plans.indexing import index_table, refresh_index
from candlelake.plans.lake import bar_table
from candlelake.queries.common import (
    RUN_TIME,
    read_exchange_map,
    read_snapshot_tables,
    stored_bars,
)
from candlelake.schemas import INDEX_KEY, STORED_BARS
from candlelake.sources.inputs import read_input, read_inputs
from candlelake.workspace import pin, create_scratch_folder


def symbol_exchange_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each symbol to its exchange, based on the snapshot files that list it."""
    return read_exchange_map(spark, folder)


def exchange_map_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the symbols listed in each exchange's files and those finally mapped to it."""
    return exchanges.exchange_map_counts(*read_snapshot_tables(spark, folder))


def exchange_listing_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's trading period per exchange, showing transfers that the map omits."""
    return exchanges.listing_spans(*read_snapshot_tables(spark, folder))


def attach_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored bar with its symbol's exchange."""
    return exchanges.attach_exchange(
        stored_bars(spark, folder), read_exchange_map(spark, folder)
    )


def build_symbol_index(
    spark: SparkSession, folder: str, as_of: dt.datetime = RUN_TIME
) -> DataFrame:
    """Build a new catalog from the stored rows, with one entry per symbol and year."""
    statistics = catalog.compute_yearly_statistics(
        read_input(spark, folder, "stored_bars")
    )
    return catalog.build_index(statistics, read_exchange_map(spark, folder), as_of)


def upsert_symbol_index(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the catalog after upserting the rebuilt entries, without writing anything."""
    index = read_input(spark, folder, "symbol_index")
    return keyed.upsert(index, pin(build_symbol_index(spark, folder)), INDEX_KEY)


def refresh_symbol_index(
    spark: SparkSession, folder: str, as_of: dt.datetime = RUN_TIME
) -> DataFrame:
    """Refresh a scratch copy of the catalog from a lake of the stored rows and return it."""
    lake = bar_table(spark, create_scratch_folder(spark, "bars"), STORED_BARS, "year")
    lake.write(with_year(read_input(spark, folder, "stored_bars")))
    index = index_table(spark, create_scratch_folder(spark, "index"))
    index.write(read_input(spark, folder, "symbol_index"))
    refresh_index(lake.path, index, read_exchange_map(spark, folder), as_of)
    return index.read()


def list_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    """List the catalog's exchanges with their entry and symbol counts."""
    return catalog.list_exchanges(read_input(spark, folder, "symbol_index"))


def exchange_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rank exchanges by catalog entry count, largest first."""
    distribution = catalog.exchange_distribution(
        read_input(spark, folder, "symbol_index")
    )
    return distribution.select("position", "exchange", "entries")


def index_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the catalog's size and date coverage, overall and per exchange."""
    return catalog.index_summary(read_input(spark, folder, "symbol_index"))


def index_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the catalog with stored rows to find current, stale, missing and orphaned entries."""
    return catalog.detect_index_drift(
        *read_inputs(spark, folder, "symbol_index", "stored_bars")
    )
