"""Snapshot file discovery, record cleaning and deduplication of bar versions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trim

from candlelake.functions import dates, paths, text
from candlelake.operators import cleaning, quality, series, snapshots
from candlelake.queries.common import (
    read_snapshot_bars,
    read_snapshot_tables,
    stored_bars,
)
from candlelake.schemas import BAR_FIELDS, BAR_KEY, BAR_VALUES, RAW_BARS
from candlelake.sources.inputs import read_input
from candlelake.sources.table import ParquetTable
from candlelake.workspace import pin_bounded, create_scratch_folder

KNOWLEDGE_CUTOFF = dt.datetime(2025, 1, 15, tzinfo=dt.UTC)

_RECORD_KEY = ("file_id", "line_no")


def _read_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "raw_bars")


def discover_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the history snapshots among the landed files, with their exchange and snapshot date."""
    return snapshots.filter_history_files(
        read_input(spark, folder, "snapshot_files")
    ).drop("landed_at")


def exchange_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the exchange from each landed file's name, including non-history files."""
    exchange = paths.exchange_from_filename("path").alias("exchange")
    return read_input(spark, folder, "snapshot_files").select(
        "file_id", "path", exchange
    )


def normalize_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw ticker with its record count and normalized symbol."""
    ticker_counts_df = (
        _read_raw_records(spark, folder)
        .groupBy("ticker")
        .agg(count("*").alias("records"))
    )
    return ticker_counts_df.withColumn("symbol", text.normalize_symbol("ticker"))


def parse_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw date string with its record count and parsed date, if valid."""
    date_counts_df = (
        _read_raw_records(spark, folder)
        .groupBy("dtyyyymmdd")
        .agg(count("*").alias("records"))
    )
    return date_counts_df.withColumn(
        "date", dates.parse_compact_date(trim("dtyyyymmdd"))
    )


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the OHLCV values of every record, valid or not. Non-numeric values become null."""
    return cleaning.parse_records(_read_raw_records(spark, folder)).select(
        *_RECORD_KEY, *BAR_VALUES
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of the records that have a non-null symbol and date."""
    parsed_df = cleaning.parse_records(_read_raw_records(spark, folder))
    return parsed_df.dropna(subset=BAR_KEY).select(*_RECORD_KEY, *BAR_KEY)


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw records into typed, valid bars, each with its source file and line number."""
    return cleaning.clean_bars(_read_raw_records(spark, folder))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected records to a quarantine table partitioned by reason and return its rows."""
    path = create_scratch_folder(spark, "quarantine")
    table = ParquetTable(
        spark, path, RAW_BARS | {"reason": "string"}, _RECORD_KEY, ("reason",)
    )
    table.write(cleaning.find_rejected_records(_read_raw_records(spark, folder)))
    return table.read()


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the overlapping snapshots, keeping the latest bar for each symbol and date."""
    records_df, files_df = read_snapshot_tables(spark, folder)
    latest_df = snapshots.deduplicate_records(
        records_df, snapshots.rank_history_files(files_df)
    )
    return pin_bounded(latest_df.select(*BAR_FIELDS, *_RECORD_KEY, "versions"))


def withdrawn_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars missing from newer snapshots, which the lake retains because it never deletes."""
    return snapshots.find_withdrawn_bars(*read_snapshot_tables(spark, folder))


def ingest_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report input, valid and loaded row counts and date validity for each history file."""
    records_df, files_df = read_snapshot_tables(spark, folder)
    history_files_df = snapshots.filter_history_files(files_df).select(
        "file_id", "path", "exchange"
    )
    latest_df = snapshots.deduplicate_records(
        records_df, snapshots.rank_history_files(files_df)
    )
    input_counts_df = snapshots.count_records(
        cleaning.parse_records(records_df), "file_id"
    )
    output_counts_df = latest_df.groupBy("symbol", "file_id").count()
    return snapshots.build_file_status(
        history_files_df, input_counts_df, output_counts_df, "file_id"
    )


def ingest_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files and the input, valid and loaded rows for each exchange."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("rows_in", "rows_clean", "rows_out")
    ]
    by_exchange = ingest_file_status(spark, folder).groupBy("exchange")
    return by_exchange.agg(count("*").alias("files"), *sum_exprs)


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find every correction that a later record made to an earlier version of a bar."""
    return snapshots.find_bar_revisions(
        snapshots.bar_versions(*read_snapshot_tables(spark, folder))
    )


def bars_as_known_at(
    spark: SparkSession, folder: str, cutoff: dt.datetime = KNOWLEDGE_CUTOFF
) -> DataFrame:
    """Return point-in-time bars as of ``cutoff``, to avoid look-ahead bias from corrections."""
    return snapshots.bars_as_known_at(*read_snapshot_tables(spark, folder), cutoff)


def price_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbols restated by the snapshots (e.g. after a split), with the adjustment factor."""
    records_df, files_df = read_snapshot_tables(spark, folder)
    latest_df = snapshots.deduplicate_records(
        records_df, snapshots.rank_history_files(files_df)
    )
    return quality.detect_price_adjustments(stored_bars(spark, folder), latest_df)


def approx_snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct symbol and bar counts per year, to size a load before running it."""
    return snapshots.estimate_coverage(clean_bars(spark, folder))


def filter_min_history(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the snapshot bars to symbols that have enough history to be published."""
    series_df = series.as_series(read_snapshot_bars(spark, folder).select(*BAR_FIELDS))
    return series.filter_min_history(series_df).select(*BAR_FIELDS)
