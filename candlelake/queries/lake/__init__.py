"""Queries that build, merge into, partition, read and audit the lake."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlelake.functions.paths import partition_value
from candlelake.operators import keyed, quality, series
from candlelake.operators.cleaning import clean_bars
from candlelake.plans import ingest, layouts
from candlelake.plans.indexing import scan_readable_bars
from candlelake.plans.lake import (
    Lake,
    bar_table,
    estimate_bucket_count,
    merging,
    with_origin,
)
from candlelake.queries.common import (
    read_snapshot_bars,
    read_snapshot_tables,
    stored_bars,
)
from candlelake.schemas import BAR_FIELDS, BAR_KEY, STORED_BARS
from candlelake.session import bounded_tasks
from candlelake.sources import landing
from candlelake.sources.inputs import read_input
from candlelake.workspace import pin, create_scratch_folder, spilled


def ingest_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the snapshots, as a folder of CSV files, into a new lake and return its bars."""
    landing_dir = create_scratch_folder(spark, "landing")
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    file_mapping_df = landing.restore_snapshot_files(
        *read_snapshot_tables(spark, folder), landing_dir
    )
    ingest.ingest_folder(landing_dir, lake, names=file_mapping_df)
    return lake.enriched.read()


def _build_lake_from_archives(
    spark: SparkSession, folder: str, keep_extras: bool
) -> Lake:
    landing_dir = create_scratch_folder(spark, "landing")
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    file_mapping_df = landing.restore_archives(
        read_input(spark, folder, "archives"), landing_dir
    )
    ingest.ingest_archives(
        landing_dir, lake, keep_extras=keep_extras, names=file_mapping_df
    )
    return lake


def ingest_zip_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archives, as a folder of ZIP files, into a new lake and return its bars."""
    return _build_lake_from_archives(spark, folder, keep_extras=False).enriched.read()


def ingest_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archives and return the extra CSV columns for the lake's bars."""
    return _build_lake_from_archives(spark, folder, keep_extras=True).extra_columns()


def merge_snapshots_into_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a lake with the stored bars, merge the snapshots into it and return its bars."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    lake.merge(stored_bars(spark, folder))
    lake.merge(read_snapshot_bars(spark, folder), whole_files=True)
    return lake.enriched.read()


def upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the snapshots into a table of the stored bars and return each bar with its outcome."""
    with bounded_tasks(spark), spilled(
        spark, with_origin(stored_bars(spark, folder))
    ) as existing_df:
        table = bar_table(
            spark,
            create_scratch_folder(spark, "bars"),
            buckets=estimate_bucket_count(existing_df) or 1,
        )
        table.write(existing_df)
    with merging(table, read_snapshot_bars(spark, folder), whole_files=True) as merge:
        changes_df = series.repartition_by_symbol(
            merge.changed.select(*BAR_KEY, "outcome")
        )
        source_keys_df = series.repartition_by_symbol(merge.offered.select(*BAR_KEY))
        outcomes_df = source_keys_df.join(changes_df, list(BAR_KEY), "left").fillna(
            "unchanged", ["outcome"]
        )
        merged_df = series.repartition_by_symbol(table.read()).join(
            outcomes_df, list(BAR_KEY), "left"
        )
        return pin(merged_df.select(*BAR_FIELDS, "outcome").fillna("kept", ["outcome"]))


def union_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Union all stored and incoming versions of every bar, keeping their lineage columns."""
    stored_df = series.with_year(read_input(spark, folder, "stored_bars"))
    return keyed.union_all(stored_df, clean_bars(read_input(spark, folder, "raw_bars")))


def write_bars_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write one file per symbol and year, then read back and summarize each partition."""
    table = layouts.publish_by_symbol(
        stored_bars(spark, folder), create_scratch_folder(spark, "symbols")
    )
    return layouts.describe_partitions(table)


def compact_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the stored rows from symbol-year partitions into yearly files and return them."""
    source_dir = create_scratch_folder(spark, "symbols")
    layouts.append_by_symbol(derive_year(spark, folder), source_dir)
    return layouts.compact(
        spark, source_dir, create_scratch_folder(spark, "compacted")
    ).read()


def scan_lake_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored rows to a lake and scan them back, with the year from each file's path."""
    table = bar_table(spark, create_scratch_folder(spark, "bars"), STORED_BARS, "year")
    table.write(derive_year(spark, folder))
    path_year = partition_value("file", "year").cast("int").alias("path_year")
    return scan_readable_bars(spark, table.path).select(*BAR_FIELDS, path_year)


def derive_year(spark: SparkSession, folder: str) -> DataFrame:
    """Add the year partition column to the stored rows."""
    return series.with_year(read_input(spark, folder, "stored_bars"))


def filter_valid_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored rows with a positive close and non-negative volume, including duplicates."""
    return series.keep_valid_bars(read_input(spark, folder, "stored_bars"))


def filter_date_range(
    spark: SparkSession,
    folder: str,
    start: dt.date | None = dt.date(2020, 1, 1),
    end: dt.date | None = dt.date(2024, 6, 30),
) -> DataFrame:
    """Return all symbols' bars in an inclusive date range. Both bounds are optional."""
    return series.filter_date_range(
        series.with_year(stored_bars(spark, folder)), start, end
    )


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and suspensions in each symbol's history, which indicators silently skip."""
    return quality.missing_trading_days(stored_bars(spark, folder))


def aligned_price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Align every series to the trading calendar, forward-filling the close across gaps."""
    return quality.build_aligned_panel(stored_bars(spark, folder))


def bar_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows with missing values, invalid ranges, later duplicates or price jumps."""
    return quality.audit_bars(read_input(spark, folder, "stored_bars"))
