"""Build and report on the symbol catalog, which has one entry per symbol and year of stored bars."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    struct,
    year,
)

from candlelake.functions.labels import first_matching_label
from candlelake.functions.paths import partition_path
from candlelake.operators.exchanges import attach_exchange
from candlelake.operators.keyed import union_all
from candlelake.operators.series import with_year
from candlelake.schemas import INDEX_KEY, SYMBOL_INDEX

STATISTICS_COLUMNS = ("first_date", "last_date", "record_count")


def compute_yearly_statistics(bars: DataFrame) -> DataFrame:
    """Compute the date range and row count per symbol and year, keyed like the catalog.

    All rows are counted, including duplicates.
    """
    return (
        with_year(bars)
        .groupBy("symbol", "year")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("record_count"),
        )
        .select(
            "symbol",
            partition_path("symbol", "year").alias("file_path"),
            *STATISTICS_COLUMNS,
        )
    )


def merge_partial_statistics(partial_statistics: DataFrame) -> DataFrame:
    """Merge partial (e.g. per-file) ``compute_yearly_statistics`` results by symbol and year."""
    file_path = partition_path("symbol", year("first_date")).alias("file_path")
    return partial_statistics.groupBy("symbol", file_path).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("record_count").alias("record_count"),
    )


def build_index(
    statistics: DataFrame, exchange_map: DataFrame | None, as_of: dt.datetime
) -> DataFrame:
    """Build catalog entries from yearly ``statistics``, with ``as_of`` as the ingestion time."""
    return (
        attach_exchange(statistics, exchange_map)
        .withColumns(
            {"member_name": expr("string(NULL)"), "last_ingested_at": lit(as_of)}
        )
        .select(*SYMBOL_INDEX)
    )


def detect_index_drift(index: DataFrame, bars: DataFrame) -> DataFrame:
    """Classify each symbol-year as ``current``, ``stale``, ``unindexed`` or ``vanished``."""
    statistics_col = struct(*STATISTICS_COLUMNS)
    indexed_df = index.select(*INDEX_KEY, statistics_col.alias("indexed"))
    stored_df = compute_yearly_statistics(bars).select(
        *INDEX_KEY, statistics_col.alias("stored")
    )
    state_conditions = {
        "unindexed": "indexed IS NULL",
        "vanished": "stored IS NULL",
        "current": "indexed = stored",
        "stale": "true",
    }
    return indexed_df.join(stored_df, list(INDEX_KEY), "full").select(
        *INDEX_KEY,
        first_matching_label(state_conditions).alias("state"),
        col("indexed.record_count").alias("indexed_rows"),
        col("stored.record_count").alias("stored_rows"),
    )


def _coverage_aggregates() -> list[Column]:
    return [
        count("*").alias("entries"),
        count_distinct("symbol").alias("symbols"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def _rank_exchanges(index: DataFrame, *order_by: Column | str) -> DataFrame:
    """Aggregate coverage per stored exchange label and rank the labels by ``order_by``.

    The window runs in a single partition, but only sorts one row for each of the few labels.
    """
    coverage_df = index.groupBy("exchange").agg(*_coverage_aggregates())
    return coverage_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def exchange_distribution(index: DataFrame) -> DataFrame:
    """Return entries, symbols and date range per exchange, ranked by descending entry count."""
    return _rank_exchanges(index, desc("entries"), "exchange")


def index_summary(index: DataFrame) -> DataFrame:
    """Return the exchange distribution plus a catalog-wide total row at position 0."""
    total_df = index.agg(lit(0).alias("position"), *_coverage_aggregates())
    return union_all(exchange_distribution(index), total_df)


def list_exchanges(index: DataFrame) -> DataFrame:
    """List exchanges by name. ``symbol_count`` counts entries, i.e. each symbol once per year."""
    return _rank_exchanges(index, "exchange").selectExpr(
        "position",
        "coalesce(nullif(exchange, ''), 'Unknown') AS exchange",
        "entries AS symbol_count",
        "symbols AS distinct_symbols",
    )
