"""Map symbols to exchanges based on the snapshot files that list them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from candlelake.functions.evaluation import projection_barrier
from candlelake.functions.paths import FILE_EXCHANGES, UNKNOWN_EXCHANGE
from candlelake.functions.text import normalize_symbol
from candlelake.operators.cleaning import clean_bars
from candlelake.operators.snapshots import filter_history_files

# Catalog names for FILE_EXCHANGES. If several exchanges list a symbol, the last takes precedence.
EXCHANGES = ("HOSE", "HNX", "UPCOM")


def _file_priorities(files: DataFrame) -> DataFrame:
    """Return history files of known exchanges, with priority as the 1-based ``EXCHANGES`` index."""
    priority = array_position(lit(list(FILE_EXCHANGES)), col("exchange")).cast("int")
    return (
        filter_history_files(files)
        .select("file_id", priority.alias("priority"))
        .filter("priority > 0")
    )


def _exchange_from_priority(priority: Column) -> Column:
    return element_at(lit(list(EXCHANGES)), priority).alias("exchange")


def _distinct_listings(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return symbols with the priority of each file that lists them.

    A file repeats each ticker for every date, so tickers are deduplicated first.
    """
    tickers = records.select("file_id", "ticker").distinct()
    symbols = tickers.select(
        "file_id", projection_barrier(normalize_symbol("ticker").alias("symbol"))
    )
    return symbols.filter("symbol IS NOT NULL").join(_file_priorities(files), "file_id")


def symbol_exchange_map(records: DataFrame, files: DataFrame) -> DataFrame:
    """Map each symbol to one exchange. Records count as listings even if they are invalid bars."""
    return (
        _distinct_listings(records, files)
        .groupBy("symbol")
        .agg(_exchange_from_priority(F.max("priority")))
    )


def attach_exchange(df: DataFrame, exchange_map: DataFrame | None) -> DataFrame:
    """Add each row's exchange, or ``UNKNOWN`` if the symbol is unmapped or no map is given.

    The map grows with the market, so Spark decides whether to broadcast it from its runtime size.
    """
    if exchange_map is None:
        return df.withColumn("exchange", lit(UNKNOWN_EXCHANGE))
    return df.join(exchange_map, "symbol", "left").fillna(
        UNKNOWN_EXCHANGE, ["exchange"]
    )


def exchange_map_counts(records: DataFrame, files: DataFrame) -> DataFrame:
    """Count the symbols listed by and assigned to each exchange, plus an ``ALL`` total."""

    def count_symbols(
        name: str, listed_predicate: str, assigned_predicate: str
    ) -> Column:
        return struct(
            lit(name).alias("exchange"),
            count_if(expr(listed_predicate)).alias("listed"),
            count_if(expr(assigned_predicate)).alias("assigned"),
        )

    exchange_counts = [
        count_symbols(
            name, f"array_contains(seen, {priority})", f"array_max(seen) = {priority}"
        )
        for priority, name in enumerate(EXCHANGES, start=1)
    ]
    return (
        _distinct_listings(records, files)
        .groupBy("symbol")
        .agg(collect_set("priority").alias("seen"))
        .agg(
            array(*exchange_counts, count_symbols("ALL", "true", "true")).alias("rows")
        )
        .select(inline("rows"))
    )


def listing_spans(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return each symbol's trading date range per exchange, flagging the most recent exchange."""
    latest_first = Window.partitionBy("symbol").orderBy(
        desc("last_date"), desc("priority")
    )
    return (
        clean_bars(records)
        .join(_file_priorities(files), "file_id")
        .select("symbol", "priority", "date")
        .distinct()
        .groupBy("symbol", "priority")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
        )
        .select(
            "symbol",
            _exchange_from_priority(col("priority")),
            "first_date",
            "last_date",
            "days",
            count("*")
            .over(Window.partitionBy("symbol"))
            .cast("int")
            .alias("exchanges"),
            (row_number().over(latest_first) == 1).alias("is_current"),
        )
    )
