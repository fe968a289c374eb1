"""Streaming table of each symbol's latest price and daily return."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    inline,
    least,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from candlelake.functions.evaluation import projection_barrier
from candlelake.operators.joins import broadcast_if_small
from candlelake.operators.keyed import keep_last
from candlelake.operators.ranking import top_n_per_group
from candlelake.operators.snapshots import VERSION_ORDER, bar_versions
from candlelake.schemas import BAR_KEY, RECORD_LINEAGE, Columns, to_ddl
from candlelake.sources.table import ParquetTable
from candlelake.streaming.runner import for_each_batch
from candlelake.workspace import Materializer, temporary_pins

QUOTES: Columns = {
    "symbol": "string",
    "date": "date",
    "close": "double",
    "volume": "double",
    "previous_date": "date",
    "previous_close": "double",
    "daily_return": "double",
}

_VERSION_COLUMNS: Columns = {name: RECORD_LINEAGE[name] for name in VERSION_ORDER}
_RECENT_BAR_COLUMNS: Columns = {
    "date": "date",
    "close": "double",
    "volume": "double",
} | _VERSION_COLUMNS


def get_quote_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the quote table. ``recent`` holds each quote's two source bars and their lineage."""
    columns = QUOTES | {"recent": f"array<struct<{to_ddl(_RECENT_BAR_COLUMNS)}>>"}
    return ParquetTable(spark, path, columns, ("symbol",))


def _get_recent_versions(versions: DataFrame, hold: Materializer) -> DataFrame:
    """Prune most older history while keeping all versions of each symbol's two latest dates.

    A symbol's latest even and latest odd epoch days are distinct dates, so any date before both
    cannot be among its latest two. If either is missing, all its dates are kept. This aggregation
    needs one row of memory per symbol, whereas ranking the dates would sort each task's input.
    """
    latest_by_parity = [
        expr(
            f"coalesce(max(date) FILTER (WHERE pmod(unix_date(date), 2) = {parity}), min(date))"
        )
        for parity in (0, 1)
    ]
    cutoffs = hold(
        versions.groupBy("symbol").agg(least(*latest_by_parity).alias("since"))
    )
    joined_df = versions.join(broadcast_if_small(cutoffs, cutoffs.count()), "symbol")
    # Spark splits a skewed join partition only if no downstream step relies on the partitioning.
    return joined_df.filter("date >= since").select(
        projection_barrier("symbol", *_RECENT_BAR_COLUMNS)
    )


def _get_last_two_bars(versions: DataFrame) -> DataFrame:
    bars = keep_last(
        versions.select("symbol", *_RECENT_BAR_COLUMNS), BAR_KEY, VERSION_ORDER
    )
    return top_n_per_group(bars, ["symbol"], [desc("date")], 2).drop("position")


def _build_quotes(bars: DataFrame) -> DataFrame:
    recent_bars = sort_array(collect_list(struct(*_RECENT_BAR_COLUMNS)), asc=False)
    return (
        bars.groupBy("symbol")
        .agg(recent_bars.alias("recent"))
        .selectExpr(
            "symbol",
            "recent[0].date AS date",
            "recent[0].close AS close",
            "recent[0].volume AS volume",
            "get(recent, 1).date AS previous_date",
            "get(recent, 1).close AS previous_close",
            "recent[0].close / get(recent, 1).close - 1 AS daily_return",
            "recent",
        )
    )


def track_quotes(
    records: DataFrame,
    checkpoint: str,
    files: DataFrame,
    quotes: ParquetTable,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``quotes`` from a stream of raw records.

    Bars are never deleted, so a date that drops out of a symbol's latest two cannot re-enter.
    Those two bars are therefore the only state required.
    """

    def upsert_quotes(batch_df: DataFrame) -> None:
        quotes.recover()
        with temporary_pins(quotes.spark) as materialize:
            new_bars = materialize(
                _get_last_two_bars(
                    _get_recent_versions(bar_versions(batch_df, files), materialize)
                )
            )
            existing_quotes = quotes.read_or_empty().join(
                new_bars, "symbol", "left_semi"
            )
            candidates = existing_quotes.select("symbol", inline("recent")).unionByName(
                new_bars
            )
            quotes.upsert(_build_quotes(_get_last_two_bars(candidates)))

    return for_each_batch(records, upsert_quotes, checkpoint, every)
