"""Daily market totals that stay correct when snapshots contain duplicate or corrected bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from candlelake.operators.snapshots import bar_versions, get_latest_bars
from candlelake.plans.lake import bar_table, merging
from candlelake.schemas import Columns
from candlelake.sources.table import DEFAULT_BUCKETS, ParquetTable
from candlelake.streaming.runner import for_each_batch

TOTALS: Columns = {
    "date": "date",
    "symbols": "bigint",
    "up_bars": "bigint",
    "down_bars": "bigint",
    "volume": "double",
    "turnover": "double",
}


class TotalsTables:
    """Tables under one path: deduplicated ``bars``, subtotals per symbol bucket, and ``totals``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        columns, key = TOTALS | {"year": "int"}, ("date",)
        self.bars = bar_table(
            spark, f"{path}/bars", layout="year_bucket", buckets=buckets
        )
        self.totals = ParquetTable(
            spark, f"{path}/totals", columns, key, ("year",), buckets=1
        )
        self._parts = ParquetTable(
            spark,
            f"{path}/parts",
            columns | {"part": "int"},
            ("part", *key),
            ("year",),
            buckets=1,
        )

    def add_up(self, bars: DataFrame) -> None:
        """Recompute subtotals from complete bar partitions, then totals for the affected years."""
        subtotals = bars.groupBy(
            "year", "date", self.bars.bucket_of("symbol").alias("part")
        ).agg(
            expr("count(*) AS symbols"),
            expr("count_if(close > open) AS up_bars"),
            expr("count_if(close < open) AS down_bars"),
            expr("sum(volume) AS volume"),
            expr("sum(close * volume) AS turnover"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in TOTALS if name != "date"]
        self._parts.upsert(
            subtotals,
            then=lambda df: self.totals.write(
                df.groupBy("year", "date").agg(*sum_exprs)
            ),
        )


def track_totals(
    records: DataFrame,
    checkpoint: str,
    files: DataFrame,
    tables: TotalsTables,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily totals from a stream of raw records.

    Any bar may still be corrected, so the state is the full table of deduplicated bars, which
    belongs in storage rather than in executor state stores. Partitions changed by a micro-batch
    are fully re-aggregated, so corrections replace earlier versions and errors do not accumulate.
    """

    def rebuild_totals() -> None:
        tables.add_up(tables.bars.read())

    def update_totals(batch_df: DataFrame) -> None:
        with merging(
            tables.bars,
            get_latest_bars(bar_versions(batch_df, files)),
            repair=rebuild_totals,
        ) as merge:
            tables.add_up(tables.bars.partitions_of(merge.changed))

    return for_each_batch(records, update_totals, checkpoint, every)
