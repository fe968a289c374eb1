"""Lake tables: plain bars as the source of truth, and enriched bars derived from them."""

import datetime as dt
import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    posexplode,
    struct,
)

from candlelake.operators import confirmations
from candlelake.operators.confirmations import CONFIRMATIONS, SOURCE, SYMBOL_YEAR
from candlelake.operators.enrichment import (
    MAX_WINDOW_BARS,
    RECURSIVE_INDICATORS,
    enrich,
)
from candlelake.operators.joins import BROADCAST_ROWS
from candlelake.operators.keyed import union_all
from candlelake.operators.series import (
    MIN_HISTORY_BARS,
    repartition_by_symbol,
    with_year,
)
from candlelake.operators.snapshots import detect_bar_changes
from candlelake.schemas import (
    BAR_KEY,
    BARS,
    ENRICHED_BARS,
    FILE_LINEAGE,
    RECORD_LINEAGE,
    Columns,
)
from candlelake.session import bounded_tasks
from candlelake.sources.table import BUCKET_COLUMN, DEFAULT_BUCKETS, ParquetTable
from candlelake.workspace import SharedPath, spilled, temporary_pins

LAYOUTS = {
    # A few large files, sorted by symbol so that readers can skip most of the data.
    "year": ("year",),
    # As above, but correcting one symbol rewrites only its bucket in each year.
    "year_bucket": ("year", BUCKET_COLUMN),
    # One small file per symbol and year, for readers that open a symbol's folder directly.
    "symbol_year": ("symbol", "year"),
}
DEFAULT_LAYOUT = "year_bucket"

# One year of data for this many symbols is two million bars, or about 400 MB with indicators.
SYMBOLS_PER_BUCKET = 8192

EXTRAS_COLUMNS: Columns = {
    "symbol": "string",
    "date": "date",
    "extras": "array<struct<name: string, value: string>>",
}


def bar_table(
    spark: SparkSession,
    path: str,
    columns: Columns = BARS | RECORD_LINEAGE,
    layout: str = DEFAULT_LAYOUT,
    buckets: int = DEFAULT_BUCKETS,
) -> ParquetTable:
    """Return a bar table. The default schema is plain bars with lineage columns."""
    return ParquetTable(
        spark, path, columns | {"year": "int"}, BAR_KEY, LAYOUTS[layout], buckets
    )


def with_origin(bars: DataFrame, columns: Columns = BARS | RECORD_LINEAGE) -> DataFrame:
    """Conform deduplicated bars to a schema with lineage columns.

    Missing lineage columns are filled with null, which sorts as oldest.
    """
    null_lineage = {
        name: lit(None).cast(RECORD_LINEAGE[name])
        for name in RECORD_LINEAGE
        if name not in bars.columns
    }
    return with_year(bars).withColumns(null_lineage).select(*columns)


def estimate_bucket_count(bars: DataFrame) -> int:
    """Estimate the bucket count from the number of distinct symbols, regardless of history length."""
    return math.ceil(
        bars.agg(approx_count_distinct("symbol")).first()[0] / SYMBOLS_PER_BUCKET
    )


def confirmation_table(table: ParquetTable) -> ParquetTable:
    """Return the append-only table of files that redelivered symbol-years stored in ``table``."""
    return ParquetTable(
        table.spark, f"{table.path}/_confirmations", CONFIRMATIONS, SYMBOL_YEAR, ()
    )


def min_snapshot_date() -> Column:
    """Return the minimum ``snapshot_date``, treating null as the earliest value."""
    return F.min(struct("snapshot_date"))["snapshot_date"]


def read_confirmations_since(
    table: ParquetTable, min_date: dt.date | None = None
) -> DataFrame:
    """Read the confirmations that can take precedence over a snapshot dated ``min_date``.

    A snapshot newer than every confirmation reads no rows.
    """
    confirmed = confirmation_table(table).read_or_empty()
    return (
        confirmed
        if min_date is None
        else confirmed.filter(col("snapshot_date") >= min_date)
    )


class MergeResult(NamedTuple):
    """The incoming bars (``offered``) and the ``changed`` subset with its ``outcome`` column."""

    offered: DataFrame
    changed: DataFrame
    has_changes: bool


def _build_upserted_partitions(table: ParquetTable, bars: DataFrame) -> DataFrame:
    """Return the rows of the affected partitions after upserting ``bars``.

    A single shuffle serves both to deduplicate the rows and to distribute them for writing.
    """
    sides = enumerate((table.partitions_of(bars), bars))
    combined = union_all(*(df.withColumn("_side", lit(side)) for side, df in sides))
    next_date = lead("date").over(Window.partitionBy("symbol").orderBy("date", "_side"))
    return (
        combined.repartition(table.tasks(combined.count()), "symbol")
        .withColumn("_replaced", (next_date == col("date")) & isnotnull("symbol"))
        .filter("_replaced IS NOT TRUE")
        .select(*table.columns)
    )


@contextmanager
def merging(
    table: ParquetTable,
    bars: DataFrame,
    whole_files: bool = False,
    repair: Callable[[], None] = lambda: None,
    keep_lines: bool = False,
) -> Iterator[MergeResult]:
    """Upsert deduplicated bars into a table, keeping the version with the newer lineage.

    Only symbol-years whose digests differ are compared row by row, and only partitions with an
    ``inserted`` or ``updated`` bar are rewritten. Update dependent tables inside the ``with``
    block; if it is interrupted, the next merge calls ``repair`` first.

    Set ``whole_files`` if the bars come from fully read files. A file then supersedes any earlier
    load of itself even if its lines have moved, so line numbers of unchanged, redelivered bars are
    not recorded unless ``keep_lines`` is set.
    """
    bars = with_origin(bars, table.columns)
    order_by = [*(FILE_LINEAGE if whole_files else RECORD_LINEAGE)]
    if not table.exists():
        table.write(bars.limit(0))
    table.recover(repair)
    with bounded_tasks(table.spark), temporary_pins(table.spark) as pin:
        # Co-locate each symbol's bars so that yearly digests need no further shuffle.
        incoming = pin(repartition_by_symbol(bars).sortWithinPartitions(*BAR_KEY))
        stored = table.partitions_of(incoming)
        year_comparison = pin(
            confirmations.compare_years(incoming, stored, keep_lines or not whole_files)
        )
        diff_count, affected_years, has_confirmations, min_date = year_comparison.agg(
            count_if("differs"),
            expr("collect_set(year) FILTER (WHERE differs)"),
            bool_or("confirms"),
            min_snapshot_date(),
        ).first()
        old, new = (
            df.filter(col("year").isin(affected_years)) for df in (stored, incoming)
        )
        # Identical symbol-years produce no changes, but filtering them out is not worth a shuffle.
        if diff_count <= BROADCAST_ROWS:
            diff_keys = broadcast(
                year_comparison.filter("differs").select(*SYMBOL_YEAR)
            )
            old, new = (
                df.join(diff_keys, [*SYMBOL_YEAR], "left_semi") for df in (old, new)
            )
        confirmed = read_confirmations_since(table, min_date)
        candidate_changes = detect_bar_changes(
            repartition_by_symbol(old), repartition_by_symbol(new), order_by
        )
        changed = pin(
            confirmations.not_outdated(candidate_changes, confirmed, order_by)
        )
        has_changes = not changed.isEmpty()
        upsert_rows = changed.drop("outcome")
        upserted_partitions = (
            _build_upserted_partitions(table, upsert_rows) if has_changes else None
        )
        with (
            table.rewriting(upserted_partitions, shuffle=False)
            if has_changes
            else nullcontext()
        ):
            yield MergeResult(incoming, changed, has_changes)
        if has_confirmations:
            new_confirmations = year_comparison.filter("confirms").join(
                confirmed, [*SYMBOL_YEAR, "digest"], "left_anti"
            )
            if not new_confirmations.isEmpty():
                new_confirmations = new_confirmations.select(*CONFIRMATIONS)
                new_confirmations.write.parquet(
                    confirmation_table(table).path, mode="append"
                )


def write_enriched(
    table: ParquetTable, bars: DataFrame, estimated_rows: int = 0
) -> None:
    """Compute indicators for deduplicated bars and write the result to ``table``.

    ``estimated_rows`` determines the task count. The same tasks compute and write the wide rows,
    which avoids shuffling them.
    """
    with bounded_tasks(table.spark):
        table.write(enrich(bars, tasks=table.tasks(estimated_rows)), shuffle=False)


class Lake:
    """A folder containing the ``plain``, ``enriched`` and optional ``extras`` tables.

    ``plain`` holds the latest version of every bar with its lineage, including short series.
    ``enriched`` holds series of at least 20 bars with their indicators, and can always be rebuilt
    from ``plain``. ``extras`` holds additional CSV columns from loads that keep them. The first
    load sets the layout and the number of ``buckets``, by default based on its symbol count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self._root = SharedPath(spark, path)
        self.layout = layout or DEFAULT_LAYOUT
        self.buckets = buckets
        self._adopt_stored_layout()
        if layout not in (None, self.layout):
            raise ValueError(f"The lake in {path} has the layout {self.layout!r}.")

    def _adopt_stored_layout(self) -> None:
        for child in self._root.children():
            if marker_match := re.search(
                r"/_(?:PLANNED|LAYOUT)\.(\w+)\.(\d+)$", str(child)
            ):
                self.layout, self.buckets = marker_match[1], int(marker_match[2])

    def _marker(self, kind: str) -> SharedPath:
        return self._root / f"_{kind}.{self.layout}.{self.buckets}"

    def table(self, name: str, columns: Columns) -> ParquetTable:
        """Return a bar table under the lake's folder, using the lake's layout."""
        return bar_table(
            self.spark, f"{self.path}/{name}", columns, self.layout, self.buckets or 1
        )

    @property
    def plain(self) -> ParquetTable:
        return self.table("plain", BARS | RECORD_LINEAGE)

    @property
    def enriched(self) -> ParquetTable:
        return self.table("enriched", ENRICHED_BARS)

    @property
    def extras(self) -> ParquetTable:
        return self.table("extras", EXTRAS_COLUMNS | RECORD_LINEAGE)

    def merge(self, bars: DataFrame, whole_files: bool = False) -> None:
        """Upsert deduplicated bars and recompute the affected indicators.

        A bar replaces the stored one unless its lineage is older, and nothing is ever deleted, so
        files can be merged in any order and retried after an interruption. See ``merging``.
        """
        self._adopt_stored_layout()
        if not self._marker("LAYOUT").exists():
            self._load_first(bars)
            return
        with merging(self.plain, bars, whole_files, repair=self.rebuild) as result:
            if result.has_changes:
                series = self.plain.rows_of(result.changed, exact=False)
                with spilled(
                    self.spark, self._stale_years(result.changed, series)
                ) as stale:
                    self._refresh(stale, series)

    def _load_first(self, bars: DataFrame) -> None:
        """Initialize both tables. An empty load creates them without committing to a layout."""
        with bounded_tasks(self.spark), spilled(
            self.spark, with_origin(bars)
        ) as initial_bars:
            if estimated_buckets := estimate_bucket_count(initial_bars):
                self.buckets = self.buckets or estimated_buckets
                self._marker("PLANNED").touch()
            self.plain.write(initial_bars)
            write_enriched(
                self.enriched, initial_bars.select(*BARS), initial_bars.count()
            )
        if estimated_buckets:
            self._marker("LAYOUT").touch()

    def rebuild(self) -> None:
        """Recompute all indicators from the plain bars."""
        bars = self.plain.read().select(*BARS)
        write_enriched(self.enriched, bars, bars.count())

    def extra_columns(self) -> DataFrame:
        """Return one row for each extra column in each enriched bar's source record."""
        extras, plain = (
            confirmations.with_latest_origin(
                table.read(), read_confirmations_since(table)
            )
            for table in (self.extras, self.plain)
        )
        version_key = [*BAR_KEY, struct(*SOURCE).alias("source")]
        record_key = ("archive_id", "member_no", "line_no")
        fields = (
            extras.select(
                *version_key, *record_key, posexplode("extras").alias("at", "extra")
            )
            .join(plain.select(*version_key), [*BAR_KEY, "source"], "left_semi")
            .join(
                self.enriched.read().select("symbol").distinct(), "symbol", "left_semi"
            )
        )
        extra_exprs = (
            "at + 1 AS position",
            "extra.name AS name",
            "nullif(extra.value, '') AS value",
        )
        return fields.selectExpr(*BAR_KEY, *extra_exprs, *record_key)

    @staticmethod
    def _stale_years(changed: DataFrame, series: DataFrame) -> DataFrame:
        """Return each symbol's ``years`` whose enriched bars are stale or missing after a merge.

        Indicators only look back, so years before a symbol's first change are unaffected, unless
        the series has just reached the minimum history length. ``skipped`` counts the bars through
        the year ``skipped_to``, which precede the lookback window of every stale bar.
        """
        change_summary = changed.groupBy("symbol").agg(
            expr("min(year) AS since"), expr("count_if(outcome = 'inserted') AS added")
        )
        year_window = Window.partitionBy("symbol").orderBy("year")
        following_years = year_window.rowsBetween(1, Window.unboundedFollowing)
        is_skipped = (
            expr("sum(if(year < since, count, 0))").over(following_years)
            >= MAX_WINDOW_BARS
        )
        is_stale = f"year >= since OR bars - added < {MIN_HISTORY_BARS}"
        return (
            series.groupBy("symbol", "year")
            .count()
            .join(change_summary, "symbol")
            .withColumn("is_skipped", is_skipped)
            .groupBy("symbol", "since", "added")
            .agg(
                expr("sum(count) AS bars"),
                expr("collect_list(year) AS years"),
                expr("sum(if(is_skipped, count, 0)) AS skipped"),
                expr("max(if(is_skipped, year, NULL)) AS skipped_to"),
            )
            .filter(col("bars") >= MIN_HISTORY_BARS)
            .withColumn("years", expr(f"filter(years, year -> {is_stale})"))
            .select("symbol", "years", "skipped", "skipped_to")
        )

    def _resumed(self, stale: DataFrame, series: DataFrame) -> DataFrame:
        """Return the bars after ``skipped_to``, with the state ``enrich`` needs to resume there."""
        skipped_to = col("skipped_to")
        cutoff_years = {
            year for (year,) in stale.select(skipped_to).distinct().collect()
        }
        cutoff_year_bars = self.enriched.buckets_of(stale).filter(
            col("year").isin(cutoff_years - {None})
        )
        indicator_state = (
            cutoff_year_bars.join(
                stale.select("symbol", skipped_to.alias("year")), [*SYMBOL_YEAR]
            )
            .groupBy("symbol")
            .agg(
                *(
                    max_by(name, "date").alias(f"last_{name}")
                    for name in RECURSIVE_INDICATORS
                )
            )
        )
        if cutoff_years and None not in cutoff_years:
            series = series.filter(col("year") > min(cutoff_years))
        bars = series.join(stale.join(indicator_state, "symbol", "left"), "symbol")
        return bars.filter(skipped_to.isNull() | (col("year") > skipped_to)).drop(
            "skipped_to"
        )

    def _refresh(self, stale: DataFrame, series: DataFrame) -> None:
        """Rewrite the enriched partitions that contain stale years.

        If they hold most of the bars in their buckets, recompute them in full, which shuffles only
        plain bars. Otherwise, recompute the stale series incrementally and copy the other rows.
        """
        symbol_years = stale.selectExpr("symbol", "explode(years) AS year")
        bars = self.plain.buckets_of(stale).select(*BARS)
        if (row_count := bars.count()) < 2 * self.plain.partitions_of(
            symbol_years
        ).count():
            enriched_buckets = enrich(bars, tasks=self.enriched.tasks(row_count))
            self.enriched.write(
                self.enriched.in_partitions_of(enriched_buckets, symbol_years),
                shuffle=False,
            )
            return
        is_stale = expr("array_contains(years, year)")
        flagged_bars = (
            self._resumed(stale, series).withColumn("is_stale", is_stale).drop("years")
        )
        recomputed_bars = enrich(flagged_bars).filter("is_stale").select(*ENRICHED_BARS)
        affected_partitions = self.enriched.partitions_of(symbol_years)
        unchanged_bars = affected_partitions.join(
            symbol_years, [*SYMBOL_YEAR], "left_anti"
        )
        self.enriched.write(recomputed_bars.unionByName(unchanged_bars))
