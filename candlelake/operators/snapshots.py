"""Cumulative snapshots: file selection, bar deduplication and load reports.

A snapshot contains the full history up to its date, so most bars arrive many times. Versions are
ordered by snapshot date, path and line number, never by arrival time.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from candlelake.functions import paths
from candlelake.functions.labels import differing_fields
from candlelake.operators.cleaning import filter_accepted_records, parse_records
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.keyed import keep_max_by, keep_last
from candlelake.operators.ranking import with_row_number
from candlelake.operators.series import filter_min_history
from candlelake.schemas import BAR_KEY, BAR_VALUES, RECORD_LINEAGE
from candlelake.workspace import pin, pin_bounded

VERSION_ORDER = ("snapshot_date", "path", "line_no")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

_DAYS_PER_BITMAP = 64


def filter_history_files(files: DataFrame) -> DataFrame:
    """Keep the history snapshots and add the exchange and date parsed from their file names."""
    return files.filter(paths.is_history_file("path")).withColumns(
        {
            "exchange": paths.exchange_from_filename("path"),
            "snapshot_date": paths.snapshot_date("path"),
        }
    )


def bar_versions(records: DataFrame, files: DataFrame, *file_columns: str) -> DataFrame:
    """Return valid history records with their file's path, snapshot date and ``file_columns``."""
    file_metadata = filter_history_files(files).select(
        "file_id", "snapshot_date", "path", *file_columns
    )
    return filter_accepted_records(parse_records(records)).join(
        file_metadata, "file_id"
    )


def get_latest_bars(versions: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and date by lineage order, with a ``versions`` count."""
    order_by = [name for name in RECORD_LINEAGE if name in versions.columns]
    return keep_last(versions, BAR_KEY, order_by, versions=count("*"))


def rank_history_files(files: DataFrame) -> DataFrame:
    """Assign each history file a ``position``, from the oldest snapshot to the newest."""
    file_metadata = filter_history_files(files).select(
        "file_id", "snapshot_date", "path"
    )
    return with_row_number(file_metadata, [], VERSION_ORDER[:-1]).drop("group_size")


def deduplicate_records(records: DataFrame, ranked_files: DataFrame) -> DataFrame:
    """Deduplicate raw records by symbol and date, with the file, line and ``versions`` count.

    The files are already ranked, so precedence is a single number and paths are not shuffled.
    """
    line_span = records.agg(F.max("line_no") - F.min("line_no") + 1).scalar()
    file_positions = ranked_files.select("file_id", "position")
    versions = skew_safe_join(
        filter_accepted_records(parse_records(records)), file_positions, "file_id"
    )
    with_precedence = versions.withColumn(
        "precedence", col("position") * line_span + col("line_no")
    )
    return keep_max_by(
        with_precedence, BAR_KEY, "precedence", versions=count("*")
    ).drop("precedence")


def detect_bar_changes(
    old: DataFrame, new: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the ``new`` bars to upsert into ``old``. Both inputs must be deduplicated.

    The ``outcome`` column is ``inserted`` or ``updated``. A bar is excluded if it is older than the
    existing one by the ``order_by`` columns, or if it is identical apart from its lineage.
    """
    values = struct(
        *(name for name in old.columns if name not in (*BAR_KEY, *RECORD_LINEAGE))
    )
    existing = old.select(
        *BAR_KEY, values.alias("old_values"), struct(*order_by).alias("old_origin")
    )
    is_update = (values != col("old_values")) & (struct(*order_by) >= col("old_origin"))
    return (
        new.join(existing, list(BAR_KEY), "left")
        .filter(isnull("old_values") | is_update)
        .selectExpr(
            *old.columns, "if(old_values IS NULL, 'inserted', 'updated') AS outcome"
        )
    )


def find_withdrawn_bars(records: DataFrame, files: DataFrame) -> DataFrame:
    """Find deduplicated bars that a later snapshot omits within its date range for the symbol.

    Dates are aggregated map-side into bitmaps, one word per bucket of days (``stretch``). A file's
    omissions are the bits set for the deduplicated bars but not for the file, within the file's own
    date range for the symbol. No rows are generated for the many files that merely start later or
    end earlier, nor for buckets in which no deduplicated bar comes from an earlier file.
    """
    ranked_files = rank_history_files(files)
    epoch_day = unix_date("date")
    bucket = floor(epoch_day / _DAYS_PER_BITMAP).cast("int").alias("stretch")
    bitmap = expr(f"bit_or(shiftleft(1L, pmod(unix_date(date), {_DAYS_PER_BITMAP})))")
    record_keys = parse_records(records).select(*BAR_KEY, "file_id").dropna()
    file_bitmaps = pin_bounded(
        record_keys.groupBy("symbol", "file_id", bucket).agg(
            bitmap.alias("mentioned"),
            F.min(epoch_day).alias("since"),
            F.max(epoch_day).alias("until"),
        )
    )
    latest_bars = pin_bounded(
        deduplicate_records(records, ranked_files).drop(
            "open", "high", "low", "versions"
        )
    )
    latest_bitmaps = latest_bars.groupBy("symbol", bucket).agg(
        bitmap.alias("won"), expr("min(position) oldest")
    )
    file_ranges = (
        file_bitmaps.groupBy("symbol", "file_id")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .filter("until > since + 1")
        .join(
            ranked_files.selectExpr("file_id", "struct(position, file_id) AS omitter"),
            "file_id",
        )
    )
    bucket_days = f"sequence(stretch * {_DAYS_PER_BITMAP}, (stretch + 1) * {_DAYS_PER_BITMAP} - 1)"
    is_omitted = f"day > since AND day < until AND bit_get(missing, pmod(day, {_DAYS_PER_BITMAP})) = 1"
    omissions = (
        skew_safe_join(file_ranges, latest_bitmaps, "symbol")
        .filter(
            f"stretch BETWEEN floor(since / {_DAYS_PER_BITMAP}) AND floor(until / {_DAYS_PER_BITMAP})"
        )
        .filter("omitter.position > oldest")
        .join(
            file_bitmaps.drop("since", "until"),
            ["symbol", "file_id", "stretch"],
            "left",
        )
        .withColumn("missing", expr("won & ~coalesce(mentioned, 0)"))
        .filter("missing != 0")
        .selectExpr(
            "symbol",
            "omitter",
            f"explode(filter({bucket_days}, day -> {is_omitted})) AS day",
        )
        .withColumn("date", date_from_unix_date("day"))
    )
    return pin_bounded(
        skew_safe_join(omissions, latest_bars, *BAR_KEY)
        .filter("omitter.position > position")
        .groupBy(*BAR_KEY, "file_id", "line_no", "close", "volume")
        .agg(
            expr("count(*) AS omissions"),
            expr("min_by(omitter.file_id, omitter.position) AS first_omitted_by"),
            expr("max_by(omitter.file_id, omitter.position) AS last_omitted_by"),
        )
    )


def bars_as_known_at(
    records: DataFrame, files: DataFrame, cutoff: dt.datetime
) -> DataFrame:
    """Return point-in-time bars from the files landed by ``cutoff``, flagging later revisions."""
    version = struct(*VERSION_ORDER, "file_id", struct(*BAR_VALUES).alias("prices"))
    return pin_bounded(
        bar_versions(records, files, "landed_at")
        .groupBy(*BAR_KEY)
        .agg(
            F.max(when(col("landed_at") <= cutoff, version)).alias("known"),
            F.max(version).alias("newest"),
        )
        .filter("known IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "known.prices.*",
            "known.file_id",
            "newest.prices.close AS final_close",
            "known.prices != newest.prices AS revised_later",
        )
    )


def find_bar_revisions(versions: DataFrame) -> DataFrame:
    """Return one row for each version of a bar that differs from the previous version.

    Bars whose versions are all identical are filtered out first. The rest are numbered and
    self-joined to their predecessor, so even a heavily skewed key is spread over many tasks.
    """
    prices = struct(*BAR_VALUES).alias("new")
    versions = pin(versions.select(*BAR_KEY, *VERSION_ORDER, "file_id", prices))
    conflict_flags = versions.groupBy(*BAR_KEY).agg(
        expr("min(new) != max(new) AS contested")
    )
    candidates = skew_safe_join(
        versions, conflict_flags.filter("contested"), *BAR_KEY, how="left_semi"
    )
    numbered = with_row_number(candidates, BAR_KEY, VERSION_ORDER).drop("group_size")
    previous = numbered.selectExpr(*BAR_KEY, "position + 1 AS position", "new AS old")
    changes = (
        numbered.join(previous, [*BAR_KEY, "position"])
        .filter("old != new")
        .drop("position")
    )
    return (
        with_row_number(changes, BAR_KEY, VERSION_ORDER)
        .withColumn("changed", differing_fields("old", "new", BAR_VALUES))
        .selectExpr(
            *BAR_KEY,
            "int(position) AS revision_no",
            "file_id",
            "line_no",
            "changed",
            "old.close AS old_close",
            "new.close AS new_close",
            "old.volume AS old_volume",
            "new.volume AS new_volume",
        )
    )


def count_records(parsed_records: DataFrame, key: str) -> DataFrame:
    """Count the input records, valid records and unparseable dates per ``key``."""
    return parsed_records.groupBy(key).agg(
        count("*").alias("rows_in"),
        count_if(isnull("reason")).alias("rows_clean"),
        count_if("bad_date").alias("bad_dates"),
    )


def build_file_status(
    files: DataFrame, record_counts: DataFrame, bar_counts: DataFrame, key: str
) -> DataFrame:
    """Report each file's record counts and the number of bars it contributes to the lake.

    ``record_counts`` is the output of ``count_records``, and ``bar_counts`` holds the ``count`` of
    deduplicated bars per file and symbol. ``key`` identifies the file in both. A file with an
    unparseable date is not ``ok``, although its valid records are still loaded.
    """
    with_series_size = bar_counts.withColumn(
        "series_bars", F.sum("count").over(Window.partitionBy("symbol"))
    )
    output_counts = (
        filter_min_history(with_series_size)
        .groupBy(key)
        .agg(F.sum("count").alias("rows_out"))
    )
    count_columns = ["rows_in", "rows_clean", "rows_out", "bad_dates"]
    return (
        files.join(record_counts, key, "left")
        .join(output_counts, key, "left")
        .fillna(0, count_columns)
        .select(*files.columns, *count_columns, expr("bad_dates = 0 AS ok"))
    )


def estimate_coverage(bars: DataFrame) -> DataFrame:
    """Count records and estimate distinct symbols and bars, per year and overall (``ALL``).

    Only HyperLogLog sketches are shuffled, and the total is the union of the yearly sketches.
    """
    yearly = bars.groupBy("year").agg(
        count("*").alias("records"),
        hll_sketch_agg("symbol", SKETCH_BITS).alias("symbols"),
        hll_sketch_agg(xxhash64(*BAR_KEY), SKETCH_BITS).alias("bars"),
    )
    total = yearly.agg(
        lit("ALL"),
        zeroifnull(F.sum("records")),
        *map(hll_union_agg, ("symbols", "bars")),
    )
    return (
        yearly.selectExpr("lpad(year, 4, '0') AS period", "records", "symbols", "bars")
        .union(total)
        .withColumns({name: hll_sketch_estimate(name) for name in ("symbols", "bars")})
    )
