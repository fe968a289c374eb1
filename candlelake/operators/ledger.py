"""Downloader transformations: resolve source URLs, detect changes and build ledger updates.

This module performs no network I/O. Each input run already includes the server's response headers
and the result a fetch would produce: either an error or an archive ID.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    sequence,
    struct,
    when,
)

from candlelake.functions.dates import (
    format_compact_date,
    to_day_first,
    parse_compact_date,
    utc_date,
)
from candlelake.functions.labels import first_matching_label
from candlelake.functions.numbers import parse_count
from candlelake.functions.paths import url_file_name
from candlelake.operators.archives import inspect_archives, with_checksum
from candlelake.operators.joins import as_of_join, skew_safe_join
from candlelake.operators.keyed import keep_last, union_all
from candlelake.operators.links import DATASET_TOKEN, find_archive_links
from candlelake.schemas import LEDGER_ENTRY, LEDGER_KEY
from candlelake.workspace import pin

# Format arguments: the feed (1$), the date as YYYYMMDD (2$) and the date as DDMMYYYY (3$).
URL_TEMPLATE = f"https://files.%1$s.example/data/%2$s/%1$s.{DATASET_TOKEN}.Upto%3$s.zip"
FALLBACK_NAME = f"%1$s.{DATASET_TOKEN}.Upto%2$s.zip"

# Directory for downloaded archives, relative to the storage root.
ARCHIVE_FOLDER = "staging/Data/"

# Decisions that mean the source is unchanged, ordered from strongest validator to weakest.
SKIP_REASONS = ("etag", "last_modified", "size")


class DownloadPolicy(NamedTuple):
    """Download settings: the fallback URL template and whether change detection is ``strict``."""

    url_template: str = URL_TEMPLATE
    strict: bool = False


def with_date_keys(runs: DataFrame) -> DataFrame:
    """Deduplicate runs and add ``date_str``: the requested date, or the day before the run started.

    ``date_str`` is null if the requested date is not a valid ``YYYYMMDD`` date.
    """
    requested_date = coalesce("date_arg", lit(""))
    previous_day = date_sub(utc_date("started_at"), 1)
    date = when(requested_date == "", previous_day).otherwise(
        parse_compact_date(requested_date)
    )
    return runs.distinct().withColumn("date_str", format_compact_date(date))


def filter_dated_runs(runs: DataFrame) -> DataFrame:
    """Return the distinct runs that have a valid date."""
    return with_date_keys(runs).filter("date_str IS NOT NULL")


def get_latest_runs(dated_runs: DataFrame) -> DataFrame:
    """Return the latest run for each feed and date."""
    return keep_last(dated_runs, LEDGER_KEY, ("started_at", "run_id"))


def archive_name(url: Column | str) -> Column:
    """Return the URL's file name if it ends in ``.zip``, else one from ``feed`` and ``date_str``."""
    name = url_file_name(url)
    fallback = format_string(FALLBACK_NAME, "feed", "date_str")
    return when(name.endswith(".zip"), name).otherwise(fallback)


def resolve_sources(
    dated_runs: DataFrame, pages: DataFrame, template: str = URL_TEMPLATE
) -> DataFrame:
    """Add each run's ``url``, ``source`` and ``archive_name``.

    The URL comes from the feed's latest page as of the run's start time. It falls back to the
    template if the run disables ``use_pages`` or the page has no link for the run's date. Only
    pages referenced by at least one run are parsed.
    """
    runs_with_page = pin(
        as_of_join(
            dated_runs, pages, "feed", "started_at", "fetched_at", "page_id"
        ).withColumn("page_id", expr("if(use_pages <=> false, NULL, page_id)"))
    )
    links = find_archive_links(
        pages.join(runs_with_page.select("page_id").distinct(), "page_id", "left_semi")
    )
    fallback_url = format_string(template, "feed", "date_str", to_day_first("date_str"))
    return (
        skew_safe_join(runs_with_page, links, "page_id", "date_str", how="left")
        .select(
            *dated_runs.columns,
            coalesce("link", fallback_url).alias("url"),
            expr("if(link IS NULL, 'template', 'page') AS source"),
        )
        .withColumn("archive_name", archive_name("url"))
    )


def _left_join_non_null_keys(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left join, routing null-key rows around the join so they do not skew a single partition."""
    joined = df.filter(isnotnull(key)).join(lookup_df, key, "left")
    return union_all(joined, df.filter(isnull(key)))


def _with_file_length(ledger: DataFrame, inventory: DataFrame) -> DataFrame:
    return _left_join_non_null_keys(ledger, inventory.select("path", "length"), "path")


def get_recorded_entries(ledger: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return a ``recorded`` struct per feed and date: the ledger entry plus ``file_exists``."""
    entry = struct(*LEDGER_ENTRY, isnotnull("length").alias("file_exists"))
    return _with_file_length(ledger, inventory).select(
        *LEDGER_KEY, entry.alias("recorded")
    )


def remote_validators() -> Column:
    """Return the cache validators in a run's response headers. Empty and zero values become null."""
    return struct(
        expr("nullif(etag, '') AS etag"),
        expr("nullif(last_modified, '') AS last_modified"),
        nullifzero(parse_count("content_length")).alias("size"),
    )


def download_decision(remote: Column, recorded: Column, strict: bool = False) -> Column:
    """Return a fetch reason (``new``, ``file_missing``, ``changed``) or one of ``SKIP_REASONS``.

    By default, any matching validator is enough to skip the download. With ``strict``, only the
    strongest validator present on both sides is used, and failed entries are fetched as ``retry``.
    """
    rules = {"new": recorded.isNull(), "file_missing": ~recorded["file_exists"]}
    validator_matches = {name: remote[name] == recorded[name] for name in SKIP_REASONS}
    if strict:
        rules["retry"] = recorded["status"] == "failed"
        rules["changed"] = ~coalesce(*validator_matches.values())
    return coalesce(first_matching_label(rules | validator_matches), lit("changed"))


def detect_changes(
    dated_runs: DataFrame, ledger: DataFrame, inventory: DataFrame, strict: bool = False
) -> DataFrame:
    """Add each run's ``recorded`` entry, its download decision as ``reason``, and a ``skip`` flag."""
    return (
        dated_runs.join(
            get_recorded_entries(ledger, inventory), list(LEDGER_KEY), "left"
        )
        .withColumn(
            "reason", download_decision(remote_validators(), col("recorded"), strict)
        )
        .withColumn("skip", col("reason").isin(*SKIP_REASONS))
    )


def with_fetch_results(resolved_runs: DataFrame, archives: DataFrame) -> DataFrame:
    """Add ``fetched``, the ledger entry that each run records unless it is skipped.

    Each archive is checksummed and validated once, and only if at least one run downloads it.
    """
    fetched_archive_id = expr("if(fetch_error IS NULL, archive_id, NULL)")
    runs = pin(resolved_runs.withColumn("archive_id", fetched_archive_id))
    fetched_archives = archives.join(
        runs.select("archive_id").distinct(), "archive_id", "left_semi"
    )
    metadata = inspect_archives(
        with_checksum(fetched_archives.select("archive_id", "content"))
    )
    is_downloaded = isnotnull("ok")
    entry = struct(
        "url",
        when(is_downloaded, concat(lit(ARCHIVE_FOLDER), "archive_name")).alias("path"),
        "sha256",
        "size",
        "last_modified",
        "etag",
        when(is_downloaded, col("started_at")).alias("downloaded_at"),
        expr("if(ok, 'downloaded', 'failed') AS status"),
        "members_count",
        expr("if(NOT ok, 'extract_failed', fetch_error) AS note"),
        is_downloaded.alias("file_exists"),
    )
    return _left_join_non_null_keys(runs, metadata, "archive_id").select(
        *runs.columns, entry.alias("fetched")
    )


def next_ledger_entry(reason: Column, recorded: Column, fetched: Column) -> Column:
    """Return the ledger entry after a run: ``recorded`` marked as ``skipped``, or ``fetched``."""
    skipped_entry = recorded.withField("status", lit("skipped"))
    return when(reason.isin(*SKIP_REASONS), skipped_entry).otherwise(fetched)


def build_ledger_updates(
    runs: DataFrame,
    ledger: DataFrame,
    pages: DataFrame,
    inventory: DataFrame,
    archives: DataFrame,
    policy: DownloadPolicy = DownloadPolicy(),
) -> DataFrame:
    """Build the new ledger row for each feed and date from its latest run.

    ``run_id`` identifies that run, and ``archive_id`` the archive it fetched, if any.
    """
    resolved_runs = resolve_sources(
        get_latest_runs(filter_dated_runs(runs)), pages, policy.url_template
    )
    decisions = detect_changes(resolved_runs, ledger, inventory, policy.strict)
    fetch_plan = decisions.withColumn("archive_id", expr("if(skip, NULL, archive_id)"))
    return (
        with_fetch_results(fetch_plan, archives)
        .withColumn(
            "entry", next_ledger_entry(col("reason"), col("recorded"), col("fetched"))
        )
        .select(
            *LEDGER_KEY,
            *(f"entry.{name}" for name in LEDGER_ENTRY),
            "run_id",
            "archive_id",
        )
    )


def backfill_plan(ledger: DataFrame, inventory: DataFrame, end: dt.date) -> DataFrame:
    """List the weekdays that need a download, from each feed's first ledger date through ``end``."""
    last_day = lit(end)
    weekdays = (
        ledger.groupBy("feed")
        .agg(F.min(parse_compact_date(col("date_str"))).alias("first_day"))
        .filter(col("first_day") <= last_day)
        .select("feed", explode(sequence("first_day", last_day)).alias("day"))
        .filter("weekday(day) < 5")
        .select("feed", format_compact_date(col("day")).alias("date_str"))
    )
    attempts = _with_file_length(ledger, inventory).withColumn("tried", lit(True))
    rules = {
        "never_tried": "tried IS NULL",
        "failed": "status IS NULL OR status NOT IN ('downloaded', 'skipped')",
        "file_missing": "length IS NULL",
        "size_differs": "NOT (size <=> length)",
    }
    return (
        weekdays.join(attempts, list(LEDGER_KEY), "left")
        .select(*LEDGER_KEY, first_matching_label(rules).alias("reason"))
        .filter("reason IS NOT NULL")
    )
