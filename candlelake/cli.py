"""Command-line interface with one subcommand per job or query. Prints results as JSON Lines."""

import argparse
import datetime as dt
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, struct, to_json

from candlelake.operators import archives, catalog, lookup
from candlelake.operators.housekeeping import LOG_RETENTION_DAYS
from candlelake.operators.ledger import URL_TEMPLATE, DownloadPolicy
from candlelake.operators.requests import DEFAULT_LIMIT
from candlelake.plans import downloads, indexing, ingest, layouts, migration
from candlelake.plans.cleanup import plan_cleanup
from candlelake.plans.histories import export_histories
from candlelake.plans.lake import LAYOUTS, Lake
from candlelake.plans.staging import StagingArea
from candlelake.queries.registry import QUERIES
from candlelake.session import build_session
from candlelake.sources.archives import (
    read_archive_blocks,
    list_archives,
    list_landed_files,
    with_streamed_checksum,
)
from candlelake.sources.files import list_files
from candlelake.sources.inputs import read_input
from candlelake.sources.lake_files import profile_lake_files, build_lake_file_report
from candlelake.streaming.ingest import watch_folder
from candlelake.workspace import pin

_USER_ERRORS = (
    ingest.LoadFailed,
    AnalysisException,
    FileNotFoundError,
    LookupError,
    ValueError,
)
_FLAG = {"action": "store_true"}

ARGUMENTS = {
    "folder": {"help": "the folder to read"},
    "file": {"help": "the file to read"},
    "feed": {"help": "the name of the feed"},
    "lake": {"help": "the folder of the lake"},
    "index": {"help": "the folder of the symbol catalog"},
    "tables": {"help": "the folder of the input tables"},
    "records": {"help": "the folder of the download ledger and manifests"},
    "checkpoint": {"help": "the folder in which the stream remembers its progress"},
    "log": {"help": "the folder of the ingest log"},
    "target": {"help": "the folder to write"},
    "symbol": {"help": "a symbol, exactly as in the catalog"},
    "exchange": {"help": "an exchange, in any case"},
    "text": {"help": "part of a symbol; %% stands for any characters and _ for one"},
    "name": {
        "help": "the query; see the command 'queries'",
        "choices": QUERIES,
        "metavar": "name",
    },
    "--layout": {"help": "how a new lake is partitioned", "choices": LAYOUTS},
    "--buckets": {
        "help": "buckets per year; by default they follow the symbols",
        "type": int,
    },
    "--fail-on-bad-dates": {"help": "load nothing if any date cannot be read", **_FLAG},
    "--ignore-file-times": {
        "help": "order archives by path instead of by time",
        **_FLAG,
    },
    "--keep-extras": {
        "help": "store further CSV columns in a side table of the lake",
        **_FLAG,
    },
    "--batch-bytes": {
        "help": "work off a backlog in loads of about this size",
        "type": int,
    },
    "--staging": {
        "help": "unpack the fetched archives into this folder and list their members"
    },
    "--symbol-column": {"help": "let files name their symbols in a column", **_FLAG},
    "--every": {
        "help": "keep running and look for files at this interval, such as '1 hour'"
    },
    "--url-template": {
        "help": "the address of an archive: %%1$s is the feed, %%2$s YYYYMMDD, %%3$s DDMMYYYY",
        "default": URL_TEMPLATE,
    },
    "--strict": {
        "help": "trust only the strongest validator and retry failures",
        **_FLAG,
    },
    "--snapshots": {
        "help": "a folder of snapshot CSV files that tell each symbol's exchange"
    },
    "--deep": {"help": "include old backups", **_FLAG},
    "--log-days": {
        "help": "days for which logs are kept",
        "type": int,
        "default": LOG_RETENTION_DAYS,
    },
    "--limit": {
        "help": "rows to return; negative for all",
        "type": int,
        "default": DEFAULT_LIMIT,
    },
    "--distinct": {"help": "show only the first entry of each symbol", **_FLAG},
    "--start": {"help": "the first date, as YYYY-MM-DD", "type": dt.date.fromisoformat},
    "--end": {"help": "the last date, as YYYY-MM-DD", "type": dt.date.fromisoformat},
    "--no-indicators": {"help": "leave out ma20 and rsi14, and keep nulls", **_FLAG},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
}


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.layout, args.buckets)


def ingest_folder(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load snapshot CSV files into the lake and report on each file."""
    lake = _open_lake(spark, args)
    return ingest.ingest_folder(
        args.folder, lake, args.fail_on_bad_dates, args.keep_extras
    )


def ingest_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the snapshot CSV files that are new or could not be opened before, and log each."""
    lake = _open_lake(spark, args)
    log_table = ingest.ingest_log_table(spark, args.log)
    return ingest.ingest_new_files(
        args.folder, lake, log_table, dt.datetime.now(dt.UTC)
    )


def ingest_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load ZIP archives into the lake and report those that could not be used."""
    lake = _open_lake(spark, args)
    return ingest.ingest_archives(
        args.folder, lake, not args.ignore_file_times, args.keep_extras
    )


def unzip(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show every line of the ZIP archives in a folder, and the archives that cannot be read."""
    blocks = read_archive_blocks(list_archives(spark, args.folder), args.folder)
    lines = archives.explode_block_lines(blocks.where("member_no > 0 OR NOT ok"))
    return lines.select("path", "member_no", "line_no", "member", "line", "ok")


def checksums(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute checksums for the files in a folder, regardless of size, and find duplicates."""
    digests = with_streamed_checksum(
        pin(list_landed_files(spark, args.folder)), args.folder
    )
    duplicates = archives.find_duplicate_files(digests, "path")
    return duplicates.select("path", "sha256", "size", "copies", "first_path", "error")


def import_lake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate symbol=<symbol>/year=<year> partitions written by pandas and count the repairs."""
    migrated = migration.migrate_lake(args.folder, _open_lake(spark, args))
    return (
        migrated.select(explode("repaired").alias("indicator"))
        .groupBy("indicator")
        .count()
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load the snapshot CSV files that have landed since the last checkpoint."""
    lake = _open_lake(spark, args)
    stream = watch_folder(
        args.folder, args.checkpoint, lake, args.every, args.batch_bytes
    )
    stream.awaitTermination()


def import_manifest(spark: SparkSession, args: Namespace) -> None:
    """Import a feed's JSON manifest of earlier downloads."""
    downloads.import_manifest_file(
        args.file, args.feed, downloads.DownloadRecords(spark, args.records)
    )


def _download_policy(args: Namespace) -> DownloadPolicy:
    return DownloadPolicy(args.url_template, args.strict)


def sync_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record the download runs in the ledger and count its entries by status."""
    store = downloads.DownloadRecords(spark, args.records)
    inputs = downloads.Downloads.read(spark, args.tables)
    staging = StagingArea(spark, args.staging) if args.staging else None
    downloads.sync_ledger(inputs, store, _download_policy(args), staging)
    return store.ledger.read().groupBy("status").count()


def daily_refresh(spark: SparkSession, args: Namespace) -> None:
    """Record the download runs, then load the archives that they fetched into the lake."""
    inputs = downloads.Downloads.read(spark, args.tables)
    store = downloads.DownloadRecords(spark, args.records)
    lake = Lake(spark, args.lake)
    for step in downloads.refresh_daily(inputs, store, lake, _download_policy(args)):
        if not step.ok:
            raise step.error


def index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the symbol catalog from the lake and summarise it."""
    exchange_map = args.snapshots and indexing.load_exchange_map(spark, args.snapshots)
    bars_path = Lake(spark, args.lake).enriched.path
    table = indexing.index_table(spark, args.index)
    return indexing.refresh_index(
        bars_path, table, exchange_map, dt.datetime.now(dt.UTC)
    )


def examine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile every data file under a folder and report which can be indexed."""
    return build_lake_file_report(
        profile_lake_files(spark, args.folder, args.symbol_column)
    )


def extras(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the extra CSV columns stored by loads run with --keep-extras."""
    return Lake(spark, args.lake).extra_columns()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the enriched bars to one file per symbol and year."""
    layouts.publish_by_symbol(Lake(spark, args.lake).enriched.read(), args.target)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact symbol-year partitions of bars into a few large files per year."""
    layouts.compact(spark, args.folder, args.target)


def cleanup(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files that a cleanup would remove, and log storage usage per area."""
    now = dt.datetime.now(dt.UTC)
    return plan_cleanup(
        pin(list_files(spark, args.folder)), now, args.log_days, args.deep
    )


def _read_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    return indexing.index_table(spark, args.index).read()


def symbols(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the known symbols."""
    return lookup.list_symbols(_read_catalog(spark, args), args.limit)


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the catalog by part of a symbol."""
    entries = _read_catalog(spark, args)
    return lookup.search_symbols(entries, args.text, distinct_symbols=args.distinct)


def exchanges(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the exchanges."""
    return catalog.list_exchanges(_read_catalog(spark, args))


def exchange(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the catalog entries of one exchange."""
    entries = _read_catalog(spark, args)
    return lookup.symbols_by_exchange(entries, args.exchange, args.limit, args.distinct)


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one symbol's bars with their indicators."""
    symbol_df = spark.range(1).select(lit(args.symbol).alias("symbol"))
    bars = Lake(spark, args.lake).enriched.rows_of(symbol_df)
    entries = _read_catalog(spark, args)
    with_indicators = not args.no_indicators
    return lookup.price_history(
        bars, entries, args.symbol, args.start, args.end, with_indicators
    )


def histories(spark: SparkSession, args: Namespace) -> None:
    """Process all history requests in the input tables and export the responses as JSON."""
    requests = read_input(spark, args.tables, "api_requests")
    export_histories(
        requests,
        _read_catalog(spark, args),
        Lake(spark, args.lake).enriched,
        args.target,
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a folder of input tables."""
    return QUERIES[args.name](spark, args.tables)


def queries(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the built-in queries."""
    descriptions = [(name, query_fn.__doc__) for name, query_fn in QUERIES.items()]
    return spark.createDataFrame(descriptions, "name string, purpose string")


COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], str] = {
    ingest_folder: "folder lake --layout --buckets --fail-on-bad-dates --keep-extras --output",
    ingest_new: "folder lake log --layout --buckets --output",
    ingest_archives: "folder lake --layout --buckets --ignore-file-times --keep-extras --output",
    unzip: "folder --output",
    checksums: "folder --output",
    import_lake: "folder lake --layout --buckets",
    watch: "folder lake checkpoint --layout --buckets --every --batch-bytes",
    import_manifest: "file feed records",
    sync_ledger: "tables records --url-template --strict --staging",
    daily_refresh: "tables records lake --url-template --strict",
    index: "lake index --snapshots",
    examine: "folder --symbol-column --output",
    extras: "lake --output",
    publish: "lake target",
    compact: "folder target",
    cleanup: "folder --deep --log-days --output",
    symbols: "index --limit",
    search: "index text --distinct",
    exchanges: "index",
    exchange: "index exchange --limit --distinct",
    history: "lake index symbol --start --end --no-indicators",
    histories: "tables lake index target",
    query: "name tables --output",
    queries: "",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _print_result(result: DataFrame) -> None:
    lines = result.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in lines.toLocalIterator():
        print(line)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlelake").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
        if args.output:
            result.write.parquet(args.output)
        elif result is not None:
            _print_result(result)
    except _USER_ERRORS as error:
        print(f"candlelake: {error}", file=sys.stderr)
        return 1
    return 0
