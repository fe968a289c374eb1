"""Streaming results must be independent of batch boundaries and idempotent under batch replay."""

import os
import shutil
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, xxhash64

from candlelake.plans.lake import Lake
from candlelake.queries.common import read_snapshot_tables
from candlelake.sources.inputs import read_input
from candlelake.streaming import health, indicators, ingest, intake, quotes, totals
from candlelake.streaming.replay import replay
from candlelake.streaming.runner import for_each_batch, read_landing_stream
from tests.support import brute_force
from tests.support.awkward import make_csv_text, make_csv_lines, make_dates
from tests.support.bars import bars, write_file, collect_tuples
from tests.support.compare import assert_same_rows


def replay_with_lost_commit(df, folder, job):
    """Replay the rows in two arbitrary batches, deleting the first commit to force reprocessing."""

    def start_query(stream, checkpoint):
        for commit in Path(checkpoint, "commits").glob("*0*"):
            commit.unlink()
        return job(stream, checkpoint)

    in_first_batch = xxhash64(*df.columns[:2]) < 0
    replay(
        [df.filter(in_first_batch), df.filter(~in_first_batch)],
        str(folder),
        start_query,
    )


@pytest.fixture
def replay_snapshots(spark, tables, tmp_path):
    records, files = read_snapshot_tables(spark, tables.folder)
    return lambda job, **sinks: replay_with_lost_commit(
        records, tmp_path, partial(job, files=files, **sinks)
    )


def test_lake(spark, tables, tmp_path, replay_snapshots):
    lake = Lake(spark, f"{tmp_path}/lake")
    replay_snapshots(ingest.ingest_records, lake=lake)
    assert_same_rows(lake.enriched.read(), tables.stated("ingest_snapshot_folder"))


def test_quotes(spark, tables, tmp_path, replay_snapshots):
    table = quotes.get_quote_table(spark, f"{tmp_path}/quotes")
    replay_snapshots(quotes.track_quotes, quotes=table)
    assert_same_rows(
        table.read().select(*quotes.QUOTES), tables.stated("stream_latest_quotes")
    )


def test_totals(spark, tables, tmp_path, replay_snapshots):
    totals_tables = totals.TotalsTables(spark, f"{tmp_path}/totals")
    replay_snapshots(totals.track_totals, tables=totals_tables)
    assert_same_rows(
        totals_tables.totals.read().drop("year"), tables.stated("stream_daily_totals")
    )


def test_health(spark, tables, tmp_path, replay_snapshots):
    health_tables = health.HealthTables(spark, f"{tmp_path}/health")
    replay_snapshots(health.track_health, tables=health_tables)
    assert_same_rows(health_tables.report.read(), tables.stated("stream_ingest_health"))


def test_archive_registry(spark, tables, tmp_path):
    registry = intake.get_registry_table(spark, f"{tmp_path}/register")
    job = partial(intake.register_archives, register=registry)
    replay_with_lost_commit(read_input(spark, tables.folder, "archives"), tmp_path, job)
    assert_same_rows(registry.read(), brute_force.stream_archive_intake(tables))


def test_indicators_are_append_only_and_late_bars_are_quarantined(spark, tmp_path):
    batches = [bars(spark, A=[10, 11]), bars(spark, A=[99, 99, 13, 12])]
    job = partial(indicators.extend_indicators, target=f"{tmp_path}/out")
    replay(
        [batch_df.withColumn("row_id", lit(1)) for batch_df in batches],
        str(tmp_path),
        job,
    )
    appended = collect_tuples(
        indicators.read_bars_by_outcome(spark, f"{tmp_path}/out"),
        "date",
        "close",
        "rsi14",
    )
    assert [close for _, close, _ in appended] == [10, 11, 13, 12]
    assert [rsi for _, _, rsi in appended] == pytest.approx([None, 100, 100, 73.113855])
    rejected_df = indicators.read_bars_by_outcome(
        spark, f"{tmp_path}/out", indicators.REFUSED
    )
    assert collect_tuples(rejected_df, "date", "close", "macd") == [
        (day, 99, None) for day in make_dates(2)
    ]


def test_pre_deduplication_keeps_latest_bar_per_day_for_hot_key(spark):
    updates_df = spark.range(0, 4000, 1, 8).selectExpr(
        "'HOT' symbol", "int(id % 50) day", "id row_id"
    )
    expected = [("HOT", day, 3950 + day) for day in range(50)]
    assert collect_tuples(indicators.pre_deduplicate_bars(updates_df)) == expected


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    spark.range(0, 30, 1, 3).write.parquet(f"{tmp_path}/landing")
    stream = read_landing_stream(
        spark, f"{tmp_path}/landing", {"id": "bigint"}, batch_bytes=1
    )
    batch_sizes = []
    checkpoint = f"{tmp_path}/checkpoint"
    query = for_each_batch(
        stream, lambda batch_df: batch_sizes.append(batch_df.count()), checkpoint, None
    )
    query.awaitTermination()
    assert batch_sizes == [10, 10, 10]


def test_watch_folder_reads_each_file_once_across_one_off_and_continuous_runs(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    lake = Lake(spark, f"{tmp_path}/lake")
    start_query = partial(
        ingest.watch_folder, str(landing), f"{tmp_path}/checkpoint", lake
    )
    processed_file = write_file(
        landing,
        "x.Upto02.01.2025.csv",
        make_csv_text(*make_csv_lines("A", make_dates(1), 77)),
    )
    first_run = start_query()
    first_run.awaitTermination()
    assert first_run.lastProgress.sources[0].description.startswith("FileStreamSource")

    # Only the checkpoint determines which files have already been processed.
    shutil.rmtree(tmp_path / "lake/file_report")
    processed_file.write_text(
        make_csv_text(*make_csv_lines("READAGAIN", make_dates(20)))
    )
    late_file = write_file(
        landing,
        "_late/x.Upto01.01.2025.csv",
        make_csv_text(*make_csv_lines("A", make_dates(20))),
    )
    backlog = [
        write_file(
            landing,
            f"{symbol}/Upto.csv",
            make_csv_text(*make_csv_lines(symbol, make_dates(1))),
        )
        for symbol in "BC"
    ]
    for file in (late_file, *backlog):
        os.utime(file, (0, 0))
    second_run = start_query(batch_bytes=1)
    second_run.awaitTermination()
    assert [progress.numInputRows for progress in second_run.recentProgress] == [2, 2]
    write_file(
        landing,
        "x.Upto03.01.2025.csv",
        make_csv_text(*make_csv_lines("A", make_dates(21))[20:]),
    )
    continuous_run = start_query(every="1 hour")
    deadline = time.monotonic() + 300
    while (
        continuous_run.isActive
        and not continuous_run.lastProgress
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    continuous_run.stop()
    assert continuous_run.lastProgress
    closes = [
        close for _, close in collect_tuples(lake.enriched.read(), "date", "close")
    ]
    assert (len(closes), closes[:2]) == (21, [77, 11])
