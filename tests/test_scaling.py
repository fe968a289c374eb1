"""Tests that jobs scale their task count with input size and avoid unnecessary shuffles and I/O.

All bars, records and files are synthetic.
"""

import datetime as dt
from itertools import combinations
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from candlelake import session
from candlelake.analytics.vectors import assign_tiles, reduce_tiles
from candlelake.operators import snapshots
from candlelake.operators.enrichment import enrich
from candlelake.operators.joins import salted_fan_out_join
from candlelake.operators.keyed import keep_last, upsert
from candlelake.plans import ingest, layouts
from candlelake.plans.lake import LAYOUTS, Lake, bar_table, merging, with_origin
from candlelake.queries.snapshots import dedup_keep_last
from candlelake.schemas import BAR_KEY, STORED_BARS, to_ddl
from candlelake.sources.landing import SNAPSHOT_HEADER
from candlelake.sources.snapshots import list_snapshots, parsed_snapshots
from candlelake.sources.table import ParquetTable
from candlelake.streaming import quotes
from candlelake.streaming.replay import replay
from candlelake.streaming.runner import for_each_batch
from candlelake.workspace import pin
from tests.support.awkward import make_timestamp, make_dates
from tests.support.bars import (
    bars,
    list_data_files,
    make_df,
    get_physical_plan,
    write_file,
    collect_tuples,
)
from tests.support.compare import assert_same_rows


def test_bounded_tasks_keeps_smaller_limits_and_restores_config(spark, configure):
    conf_key = "spark.sql.files.maxPartitionBytes"
    for configured, expected in [("1g", "16m"), ("2MB", "2MB")]:
        configure({conf_key: configured})
        original_conf = spark.conf.getAll
        with session.bounded_tasks(spark):
            with session.bounded_tasks(spark):
                pass
            assert spark.conf.get(conf_key) == expected
        assert spark.conf.getAll == original_conf


EDGE_CASE_SYMBOLS = ("", "007", "NAN", "A/B=C", "50%41", "..", "a b+c", "[x]:*")


def test_compaction_avoids_partition_discovery_on_driver(spark, tmp_path, monkeypatch):
    bars_df = bars(spark, **dict.fromkeys(EDGE_CASE_SYMBOLS, range(1, 26)))
    latest_df = bars_df.withColumn("row_id", lit(2).cast("bigint"))
    stored_df = latest_df.union(
        latest_df.withColumns({"row_id": lit(1), "close": lit(None)})
    )
    layouts.append_by_symbol(stored_df, f"{tmp_path}/source")
    source = bar_table(spark, f"{tmp_path}/source", STORED_BARS, "symbol_year")
    assert collect_tuples(
        source.read().fillna(""), *stored_df.columns
    ) == collect_tuples(stored_df)
    with monkeypatch.context() as patch:
        patch.delattr(ParquetTable, "scan")
        compacted = layouts.compact(spark, source.path, f"{tmp_path}/target")
    assert collect_tuples(compacted.read(), *latest_df.columns) == collect_tuples(
        latest_df
    )


def test_initial_publish_is_written_and_read_on_executors(spark, tmp_path, monkeypatch):
    bars_df = bars(
        spark, dt.date(2023, 12, 30), **dict.fromkeys(EDGE_CASE_SYMBOLS, [1, 2, 3])
    )
    monkeypatch.delattr(ParquetTable, "scan")
    monkeypatch.delattr(ParquetTable, "write")
    partitions = layouts.describe_partitions(
        layouts.publish_by_symbol(bars_df, str(tmp_path))
    )
    assert collect_tuples(
        partitions, "symbol", "year", "files", "bars", "last_close"
    ) == [
        (symbol, *year_stats)
        for symbol in sorted(EDGE_CASE_SYMBOLS)
        for year_stats in [(2023, 1, 2, 2), (2024, 1, 1, 3)]
    ]


def test_micro_batch_partition_discovery_uses_one_task_per_core(spark, tmp_path):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    conf_values = []

    def record_conf(batch):
        conf_values.append(batch.sparkSession.conf.get(conf_key, None))

    replay(
        [spark.range(3)],
        str(tmp_path),
        lambda df, checkpoint: for_each_batch(df, record_conf, checkpoint, None),
    )
    assert conf_values == [str(spark.sparkContext.defaultParallelism)]
    assert spark.conf.get(conf_key, None) is None


def test_salted_join_shuffles_results_once_with_few_hot_keys(spark, many_tasks):
    requests = spark.range(300).selectExpr(
        "id AS request_id", "if(id < 200, 0, id % 50) AS key"
    )
    results = spark.range(120).selectExpr("id AS answer", "id % 60 AS key")
    joined = salted_fan_out_join(requests, results, ["key"], few_popular=True)
    assert get_physical_plan(joined).count("BroadcastHashJoin") == 1
    assert_same_rows(joined.drop("salt"), results.join(requests, "key"))


def test_small_snapshot_files_are_coalesced_into_few_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8m",
            "spark.sql.files.minPartitionNum": 2,
        }
    )
    for i in range(60):
        lines = f"{SNAPSHOT_HEADER}\nS{i},20240102,1,1,1,1,1\n"
        write_file(tmp_path, f"feed{i}.HSX.Upto02.01.2024.csv", lines)
    with parsed_snapshots(
        pin(list_snapshots(spark, str(tmp_path))), str(tmp_path)
    ) as parsed:
        assert parsed.records.count() == 60
        assert len(parsed.records.inputFiles()) <= 4


@pytest.fixture
def reshuffled(monkeypatch):
    """Map each table name to whether its most recent write reshuffled the rows."""
    original_write = ParquetTable.write
    shuffle_by_table = {}

    def spy_write(self, rows, shuffle=True):
        shuffle_by_table[self.path.rpartition("/")[2]] = shuffle
        original_write(self, rows, shuffle)

    monkeypatch.setattr(ParquetTable, "write", spy_write)
    return shuffle_by_table


@pytest.mark.parametrize("layout", LAYOUTS)
def test_broad_merge_does_not_shuffle_indicator_columns(
    spark, tmp_path, reshuffled, layout
):
    bars_df = bars(
        spark, dt.date(2023, 12, 27), A=range(1, 31), B=range(2, 32), SHORT=[1]
    )
    lake = Lake(spark, str(tmp_path), layout)
    correction = bars(spark, dt.date(2024, 1, 3), A=[50])
    lake.merge(bars_df)
    prior_year_files = list_data_files(tmp_path, "**/year=2023/**")
    lake.merge(correction)
    assert not reshuffled["enriched"]
    assert prior_year_files and prior_year_files == list_data_files(
        tmp_path, "**/year=2023/**"
    )
    assert_same_rows(lake.enriched.read(), enrich(upsert(bars_df, correction, BAR_KEY)))


def test_archives_are_loaded_in_bounded_tasks(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.files.maxPartitionBytes"
    conf_values = []
    monkeypatch.setattr(
        ingest, "_load_blocks", lambda *_: conf_values.append(spark.conf.get(conf_key))
    )
    schema = "archive_id bigint, path string, landed_at timestamp, content binary"
    archives = make_df(spark, schema, [(1, "a.zip", make_timestamp(1), b"no archive")])
    ingest.load_archives(archives, Lake(spark, str(tmp_path)))
    assert conf_values == ["16m"]


def test_lake_uses_zstd_compression_unless_session_overrides_codec(
    spark, tmp_path, configure
):
    def write_and_get_codecs(name):
        Lake(spark, str(tmp_path / name)).merge(bars(spark, A=range(1, 26)))
        row_groups = (
            pq.read_metadata(file).row_group(0)
            for file in list_data_files(tmp_path / name)
        )
        return {row_group.column(0).compression for row_group in row_groups}

    assert write_and_get_codecs("default") == {"ZSTD"}
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    assert write_and_get_codecs("chosen") == {"GZIP"}


def make_snapshot_inputs(spark, *dates_per_file):
    """Return (records, files) DataFrames for one symbol, with one snapshot per list of dates."""
    fields = ("ticker", "dtyyyymmdd", "open", "high", "low", "close", "volume")
    records_schema = {"file_id": "bigint", "line_no": "bigint"} | dict.fromkeys(
        fields, "string"
    )
    records = [
        (file_id, line_no, "A", f"{day:%Y%m%d}", *[str(file_id)] * 5)
        for file_id, dates in enumerate(dates_per_file, start=1)
        for line_no, day in enumerate(dates, start=2)
    ]
    files = [
        (file_id, f"feed.HSX.Upto0{file_id}.01.2025.csv", make_timestamp(file_id))
        for file_id in range(1, len(dates_per_file) + 1)
    ]
    files_schema = "file_id bigint, path string, landed_at timestamp"
    return make_df(spark, to_ddl(records_schema), records), make_df(
        spark, files_schema, files
    )


@pytest.fixture
def one_small_partition(configure):
    """Configure a single shuffle partition with a target size too small for a few thousand bars."""
    configure(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def test_point_in_time_aggregation_scales_partitions_with_input(
    spark, one_small_partition
):
    as_of_df = snapshots.bars_as_known_at(
        *make_snapshot_inputs(spark, make_dates(2000), make_dates(3000)),
        make_timestamp(1),
    )
    assert as_of_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_tuples(as_of_df.groupBy("close", "final_close").count()) == [
        (1, 2, 2000)
    ]


@pytest.mark.parametrize("few_years", [0, 100])
def test_upsert_writes_staged_rows_without_reshuffling(
    spark, tmp_path, reshuffled, monkeypatch, few_years
):
    monkeypatch.setattr("candlelake.plans.lake.BROADCAST_ROWS", few_years)
    existing_df = bars(spark, A=[1, 2], B=[3], C=[4])
    updates_df = bars(spark, A=[1, 5, 6], B=[3])
    table = bar_table(spark, f"{tmp_path}/bars")
    table.write(with_origin(existing_df))
    with merging(table, updates_df) as merge:
        assert collect_tuples(merge.changed, "close", "outcome") == [
            (5, "updated"),
            (6, "inserted"),
        ]
    assert not reshuffled["bars"]
    assert_same_rows(
        table.read().select(existing_df.columns),
        upsert(existing_df, updates_df, BAR_KEY),
    )


def test_quotes_read_and_reduce_batch_in_bounded_tasks(spark, tmp_path, monkeypatch):
    records, files = make_snapshot_inputs(spark, make_dates(3), make_dates(2))
    table = quotes.get_quote_table(spark, f"{tmp_path}/quotes")
    conf_values = []

    def spy_bar_versions(batch, files):
        conf_values.append(
            batch.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )
        return snapshots.bar_versions(batch, files)

    monkeypatch.setattr(quotes, "bar_versions", spy_bar_versions)
    replay(
        [records],
        str(tmp_path),
        lambda df, checkpoint: quotes.track_quotes(df, checkpoint, files, table),
    )
    assert conf_values == ["16m"]
    assert collect_tuples(table.read(), "date", "close", "previous_close") == [
        (make_dates(3)[2], 1, 2)
    ]


def test_large_replayed_batch_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.minPartitionNum": 1})
    noise_exprs = [f"xxhash64(id, {seed}) AS noise{seed}" for seed in range(5)]
    input_df = spark.range(0, 1_200_000, 1, 1).selectExpr(*noise_exprs)
    partition_sizes = []

    def record_sizes(batch):
        partition_sizes.extend(
            size for _, size in batch.groupBy(spark_partition_id()).count().collect()
        )

    replay(
        [input_df],
        str(tmp_path),
        lambda df, checkpoint: for_each_batch(df, record_sizes, checkpoint, None),
    )
    assert sum(partition_sizes) == 1_200_000
    assert max(partition_sizes) < 600_000


def test_quotes_sort_only_latest_dates_of_long_history(spark, tmp_path, monkeypatch):
    dates = [dt.date(2015, 1, 1) + dt.timedelta(offset) for offset in range(2000)]
    records, files = make_snapshot_inputs(spark, dates, dates[:-1])
    table = quotes.get_quote_table(spark, f"{tmp_path}/quotes")
    row_counts = []

    def spy_keep_last(rows, keys, order):
        row_counts.append(rows.count())
        return keep_last(rows, keys, order)

    monkeypatch.setattr(quotes, "keep_last", spy_keep_last)
    replay(
        [records],
        str(tmp_path),
        lambda df, checkpoint: quotes.track_quotes(df, checkpoint, files, table),
    )
    assert max(row_counts) == 3
    actual = collect_tuples(
        table.read(), "date", "close", "previous_date", "previous_close"
    )
    assert actual == [(dates[-1], 1, dates[-2], 2)]


@pytest.mark.parametrize("few_symbols", [0, 100])
def test_quotes_find_previous_date_across_any_gap(
    spark, tmp_path, monkeypatch, configure, few_symbols
):
    monkeypatch.setattr("candlelake.operators.joins.BROADCAST_ROWS", few_symbols)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    week = [dt.date(1969, 12, 29) + dt.timedelta(offset) for offset in range(6)]
    series = [dates for count in range(1, 7) for dates in combinations(week, count)]
    sample, files = make_snapshot_inputs(spark, week)
    # Rejected records and records from unknown files must not displace a valid date.
    invalid_records = [(1, dt.date(1970, 2, 1), "0"), (2, dt.date(1970, 2, 2), "1")]
    lines = [
        (file_id, 10 * i + line_no, f"S{i:02}", f"{day:%Y%m%d}", *[value] * 5)
        for i, dates in enumerate(series)
        for line_no, (file_id, day, value) in enumerate(
            [(1, day, "1") for day in dates] + invalid_records
        )
    ]
    records = make_df(spark, to_ddl(dict(sample.dtypes)), lines)
    table = quotes.get_quote_table(spark, f"{tmp_path}/quotes")
    replay(
        [records],
        str(tmp_path),
        lambda df, checkpoint: quotes.track_quotes(df, checkpoint, files, table),
    )
    assert collect_tuples(table.read(), "symbol", "previous_date", "date") == [
        (f"S{i:02}", *(None, *dates)[-2:]) for i, dates in enumerate(series)
    ]


def test_deduplication_scales_partitions_with_input(
    spark, tmp_path, one_small_partition
):
    records, files = make_snapshot_inputs(spark, make_dates(3000), make_dates(2000))
    records.write.parquet(f"{tmp_path}/raw_bars.parquet")
    files.write.parquet(f"{tmp_path}/snapshot_files.parquet")
    deduped_df = dedup_keep_last(spark, str(tmp_path))
    assert deduped_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_tuples(deduped_df.groupBy("file_id", "versions").count()) == [
        (1, 1, 1000),
        (2, 2, 2000),
    ]


def test_withdrawn_bars_are_detected_with_one_bitmask_per_date_range(
    spark, monkeypatch
):
    dates = make_dates(300, dt.date(1969, 9, 1))
    pinned_dfs = []
    withdrawn_dates = [dates[i] for i in (11, 57, 58, 121, 122, *range(180, 260), 288)]
    remaining_dates = [day for day in dates[10:290] if day not in withdrawn_dates]
    monkeypatch.setattr(
        snapshots,
        "pin_bounded",
        lambda df: pinned_dfs.append(pin(df)) or pinned_dfs[-1],
    )
    withdrawn_df = snapshots.find_withdrawn_bars(
        *make_snapshot_inputs(
            spark, dates[::7], dates, remaining_dates, remaining_dates
        )
    )
    columns = ("date", "file_id", "omissions", "first_omitted_by", "last_omitted_by")
    assert collect_tuples(withdrawn_df, *columns) == [
        (day, 2, 2, 3, 4) for day in withdrawn_dates
    ]
    assert pinned_dfs[0].count() <= 4 * 5


def test_merge_clusters_incoming_bars_by_symbol(spark, tmp_path):
    unclustered_df = bars(spark, **dict.fromkeys("ABC", range(1, 31))).repartition(
        5, "date"
    )
    with merging(bar_table(spark, f"{tmp_path}/bars"), unclustered_df) as merge:
        file_tables = [
            pq.read_table(urlsplit(file).path) for file in merge.offered.inputFiles()
        ]
    assert sum(len(table["symbol"].unique()) for table in file_tables) == 3
    assert all(
        table == table.sort_by([(key, "ascending") for key in BAR_KEY])
        for table in file_tables
    )


def test_tile_products_reuse_one_matrix_buffer(spark):
    def describe_buffer(left, right, matrix):
        return pa.table(
            {"address": [matrix.ctypes.data], "pairs": [int((matrix == 1).sum())]}
        )

    vectors = spark.range(5000).selectExpr(
        "string(id) AS symbol", "array(1D, 0D) AS vector"
    )
    tiles = assign_tiles(vectors.withColumn("group_size", lit(5000)))
    products = collect_tuples(
        reduce_tiles(tiles, describe_buffer, "address bigint, pairs bigint")
    )
    assert len(products) > 1 and len({address for address, _ in products}) == 1
    assert sum(pairs for _, pairs in products) == 5000 * 4999 // 2
