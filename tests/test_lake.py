"""Tests for lake merges: which partitions are rewritten or preserved, and crash recovery."""

import datetime as dt
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from candlelake.operators.enrichment import enrich
from candlelake.operators.keyed import upsert
from candlelake.plans import layouts
from candlelake.plans.indexing import (
    index_table,
    refresh_index,
    skipped_files_table,
    summary_table,
)
from candlelake.plans.lake import LAYOUTS, Lake
from candlelake.schemas import BAR_KEY
from candlelake.sources.table import ParquetTable
from tests.support.awkward import make_timestamp
from tests.support.bars import (
    bars,
    list_data_files,
    make_df,
    write_file,
    collect_tuples,
)
from tests.support.compare import assert_same_rows

JANUARY_DATE = dt.date(2024, 1, 3)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def start(spark):
    """Initial bars: three series spanning 2023-2024 (one too short to enrich) and one from 2020."""
    recent = bars(spark, A=range(1, 26), SHORT=range(1, 15), OTHER=range(5, 35))
    return recent.unionByName(bars(spark, dt.date(2020, 3, 1), OLD=range(1, 22)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_correction_rewrites_only_partitions_from_its_year_onward(
    spark, tmp_path, start, layout
):
    Lake(spark, str(tmp_path), layout).merge(start)
    prior_year_files = list_data_files(tmp_path, "**/year=202[03]/**")
    lake = Lake(spark, str(tmp_path))
    correction = bars(spark, JANUARY_DATE, A=[500])
    lake.merge(correction)
    assert_same_rows(lake.enriched.read(), enrich(upsert(start, correction, BAR_KEY)))
    assert prior_year_files and prior_year_files == list_data_files(
        tmp_path, "**/year=202[03]/**"
    )
    for file in list_data_files(tmp_path):
        rows = pq.ParquetFile(file).read().to_pylist()
        assert rows == sorted(rows, key=lambda row: (row.get("symbol"), row["date"]))


def test_series_is_backfilled_once_long_enough_and_merge_is_idempotent(
    spark, tmp_path, start
):
    lake = Lake(spark, str(tmp_path))
    new_bars = bars(spark, JANUARY_DATE, SHORT=range(1, 7))
    lake.merge(start)
    assert lake.enriched.read().filter("symbol = 'SHORT'").isEmpty()
    lake.merge(new_bars)
    files_before = list_data_files(tmp_path)
    lake.merge(new_bars)
    assert list_data_files(tmp_path) == files_before
    assert_same_rows(lake.enriched.read(), enrich(start.unionByName(new_bars)))


def test_corrected_bar_in_full_snapshot_rewrites_only_its_bucket(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), buckets=8)
    bars_df = bars(spark, **dict.fromkeys("ABCDEFGH", range(1, 26)))
    lake.merge(bars_df)
    files_before = list_data_files(tmp_path, "*/year=*/bucket=*")
    snapshot = upsert(bars_df, bars(spark, JANUARY_DATE, A=[500]), BAR_KEY)
    lake.merge(snapshot.withColumn("snapshot_date", lit(make_timestamp(1).date())))
    rewritten = list_data_files(tmp_path, "*/year=*/bucket=*") - files_before
    assert len(files_before) > 8 and len(rewritten) == 2
    assert len({file.parts[-3:-1] for file in rewritten}) == 1
    assert_same_rows(lake.enriched.read(), enrich(snapshot))


def test_late_arriving_snapshot_does_not_overwrite_newer_unchanged_snapshot(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    for day, closes in [(1, [10]), (3, [10]), (2, [20, 21]), (5, [10]), (4, [40])]:
        lake.merge(
            bars(spark, A=closes).withColumn(
                "snapshot_date", lit(make_timestamp(day).date())
            )
        )
    assert collect_tuples(lake.plain.read(), "close") == [(10,), (21,)]


def test_new_bars_are_enriched_incrementally(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    lake = Lake(spark, str(tmp_path))
    start_years = []
    # Prices fall steeply enough that even the oldest bars affect the exponential moving averages.
    closes = [rng.uniform(1, 2) * 0.9**day for day in range(-1500, 0)]
    bars_df = bars(
        spark, dt.date(2020, 1, 1), A=closes, B=closes[::-1], YOUNG=closes[-400:]
    )
    is_new = expr("date >= '2024-02-01' OR symbol = 'YOUNG' AND date >= '2021-02-01'")
    lake.merge(bars_df.filter(~is_new))

    def spy_enrich(df):
        start_years.extend(
            collect_tuples(df.groupBy("symbol").agg(F.min("year").alias("since")))
        )
        return enrich(df)

    monkeypatch.setattr("candlelake.plans.lake.enrich", spy_enrich)
    lake.merge(bars_df)
    assert start_years == [("A", 2023), ("B", 2023), ("YOUNG", 2020)]
    assert_same_rows(lake.enriched.read(), enrich(bars_df))


def test_first_non_empty_load_sets_bucket_count_from_symbol_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("candlelake.plans.lake.SYMBOLS_PER_BUCKET", 2)
    lake = Lake(spark, str(tmp_path))
    opened_before_load = Lake(spark, str(tmp_path))
    lake.merge(bars(spark))
    assert lake.enriched.read().isEmpty()
    lake.merge(bars(spark, **dict.fromkeys("ABCDE", [1])))
    opened_before_load.merge(bars(spark, F=[1]))
    assert (
        Lake(spark, str(tmp_path)).plain.buckets
        == opened_before_load.plain.buckets
        == 3
    )
    assert lake.plain.read().count() == 6


@pytest.mark.parametrize("table", ["plain", "enriched"])
def test_crash_during_partition_swap_loses_no_data(
    spark, tmp_path, start, monkeypatch, table
):
    lake = Lake(spark, str(tmp_path))
    correction = bars(spark, JANUARY_DATE, A=[500])
    lake.merge(start)
    original_write = ParquetTable.write

    def delete_partition_and_crash(self, *args, **kwargs):
        if self.path.endswith(table):
            bucket = correction.select(self.bucket_of("symbol")).first()[0]
            shutil.rmtree(tmp_path / table / f"year=2024/bucket={bucket}")
            raise SimulatedCrash
        original_write(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ParquetTable, "write", delete_partition_and_crash)
        lake.merge(correction)
    later_correction = bars(spark, JANUARY_DATE, OTHER=[600])
    lake.merge(later_correction)
    lake.merge(correction)
    expected = enrich(upsert(start, correction.unionByName(later_correction), BAR_KEY))
    assert_same_rows(lake.enriched.read(), expected)


def test_reopening_lake_with_different_layout_raises(spark, tmp_path):
    Lake(spark, str(tmp_path), "year").merge(bars(spark, A=[1]))
    with pytest.raises(ValueError, match="layout"):
        Lake(spark, str(tmp_path), "symbol_year")


def test_republishing_overwrites_files_instead_of_appending(tmp_path, start):
    layouts.publish_by_symbol(start, str(tmp_path))
    files_before = list_data_files(tmp_path)
    layouts.publish_by_symbol(start, str(tmp_path))
    assert len(files_before) == len(list_data_files(tmp_path)) == 7
    assert not files_before & list_data_files(tmp_path)


def test_compacting_published_bars_preserves_all_columns(spark, tmp_path, start):
    layouts.publish_by_symbol(enrich(start), f"{tmp_path}/published")
    compacted = layouts.compact(spark, f"{tmp_path}/published", f"{tmp_path}/compacted")
    assert_same_rows(compacted.read(), enrich(start).select(*compacted.columns))
    assert set(compacted.columns) == set(enrich(start).columns)


def test_stored_summary_includes_every_exchange(spark, tmp_path):
    listings = [(f"S{i}", f"X{i:02}") for i in range(25)]
    lake = Lake(spark, f"{tmp_path}/lake")
    lake.merge(bars(spark, **{symbol: range(1, 21) for symbol, _ in listings}))
    index = index_table(spark, f"{tmp_path}/index")
    exchange_map = make_df(spark, "symbol string, exchange string", listings)
    refresh_index(lake.enriched.path, index, exchange_map, make_timestamp(1))
    summary = collect_tuples(summary_table(index).read(), "exchange", "entries")
    assert summary == [(None, 50), *((exchange, 2) for _, exchange in listings)]


def test_corrupt_file_is_skipped_by_indexing_but_fails_read_and_compaction(
    spark, tmp_path, start
):
    source = tmp_path / "source"
    stored_df = start.withColumn("row_id", xxhash64(*BAR_KEY))
    table = layouts.publish_by_symbol(stored_df, str(source))
    # Simulate stray and corrupt files.
    write_file(source, "symbol=A/year=2024/._data.parquet", "hidden")
    write_file(source, "symbol=A/year=2024/empty.parquet", "")
    files_before = list_data_files(source)
    assert (
        layouts.compact(spark, str(source), str(tmp_path / "a")).read().count()
        == start.count()
    )
    assert list_data_files(source) == files_before

    write_file(source, "symbol=A/year=2024/damaged.parquet", "not Parquet at all")
    index = index_table(spark, str(tmp_path / "index"))
    summary = refresh_index(str(source), index, None, make_timestamp(1))
    assert collect_tuples(skipped_files_table(index).read()) == [
        (f"symbol=A/year=2024/{name}.parquet", "unreadable")
        for name in ("damaged", "empty")
    ]
    assert collect_tuples(summary, "exchange", "entries", "symbols") == [
        (None, 7, 4),
        ("UNKNOWN", 7, 4),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        layouts.compact(spark, str(source), str(tmp_path / "b"))

    refresh_index(str(tmp_path / "a"), index, None, make_timestamp(1))
    assert skipped_files_table(index).read().isEmpty()
