"""Tests for native Spark scans and the per-file read fallback. All corruption is synthetic."""

import errno
import io
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlelake.plans.indexing import index_table, refresh_index, skipped_files_table
from candlelake.plans.lake import Lake, bar_table
from candlelake.schemas import BASE_BARS
from candlelake.sources import lake_files, table
from candlelake.sources.scans import skip_files
from candlelake.sources.snapshots import scan_lines
from tests.support.awkward import make_timestamp, make_dates
from tests.support.bars import (
    bars,
    make_df,
    write_file,
    get_scan_metric,
    collect_tuples,
)

SYMBOLS, DAYS = 4000, 200


@pytest.fixture(scope="module")
def market_table(spark, tmp_path_factory):
    parquet_table = bar_table(
        spark, str(tmp_path_factory.mktemp("market")), BASE_BARS, buckets=2
    )
    value_exprs = (
        f"double(id) AS {name}" for name in ("open", "high", "low", "close", "volume")
    )
    key_exprs = (
        f"printf('S%04d', id div {DAYS}) symbol",
        f"DATE '2024-01-01' + int(id % {DAYS}) date",
    )
    parquet_table.write(
        spark.range(SYMBOLS * DAYS).selectExpr(*key_exprs, *value_exprs, "2024 AS year")
    )
    return parquet_table


def wanted(spark, symbol_ids):
    edge_cases = [None, "", "it's", "') OR true --"]
    return make_df(
        spark,
        "symbol string",
        [(s,) for s in [*(f"S{n:04}" for n in symbol_ids), *edge_cases] * 2],
    )


@pytest.mark.parametrize(
    ("numbers", "most_rows"),
    [
        (range(0), 0),
        (range(7, SYMBOLS, 1000), 4 * 4 * table.PAGE_ROWS),
        (range(7, SYMBOLS, 100), 40 * 4 * table.PAGE_ROWS),
        (range(1000, 1150), 3 * table.ROW_GROUP_ROWS),
    ],
)
def test_rows_scanned_scale_with_requested_symbols(
    spark, market_table, numbers, most_rows
):
    df = market_table.rows_of(wanted(spark, numbers))
    assert len(df.collect()) == len(numbers) * DAYS
    assert len(numbers) * DAYS <= get_scan_metric(df, "numOutputRows") <= most_rows


def test_symbol_filter_falls_back_to_join_above_key_limit(
    spark, market_table, monkeypatch
):
    expected = collect_tuples(market_table.rows_of(wanted(spark, [1, 2, 3])))
    monkeypatch.setattr(table, "LISTED_KEYS", 2)
    assert collect_tuples(market_table.rows_of(wanted(spark, [1, 2, 3]))) == expected


def test_scan_opens_only_selected_files(spark, tmp_path):
    names = ["a b/Upto%.csv", "c/Upto+[1].csv", "Upto.csv"]
    for name in names:
        write_file(tmp_path / "in [2025]", name, "one\ntwo")
    scan = scan_lines(spark, f"{tmp_path}/in [2025]")
    locations_df = make_df(spark, "location string", [(name,) for name in names[:2]])
    for skip_unlisted, expected in ((True, names[:2]), (False, names[2:])):
        lines = skip_files(scan, locations_df, skip_unlisted)
        assert {row.location for row in lines.collect()} == set(expected)
        assert get_scan_metric(lines, "numFiles") == len(expected)


def test_staging_files_from_interrupted_write_are_reported_and_not_counted(
    spark, tmp_path
):
    lake = Lake(spark, f"{tmp_path}/lake")
    index = index_table(spark, f"{tmp_path}/index")
    lake.merge(bars(spark, A=range(1, 26)))
    folder = tmp_path / "lake/enriched"
    for staging_dir in (".spark-staging-1", "_temporary/0"):
        shutil.copytree(folder / "year=2024", folder / staging_dir / "year=2024")
    refresh_index(str(folder), index, None, make_timestamp(1))
    assert index.read().groupBy().sum("record_count").first()[0] == 25
    skipped = collect_tuples(
        skipped_files_table(index).read().selectExpr("left(path, 6) start", "status")
    )
    assert skipped == [(".spark", "hidden"), ("_tempo", "hidden")]


def test_per_file_fallback_applies_only_to_files_not_fully_scanned(spark, tmp_path):
    def make_parquet_bytes(dates):
        pq.write_table(
            pa.table({"date": dates}), buffer := io.BytesIO(), row_group_size=10
        )
        return buffer.getvalue()

    valid_bytes = make_parquet_bytes(make_dates(20))
    second_group_offset = (
        pq.read_metadata(io.BytesIO(valid_bytes))
        .row_group(1)
        .column(0)
        .dictionary_page_offset
    )
    files = {
        "sound": valid_bytes,
        "_sound": valid_bytes,
        "half": valid_bytes[:second_group_offset]
        + b"\xff" * 20
        + valid_bytes[second_group_offset + 20 :],
        "nanoseconds": make_parquet_bytes(
            pa.array(make_dates(3)).cast(pa.timestamp("ns"))
        ),
        "none": make_parquet_bytes(pa.array([], pa.date32())),
    }
    for name, content in files.items():
        write_file(tmp_path, f"symbol=A/{name}.parquet", content)
    scanned = lake_files.scan_file_stats(spark, str(tmp_path)).groupBy("location").sum()
    assert collect_tuples(scanned) == [("symbol=A/sound.parquet", 20)]
    report = lake_files.build_lake_file_report(
        lake_files.profile_lake_files(spark, str(tmp_path))
    )
    assert [
        row[1:] for row in collect_tuples(report, "path", "status", "record_count")
    ] == [
        ("indexed", 20),
        ("unreadable", None),
        ("indexed", 3),
        ("empty", None),
        ("indexed", 20),
    ]
