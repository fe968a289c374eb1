"""Tests for merging by yearly digest, which matches a per-bar merge using one row per year."""

import datetime as dt
import random

import pytest
from pyspark.sql.functions import lit
from candlelake.operators.series import with_year
from candlelake.plans.lake import Lake, read_confirmations_since, with_origin
from candlelake.schemas import BASE_BARS, to_ddl
from tests.support.awkward import make_timestamp
from tests.support.bars import bars, list_data_files

DELIVERED_BARS_SCHEMA = (
    f"{to_ddl(BASE_BARS)}, snapshot_date date, path string, line_no bigint"
)


def with_snapshot_columns(df, day):
    return df.withColumns(
        {"snapshot_date": lit(make_timestamp(day).date()), "path": lit(f"day {day}")}
    )


def test_repeated_snapshots_add_one_confirmation_per_symbol_year_without_rewrites(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    bars_df = bars(spark, A=range(1, 301), B=range(1, 301))
    lake.merge(with_snapshot_columns(bars_df, 1))
    initial_files = list_data_files(tmp_path, "*/year=*/**")
    for day in [*range(2, 12), 11, 1]:
        lake.merge(with_snapshot_columns(bars_df, day), whole_files=True)
    assert list_data_files(tmp_path, "*/year=*/**") == initial_files
    confirmations = read_confirmations_since(lake.plain)
    assert (
        confirmations.count() == 10 * 2 * 2
        and confirmations.filter("lines IS NOT NULL").isEmpty()
    )
    assert read_confirmations_since(lake.plain, make_timestamp(12).date()).isEmpty()
