"""Tests for extracting archives of any size. All content, including corruption, is synthetic."""

import hashlib
import io
import random
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from candlelake.operators.archives import (
    MAX_BUFFERED_BYTES,
    explode_block_lines,
    extract_text_blocks,
    with_checksum,
)
from candlelake.sources.archives import read_archive_blocks, list_archives
from candlelake.sources.inputs import read_input
from candlelake.sources.landing import restore_archives
from candlelake.workspace import pin
from tests.support import brute_force
from tests.support.awkward import make_zip_bytes
from tests.support.bars import make_df, write_file, collect_tuples
from tests.support.compare import assert_same_rows


def test_member_over_buffer_limit_is_crc_checked_and_extracted(spark):
    line_count = MAX_BUFFERED_BYTES // 1000 + 1
    valid_zip = make_zip_bytes(
        ("a", "one\ntwo"), ("large", ("x" * 999 + "\n") * line_count), ("b", "three")
    )
    checksum = (
        zipfile.ZipFile(io.BytesIO(valid_zip))
        .getinfo("large")
        .CRC.to_bytes(4, "little")
    )
    corrupt_zip = valid_zip.replace(checksum, bytes(4))
    archives = make_df(
        spark, "archive_id long, content binary", [(1, valid_zip), (2, corrupt_zip)]
    )
    counts_df = (
        explode_block_lines(extract_text_blocks(archives))
        .groupBy("archive_id", "ok", "member")
        .count()
    )
    assert set(collect_tuples(counts_df)) == {
        (1, True, "a", 2),
        (1, True, "large", line_count),
        (1, True, "b", 1),
        (2, False, None, 1),
    }


@pytest.mark.parametrize("share_bytes", [1, 10**9])
def test_file_lines_and_checksums_match_archive_table_for_any_split_size(
    spark, tables, tmp_path, share_bytes
):
    archives = read_input(spark, tables.folder, "archives")
    folder = str(tmp_path)
    files = list_archives(spark, folder, names=restore_archives(archives, folder))
    blocks = read_archive_blocks(files, folder, share_bytes=share_bytes)
    lines = explode_block_lines(blocks.filter("member_no > 0 OR NOT ok"))
    lines = lines.select("archive_id", "member_no", "line_no", "member", "line", "ok")
    assert_same_rows(lines, brute_force.unzip_archives(tables))
    checksum_cols = ("archive_id", "sha256", "size")
    assert collect_tuples(
        blocks.filter("member_no = 0"), *checksum_cols
    ) == collect_tuples(with_checksum(archives), *checksum_cols)


def test_members_are_split_across_tasks_and_missing_archive_is_not_fatal(
    spark, tmp_path
):
    write_file(
        tmp_path,
        "large.zip",
        make_zip_bytes(*((f"member {n}", f"line of {n}") for n in range(16))),
    )
    missing_file = write_file(tmp_path, "lost.zip", make_zip_bytes(("a", "b")))
    files = pin(list_archives(spark, str(tmp_path)))
    missing_file.unlink()
    materialized_dfs = []

    def materialize(df):
        materialized_dfs.append(pin(df))
        return materialized_dfs[-1]

    blocks = read_archive_blocks(files, str(tmp_path), materialize, share_bytes=1)
    counts = collect_tuples(blocks.groupBy("ok", "error").count())
    assert counts == [(False, "missing", 1), (True, None, 17)]
    # Each task writes its own file, so the file count gives the task count.
    (text_blocks,) = (
        df.filter("member_no > 0") for df in materialized_dfs if "text" in df.columns
    )
    assert text_blocks.select("_metadata.file_name").distinct().count() > 4
