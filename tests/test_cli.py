"""End-to-end CLI tests, from CSV ingestion to queries."""

import json
import os

import pytest

from candlelake.cli import COMMANDS, main
from candlelake.operators import lookup
from candlelake.plans.downloads import DownloadRecords
from candlelake.plans.indexing import index_table
from candlelake.plans.lake import Lake
from candlelake.schemas import API_REQUESTS, to_ddl
from tests.support.awkward import (
    make_timestamp,
    make_csv_text,
    make_csv_lines,
    make_dates,
    make_zip_bytes,
)
from tests.support.bars import list_data_files, make_df, get_physical_plan, write_file


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Return a folder with an indexed lake of four symbols, each with bars in two years."""
    root = tmp_path_factory.mktemp("cli")
    for exchange, symbols in {
        "HSX": ["VCB", "VIC", "MOVED"],
        "HNX": ["ACB", "MOVED"],
    }.items():
        lines = [
            line
            for symbol in symbols
            for line in make_csv_lines(symbol, make_dates(25))
        ]
        write_file(root, f"csv/x.{exchange}.Upto01.02.2024.csv", make_csv_text(*lines))
    assert main(["ingest-folder", f"{root}/csv", f"{root}/lake"], spark) == 0
    index_args = [
        "index",
        f"{root}/lake",
        f"{root}/index",
        "--snapshots",
        f"{root}/csv",
    ]
    assert main(index_args, spark) == 0
    return root


@pytest.fixture
def ask(spark, capsys):
    def run_cli(*argv, show):
        capsys.readouterr()
        assert main([str(arg) for arg in argv], spark) == 0
        rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
        return [" ".join(str(row[name]) for name in show.split()) for row in rows]

    return run_cli


def test_catalog_commands(root, ask):
    index = root / "index"
    assert ask("symbols", index, "--limit", 2, show="symbol exchange") == [
        "ACB HNX",
        "MOVED HNX",
    ]
    assert ask("exchanges", index, show="exchange symbol_count") == ["HNX 4", "HOSE 4"]
    assert ask("search", index, " cb ", show="symbol") == ["ACB", "ACB", "VCB", "VCB"]
    assert ask("search", index, "v_c", "--distinct", show="symbol") == ["VIC"]
    assert (
        ask("exchange", index, "hose", "--limit", -1, show="symbol")
        == ["VCB"] * 2 + ["VIC"] * 2
    )


def test_history_computes_indicators_over_requested_range(root, ask):
    history_args = ("history", root / "lake", root / "index", "VCB")
    date_args = ("--start", "2023-12-21", "--end", "2023-12-22")
    rows = ask(*history_args, *date_args, show="date close ma20 rsi14 ma_5")
    assert rows == ["2023-12-21 11.0 11.0 0.0 0.0", "2023-12-22 12.0 11.5 100.0 0.0"]
    assert ask(*history_args, *date_args, "--no-indicators", show="ma_5") == [
        "None",
        "None",
    ]


def test_history_prunes_year_partitions_and_pushes_down_symbol_filter(
    spark, root, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    lake = Lake(spark, f"{root}/lake")
    index = index_table(spark, f"{root}/index")
    plan = get_physical_plan(
        lookup.price_history(
            lake.enriched.read(), index.read(), "VCB", make_dates(20)[-1]
        )
    )
    assert "EqualTo(symbol,VCB)" in plan
    assert ">= 2024" in plan.partition("PartitionFilters")[2].partition("]")[0]


def test_unknown_names_and_blank_searches_fail(spark, root):
    lake, index = f"{root}/lake", f"{root}/index"
    assert main(["history", lake, index, "vcb"], spark) == 1
    assert main(["history", lake, index, "VCB' OR '1'='1"], spark) == 1
    assert main(["history", f"{root}/no-lake", index, "VCB"], spark) == 1
    assert main(["exchange", index, "HSX"], spark) == 1
    assert main(["search", index, " "], spark) == 1


def test_cleanup_lists_hidden_and_empty_files_without_deleting(tmp_path, ask, caplog):
    names = [
        "staging/a/b/c/.DS_Store",
        "top.tmp",
        "logs/old.log",
        "metadata/x.bak",
        "logs/new.log",
    ]
    files = [write_file(tmp_path, name, "") for name in names]
    for file in files[:-1]:
        os.utime(file, (0, 0))
    assert sorted(ask("cleanup", tmp_path, show="path")) == sorted(names[:3])
    assert sorted(ask("cleanup", tmp_path, "--deep", show="path")) == sorted(names[:4])
    assert "logs holds 0.0 MiB in 2 files." in caplog.text
    assert all(file.exists() for file in files)


def test_builtin_query_output_can_be_saved(spark, tables, tmp_path, ask):
    assert "storage_usage" in ask("queries", show="name")
    ask(
        "query", "storage_usage", tables.folder, "--output", tmp_path / "usage", show=""
    )
    assert spark.read.parquet(f"{tmp_path}/usage").count() == 4


def test_publishes_lake_and_exports_histories(spark, root, tmp_path, ask):
    ask("publish", root / "lake", tmp_path / "published", show="")
    assert len(list_data_files(tmp_path / "published", "symbol=*/year=*")) == 8

    request = (1, make_timestamp(1), "history", "VCB", "2024-01-01", None, True, None)
    make_df(spark, to_ddl(API_REQUESTS), [request]).write.parquet(
        f"{tmp_path}/api_requests.parquet"
    )
    ask(
        "histories", tmp_path, root / "lake", root / "index", tmp_path / "json", show=""
    )
    json_text = "".join(file.read_text() for file in (tmp_path / "json").glob("part-*"))
    assert json.loads(json_text)["document"]["count"] == 13


def test_sync_ledger_preserves_imported_manifest_entries(spark, tables, tmp_path, ask):
    manifest = write_file(
        tmp_path, "old.json", json.dumps({"20200102": {"status": "ancient"}}, indent=2)
    )
    ask("import-manifest", manifest, "old feed", tmp_path, show="")
    template_args = ("--url-template", "https://mirror.example/%3$s.zip")
    statuses = ask(
        "sync-ledger", tables.folder, tmp_path, *template_args, show="status count"
    )
    assert "ancient 1" in statuses
    ledger = DownloadRecords(spark, str(tmp_path)).ledger.read()
    assert not ledger.filter("url LIKE 'https://mirror.example/____2025.zip'").isEmpty()


def test_landing_files_can_be_checksummed_and_unzipped(tmp_path, ask):
    content = make_zip_bytes(("notes", "one\ntwo"))
    os.utime(write_file(tmp_path, "b.zip", content), (0, 0))
    write_file(tmp_path, "_a/a.copy", content)
    write_file(tmp_path, "empty.zip", b"")
    checksum_rows = sorted(ask("checksums", tmp_path, show="size copies first_path"))
    duplicate_row = f"{len(content)} 2 file:{tmp_path}/b.zip"
    assert checksum_rows == [
        f"0 1 file:{tmp_path}/empty.zip",
        duplicate_row,
        duplicate_row,
    ]
    assert sorted(ask("unzip", tmp_path, show="line ok")) == [
        "None False",
        "one True",
        "two True",
    ]


def test_new_files_are_loaded_once(root, tmp_path, ask):
    command = ("ingest-new", root / "csv", tmp_path / "lake", tmp_path / "log")
    assert sorted(ask(*command, show="status rows_in")) == ["loaded 50", "loaded 75"]
    assert ask(*command, show="status") == []


@pytest.mark.parametrize(
    "command", [handler.__name__.replace("_", "-") for handler in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: candlelake {command}" in capsys.readouterr().out
