"""Tests for the storage and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from candlelake.workspace import (
    iterate_until_converged,
    pin,
    get_shared_folder,
    spilled,
)


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_pin_materializes_rows_in_shared_folder(spark):
    files = pin(spark.range(10)).inputFiles()
    assert files and all(
        urlsplit(get_shared_folder(spark)).path in file for file in files
    )


def test_spill_files_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), spilled(spark, spark.range(10)) as df:
        folder = Path(urlsplit(df.inputFiles()[0]).path).parent
        assert folder.exists()
        raise ZeroDivisionError
    assert not folder.exists()


def test_iterate_until_converged_cleans_up_intermediate_results(spark):
    folder = Path(urlsplit(get_shared_folder(spark)).path)
    existing_paths = set(folder.iterdir())
    result = iterate_until_converged(
        spark.range(1),
        lambda df: df.selectExpr("id + 1 id"),
        lambda df: df.first().id == 3,
    )
    assert result.first().id == 3 and len(set(folder.iterdir()) - existing_paths) == 1
