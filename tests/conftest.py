import os
from pathlib import Path

import pytest

from candlelake.session import build_session
from tests.support import awkward
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder, absolute or under TEST_DATA_DIR, instead of on "
        "sf0.001 with the awkward rows added",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_folder, tmp_path_factory):
    """Input tables for the query tests."""
    if tables_option := request.config.getoption("--tables"):
        return Tables(data_folder / tables_option)
    folder = tmp_path_factory.mktemp("tables")
    awkward.write_edge_case_tables(data_folder / "sf0.001", folder)
    return Tables(folder)


@pytest.fixture(scope="session")
def market(request, data_folder):
    """Input tables with enough symbols for statistics and models."""
    return Tables(data_folder / (request.config.getoption("--tables") or "sf0.01"))


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Simulate large-scale plans by disabling auto-broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
