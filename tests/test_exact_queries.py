"""Validate every exact query against its SQL or brute-force reference implementation."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from candlelake.queries import plain_sql
from candlelake.queries.registry import QUERIES
from candlelake.session import DEFAULT_SPARK_CONF
from candlelake.workspace import pin
from tests.support import brute_force
from tests.support.bars import get_physical_plan
from tests.support.compare import assert_same_rows

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

SQL_REFERENCE_QUERIES = [name for name in QUERIES if plain_sql.has_sql_statement(name)]
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(brute_force, name)]


def assert_scalable_plan(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Assert that every DataFrame written or materialized with pin() has a scalable plan."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: assert_scalable_plan(df) or get_writer(df)),
        )
        yield


@pytest.fixture(scope="module")
def result_of(request, spark, tables, checked_writes):
    """Provide query results by name, rejecting plans with cross joins or row-at-a-time Python UDFs.

    Planning dominates the runtime on tables this small, so the selected queries run concurrently.
    """

    def run_query(name):
        result = QUERIES[name](spark, tables.folder)
        assert_scalable_plan(result)
        return result.toArrow()

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in selected_queries}
    yield lambda name: (
        futures.pop(name).result() if name in futures else run_query(name)
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_REFERENCE_QUERIES)
def test_query_matches_sql_reference(result_of, tables, name):
    assert_same_rows(result_of(name), tables.stated(name))


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force_reference(result_of, tables, name):
    assert_same_rows(result_of(name), getattr(brute_force, name)(tables))


def test_plan_check_detects_cross_join_during_materialization(spark, checked_writes):
    with pytest.raises(AssertionError):
        pin(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_query_does_not_modify_session_config(spark, tables):
    session = spark.newSession()
    for key in [*DEFAULT_SPARK_CONF, "spark.sql.shuffle.partitions"]:
        if session.conf.isModifiable(key):
            session.conf.unset(key)
    initial_conf = session.conf.getAll
    QUERIES["stream_archive_intake"](session, tables.folder).count()
    assert session.conf.getAll == initial_conf
