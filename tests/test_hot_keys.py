"""Verify that splitting large groups to handle data skew does not change operator results."""

import random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from candlelake.operators.components import connected_components
from candlelake.operators.joins import as_of_join, salted_fan_out_join
from candlelake.operators.ledger_history import replay_runs
from candlelake.operators.ranking import exact_median, top_n_per_group, with_row_number
from candlelake.sources.inputs import read_inputs
from tests.support import brute_force
from tests.support.awkward import make_timestamp
from tests.support.bars import make_df, get_physical_plan, collect_tuples
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    key_expr = "if(id % 3 = 0, 0, id % 50) AS key"
    return spark.range(3001).selectExpr(
        "id", key_expr, "double(hash(id) % 20) AS value"
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_row_numbers_match_window_function(skewed, group):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*group)
    row_number = F.row_number().over(window.orderBy(*order_by)).cast("bigint")
    expected = skewed.withColumns(
        {"position": row_number, "group_size": F.count("*").over(window)}
    )
    assert_same_rows(with_row_number(skewed, group, order_by), expected)


def test_median_is_exact_for_odd_and_even_group_sizes(skewed):
    ranked = with_row_number(skewed, ["key"], ["value", "id"])
    rows = collect_tuples(skewed, "key", "value")
    expected = [
        (key, median(value for k, value in rows if k == key)) for key in range(50)
    ]
    assert collect_tuples(ranked.groupBy("key").agg(exact_median("value"))) == expected


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(top_n_per_group(skewed, ["key"], ["id"], 20))


def test_salted_join_splits_hot_key_and_matches_unsalted_join(spark, skewed):
    requests = skewed.selectExpr("id AS request_id", "key")
    lookup_df = spark.range(120).selectExpr("id AS answer", "id % 40 AS key")
    joined = salted_fan_out_join(requests, lookup_df, ["key"], requests_per_salt=50)
    assert_same_rows(joined.drop("salt"), lookup_df.join(requests, "key"))
    max_bucket_size = (
        joined.groupBy("key", "salt").count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_size < 2 * 50 * 3


def test_as_of_join_finds_latest_version_across_hours(spark):
    rng = random.Random(1)

    def make_timestamped_rows(count, keys):
        times = (
            make_timestamp(1, rng.randrange(30), rng.randrange(3)) for _ in range(count)
        )
        return [(row_id, rng.choice(keys), time) for row_id, time in enumerate(times)]

    events = make_timestamped_rows(200, "abc")
    versions = make_timestamped_rows(40, "ab")
    joined = as_of_join(
        make_df(spark, "id int, key string, at timestamp", events),
        make_df(spark, "version int, key string, since timestamp", versions),
        *("key", "at", "since", "version"),
    )
    expected = [
        (
            event_id,
            max(
                [(t, v) for v, k, t in versions if k == key and t <= time]
                or [(0, None)]
            )[1],
        )
        for event_id, key, time in events
    ]
    assert collect_tuples(joined, "id", "version") == expected


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert (
        collect_tuples(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_chunked_replay_matches_sequential_replay(spark, tables):
    table_names = (
        "download_runs",
        "download_ledger",
        "listing_pages",
        "file_inventory",
        "archives",
    )
    history = replay_runs(
        *read_inputs(spark, tables.folder, *table_names), chunk_runs=2
    )
    assert_same_rows(history, brute_force.replay_download_runs(tables))
