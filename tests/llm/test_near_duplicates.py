"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from candlelake.llm import near_duplicates, queries
from candlelake.llm.near_duplicates import (
    LSHForest,
    drop_near_duplicates,
    leaf_starts,
    near_duplicate_components,
)
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    generate_words,
    get_shingles,
    with_conflicting_columns,
)
from tests.support.bars import collect_tuples


def brute_force_duplicate_groups(rows, threshold_pct):
    shingles = {doc_id: set(map(hash, get_shingles(text))) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n]))
        for n in sorted(shingles)
    ]


def test_query_matches_brute_force(spark, data_folder):
    documents = pq.read_table(data_folder / "sf0.001/documents.parquet").to_pydict()
    result_df = queries.near_duplicate_groups(spark, f"{data_folder}/sf0.001")
    assert collect_tuples(result_df) == brute_force_duplicate_groups(
        zip(documents["doc_id"], documents["text"]), 85
    )


def test_small_graph_is_contracted_on_all_cores_and_merged_across_partitions(
    spark, monkeypatch
):
    original_fn = near_duplicates.connected_components
    partition_counts = []

    def spy_connected_components(edges_df):
        partition_counts.append(
            edges_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_fn(edges_df)

    monkeypatch.setattr(
        near_duplicates, "connected_components", spy_connected_components
    )
    num_cores = spark.sparkContext.defaultParallelism
    nodes_df = spark.range(40 * num_cores).filter("id % 10 > 0")
    result_df = near_duplicates._connected_components(
        nodes_df.selectExpr("id AS doc_id", "id - 1 AS other_id")
    )
    assert collect_tuples(result_df) == collect_tuples(
        nodes_df.selectExpr("id", "id - id % 10 AS least")
    )
    assert partition_counts == [num_cores]


def test_small_leaf_size_matches_brute_force_on_clusters_chains_and_edge_cases(spark):
    rng = random.Random(1)
    base, boilerplate, long_doc, chain = (
        generate_words(rng, n) for n in (150, 100, 60_000, 400)
    )
    boundary_doc = generate_words(rng, 24)
    texts = [
        *(replace_random_words(rng, base, rng.randint(1, 3)) for _ in range(120)),
        *[replace_random_words(rng, base, 9)] * 70,
        *(boilerplate + generate_words(rng, 20) for _ in range(30)),
        *(chain[start : start + 200] for start in range(0, 200, 12)),
        *(
            boundary_doc,
            boundary_doc[:21],
            boundary_doc[4:],
            long_doc,
            replace_random_words(rng, long_doc, 100),
            long_doc[:45_000],
        ),
        *(None, None, "", " \n", "One two", "one\tTWO ", "one two three", "É", "é"),
        *("x " * 9, "x " * 5),
    ]
    ids = rng.sample(range(-100, 1000), len(texts))
    df = make_documents_df(spark, list(zip(ids, texts)))
    result_df = near_duplicate_components(df, 85, forest=LSHForest(leaf_size=2))
    assert collect_tuples(result_df) == brute_force_duplicate_groups(
        collect_tuples(df, "doc_id", "text"), 85
    )


def test_templated_documents_are_grouped_with_bounded_replication(spark, monkeypatch):
    rng = random.Random(2)
    row_counts = []
    original_fn = near_duplicates._verified
    template = generate_words(rng, 260)
    slots = {pos: generate_words(rng, 4) for pos in range(10, 260, 25)}
    texts = [
        [rng.choice(slots.get(pos, [word])) for pos, word in enumerate(template)]
        for _ in range(700)
    ]

    def spy_verified(members_df, *args):
        row_counts.append(members_df.count())
        return original_fn(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    df = make_documents_df(spark, list(enumerate(texts)))
    actual = collect_tuples(near_duplicate_components(df, 90))
    assert actual == brute_force_duplicate_groups(
        collect_tuples(df, "doc_id", "text"), 90
    )
    assert 100 < sum(is_kept for *_, is_kept in actual) < 690
    leaf_replication, tile_replication = (count / len(texts) for count in row_counts)
    assert leaf_replication < 8 and tile_replication < 3


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_deduplication_preserves_schema_null_ids_and_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A B"),
        (None, "a b"),
        (5, "a b"),
        (5, "z"),
        (6, None),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (None, "a b"),
        (3, "a b"),
        (5, "z"),
        (6, None),
    ]


def test_leaves_split_at_region_boundary_or_shortest_common_prefix():
    assert leaf_starts(np.array([0, 9, 9, 0, 7, 8, 9, 5, 9, 9, 9]), leaf_size=4) == [
        0,
        3,
        7,
    ]
    assert leaf_starts(np.array([0, 5, 9, 6, 9, 9]), leaf_size=4) == [0, 3]
