"""Tests comparing exact and LSH vector search with brute-force inner product search."""

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from candlelake.llm import queries
from candlelake.llm.multiprobe import HashTables, approximate_neighbours, new_candidates
from candlelake.llm.pivot_search import (
    choose_pivots,
    exact_top_k,
    score_upper_bounds,
    search_in_bound_order,
)
from tests.llm.samples import with_conflicting_columns
from tests.support.bars import make_df, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(matrix, query_stride, k):
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    return [
        (query, rank, row, scores[query, row])
        for query in range(0, len(matrix), query_stride)
        for rank, row in enumerate(
            np.argsort(-scores[query], kind="stable")[:k].tolist(), 1
        )
    ]


def assert_min_recall(actual, matrix, query_stride, k):
    expected = brute_force_top_k(matrix, query_stride, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == approx(matrix[query] @ matrix[row]) for query, _, row, score in actual
    )
    pairs = {row[::2] for row in actual}
    assert len(pairs) == len(actual)
    assert len(pairs & {row[::2] for row in expected}) >= 0.9 * len(expected)


@pytest.fixture(scope="module")
def embeddings(data_folder):
    table = pq.read_table(data_folder / "sf0.1/embeddings.parquet").sort_by("vec_id")
    return np.array(table["embedding"].to_pylist())


@pytest.fixture(scope="module")
def crowded():
    """Return integer-valued vectors with widely varying norms, a third of them identical."""
    rng = np.random.default_rng(6)
    matrix = (
        np.round(rng.standard_normal((600, 8)) * rng.uniform(1, 20, (600, 1))) + 0.0
    )
    matrix[::3] = matrix[0]
    matrix[~matrix.any(axis=1)] = 1
    return matrix


def test_exact_query_matches_brute_force(spark, data_folder, embeddings):
    result_df = queries.top_inner_products(spark, f"{data_folder}/sf0.1")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_tuples(result_df) == brute_force_top_k(
        np.floor(256 * embeddings), 50, 5
    )


def test_lsh_query_reaches_90_percent_recall(spark, data_folder, embeddings):
    actual = collect_tuples(queries.nearest_neighbours(spark, f"{data_folder}/sf0.1"))
    assert_min_recall(actual, embeddings, 20, 20)


def test_search_handles_small_tiles_and_tied_scores(spark, crowded, many_tasks):
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(crowded.tolist())))
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    assert collect_tuples(
        exact_top_k(queries_df, vectors_df, 7, tile_rows=50)
    ) == brute_force_top_k(crowded, 4, 7)
    result_df = approximate_neighbours(
        queries_df, vectors_df, 7, calibration_queries=60, tile_rows=100
    )
    assert_min_recall(collect_tuples(result_df), crowded, 4, 7)


@pytest.mark.parametrize("search", [exact_top_k, approximate_neighbours])
def test_search_handles_edge_case_rows_and_empty_input(spark, search):
    invalid_vectors = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, -1.0]),
        (3, [-1.0, 0.0]),
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (4, [0.0, 0.0]),
    ]
    df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    zero_matches = [(4, 0)] if search is exact_top_k else []
    actual = collect_tuples(search(df.filter("vec_id = 1 OR vec_id >= 10"), df, 5))
    assert actual == [
        (1, rank, *match)
        for rank, match in enumerate([(2, 3), *zero_matches, (3, -1)], 1)
    ]
    assert search(df.limit(0), df.limit(0), 5).isEmpty()


def test_pivots_prune_most_rows_of_clustered_data():
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.standard_normal((20, 32)), 200, axis=0)
    vectors += 0.05 * rng.standard_normal(vectors.shape)
    pivot_distances = np.linalg.norm(
        choose_pivots(vectors, 24)[:, None] - vectors, axis=2
    )
    upper_bounds = score_upper_bounds(pivot_distances, pivot_distances[:, 0])
    assert (upper_bounds >= vectors @ vectors[0]).all()
    top_ids, _, num_scored = search_in_bound_order(
        np.arange(len(vectors)), vectors, upper_bounds, 0, vectors[0], 5
    )
    assert top_ids.tolist() == [
        row for _, _, row, _ in brute_force_top_k(vectors, len(vectors), 5)
    ]
    assert num_scored <= len(vectors) / 10


def test_buckets_are_probed_in_order_of_boundary_distance():
    hash_tables = replace(HashTables.draw(1, 4, 3, longest=1.0, seed=8), probes=20)
    query = np.array([0.6, 0.0, 0.8])
    projection = (
        hash_tables.directions[0, :, :3] @ query / hash_tables.width
        + hash_tables.shifts[0]
    )
    boundary_distances = {-1: projection % 1, 0: np.zeros(4), 1: 1 - projection % 1}
    perturbations = sorted(
        product(boundary_distances, repeat=4),
        key=lambda delta: sum(
            boundary_distances[s][n] ** 2 for n, s in enumerate(delta)
        ),
    )
    keys = (
        np.floor(projection).astype(np.int64) + perturbations[:20]
    ) @ hash_tables.multipliers[0]
    assert hash_tables.visits(query[None]).ravel().tolist() == keys.tolist()


@pytest.mark.parametrize(("hashes", "probes"), [(8, 1), (8, 200), (3, 20), (2, 1024)])
def test_candidates_cover_probed_buckets_and_are_deduplicated(hashes, probes):
    vectors = np.random.default_rng(9).standard_normal((2000, 16))
    max_norm = np.linalg.norm(vectors, axis=1).max()
    query_vectors = vectors[:40]
    hash_tables = replace(
        HashTables.draw(4, hashes, 16, max_norm, 1), probes=probes, width=hashes / 3
    )
    probed_buckets, probe_radius = hash_tables.visits_and_reach(query_vectors)
    probe_counts, candidate_counts = np.zeros(
        (2, len(query_vectors), len(vectors)), int
    )
    for table, buckets in enumerate(hash_tables.buckets(vectors).T):
        candidates = new_candidates(
            hash_tables,
            table,
            vectors,
            query_vectors,
            probed_buckets[:, table],
            probe_radius,
        )
        for query, candidate_indices in enumerate(candidates):
            probe_counts[query] += np.isin(buckets, probed_buckets[query, table])
            candidate_counts[query, candidate_indices] += 1
    assert ((candidate_counts > 0) == (probe_counts > 0)).all()
    # A candidate may repeat only if it is within rounding error of the query's probe radius.
    assert 100 * (candidate_counts > 1).sum() < (probe_counts > 1).sum()
