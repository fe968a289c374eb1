"""Validate correlation results against the full correlation matrix."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from candlelake.analytics import correlation
from candlelake.analytics.vectors import VECTOR_SCHEMA
from candlelake.queries import research
from tests.support.bars import make_df, collect_tuples


def compute_correlation_matrix(tables):
    series = tables.stated("price_series").to_pandas()
    year_bars = series[series["date"].map(lambda date: date.year) == 2024]
    returns = year_bars.pivot(
        index="date", columns="symbol", values="daily_return"
    ).fillna(0)
    return returns.loc[
        :, (year_bars["symbol"].value_counts() >= 100) & (returns.nunique() > 1)
    ].corr()


def check_peers(rows, matrix):
    assert len(rows) == len({(symbol, peer) for symbol, _, peer, _ in rows})
    assert len(rows) == len(matrix) * min(5, len(matrix) - 1)
    for symbol, rank, peer, value in rows:
        ranked = matrix[symbol].drop(symbol).sort_values(ascending=False)
        assert (value, value) == approx((ranked.iloc[rank - 1], ranked[peer]), abs=1e-9)


def check_clusters(rows, matrix):
    reachable = adjacency = matrix.to_numpy() >= 0.7
    for _ in range(len(matrix).bit_length()):
        reachable = reachable @ reachable
    cluster_ids = matrix.index[reachable.argmax(axis=1)]
    assert rows == list(
        zip(matrix.index, cluster_ids, reachable.sum(axis=1), adjacency.sum(axis=1) - 1)
    )


def check_pairs(rows, matrix):
    expected = {
        (a, b) for (a, b), value in matrix.stack().items() if a < b and value >= 0.8
    }
    actual = {(a, b) for a, b, _ in rows}
    assert (
        len(actual) == len(rows)
        and actual <= expected
        and len(actual) >= int(0.9 * len(expected))
    )
    assert all(value == approx(matrix[a][b], abs=1e-9) for a, b, value in rows)


def check_factor(rows, matrix):
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    expected_loadings = (
        eigenvectors[:, -1]
        * np.sign(eigenvectors[:, -1].sum())
        * np.sqrt(eigenvalues[-1])
    )
    symbols, loadings, variance_ratios = zip(*rows)
    assert symbols == tuple(matrix.index)
    assert loadings == approx(tuple(expected_loadings), abs=1e-9)
    assert variance_ratios == approx((eigenvalues[-1] / len(matrix),) * len(matrix))


@pytest.mark.parametrize(
    ("query", "check"),
    [
        (research.correlated_peers, check_peers),
        (research.correlation_clusters, check_clusters),
        (research.approx_correlated_pairs, check_pairs),
        (research.market_factor, check_factor),
    ],
)
def test_query_matches_full_correlation_matrix(spark, tables, market, query, check):
    for source in (tables, market):
        check(
            collect_tuples(query(spark, source.folder)),
            compute_correlation_matrix(source),
        )


@pytest.mark.parametrize(
    ("operator", "check"),
    [
        (correlation.correlated_peers, check_peers),
        (correlation.correlation_clusters, check_clusters),
        (correlation.correlated_pairs, check_pairs),
    ],
)
def test_small_tiles_handle_chained_correlations_and_duplicate_vectors(
    spark, monkeypatch, operator, check
):
    monkeypatch.setattr("candlelake.analytics.vectors.PIECE_VECTORS", 6)
    noise = np.random.default_rng(3).standard_normal((100, 120))
    chain = [noise[start : start + 6].sum(axis=0) for start in range(30)]
    returns = np.array([*chain, *[noise[50]] * 30, *noise[60:90]])
    centred = returns - returns.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    symbols = [f"S{i:02}" for i in range(len(unit_vectors))]
    vectors = make_df(spark, VECTOR_SCHEMA, list(zip(symbols, unit_vectors.tolist())))
    matrix = pd.DataFrame(returns.T, columns=symbols).corr()
    check(collect_tuples(operator(vectors, block_vectors=16)), matrix)


def test_small_matrix_multiplication_is_split_across_tasks(spark, monkeypatch):
    original_reduce_tiles = correlation.reduce_tiles
    partition_ids = []

    def spy_reduce_tiles(tiled_df, *args):
        tile_partitions = tiled_df.selectExpr(
            "tile_row", "tile_column", "spark_partition_id() AS task"
        )
        partition_ids.extend(row.task for row in tile_partitions.distinct().collect())
        return original_reduce_tiles(tiled_df, *args)

    monkeypatch.setattr(correlation, "reduce_tiles", spy_reduce_tiles)
    vectors = make_df(spark, VECTOR_SCHEMA, [(f"S{i}", [0.6, 0.8]) for i in range(400)])
    assert correlation.correlated_peers(vectors).count() == 5 * 400
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        len(partition_ids) > parallelism and len(set(partition_ids)) > parallelism / 2
    )


def test_lsh_candidate_fraction_decreases_with_symbol_count():
    def estimate_candidate_fraction(symbol_count):
        bands, bits = correlation.choose_lsh_params(
            symbol_count, threshold=0.8, recall=0.999
        )
        return bands / 2**bits

    assert (
        estimate_candidate_fraction(10**8)
        < estimate_candidate_fraction(10**6) / 10
        < 0.001
    )
