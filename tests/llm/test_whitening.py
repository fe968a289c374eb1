"""Tests comparing embedding whitening with a reference SVD of the full dataset."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlelake.llm import queries
from candlelake.llm.whitening import whiten_embeddings
from tests.llm.samples import with_conflicting_columns
from tests.support.bars import make_df, collect_tuples


def make_embeddings_df(spark, vectors):
    return make_df(
        spark, "vec_id long, embedding array<double>", list(enumerate(vectors))
    )


def whiten_with_svd(
    vectors: np.ndarray, fit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and explained variance ratios for the top ``k`` components."""
    _, singular_values, components = np.linalg.svd(
        fit_vectors - fit_vectors.mean(axis=0), full_matrices=False
    )
    whitened = (
        (vectors - fit_vectors.mean(axis=0))
        @ components[:k].T
        / singular_values[:k]
        * len(fit_vectors) ** 0.5
    )
    return whitened, singular_values[:k] ** 2 / (singular_values**2).sum()


def assert_equal_up_to_sign(actual: np.ndarray, expected: np.ndarray):
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-6
    )


def collect_whitened_matrix(df) -> np.ndarray:
    return np.array([vector for _, vector in collect_tuples(df, "vec_id", "whitened")])


@pytest.mark.parametrize("count_copies", [True, False])
def test_duplicate_weighting_matches_svd_with_large_offset(spark, count_copies):
    rng = np.random.default_rng(0)
    distinct = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1e6
    vectors = np.vstack([distinct, np.repeat(distinct[:1], 100, axis=0), distinct[5:9]])
    result_df = whiten_embeddings(
        make_embeddings_df(spark, vectors.tolist()).repartition(7), 4, count_copies
    )
    expected, _ = whiten_with_svd(vectors, vectors if count_copies else distinct, 4)
    assert_equal_up_to_sign(collect_whitened_matrix(result_df), expected)


def test_drops_invalid_vectors_pads_short_ones_and_handles_degenerate_components(spark):
    invalid_vectors = [None, [], [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    df = make_embeddings_df(
        spark, [[1.0], [-1.0, 0.0, 0.0], [0.0, 1.0], [0.0, -1.0, 0.0], *invalid_vectors]
    )
    df = with_conflicting_columns(df).selectExpr(
        "*", "0 AS whitened", "0 AS fingerprint"
    )
    result_df = whiten_embeddings(df)
    actual = collect_whitened_matrix(result_df)
    assert actual.shape == (4, 2) and actual.T @ actual / 4 == pytest.approx(np.eye(2))
    assert sorted(result_df.columns) == sorted(df.columns)


def test_identical_vectors_have_no_components_and_empty_input_returns_no_rows(spark):
    rows = [(vec_id, [1, 2]) for vec_id in (None, 1, 1)]
    df = make_df(spark, "vec_id long, embedding array<float>", rows)
    assert collect_tuples(whiten_embeddings(df), "vec_id", "whitened") == [
        (None, []),
        (1, []),
        (1, []),
    ]
    assert whiten_embeddings(make_embeddings_df(spark, [])).isEmpty()


def test_query_matches_exact_integer_arithmetic_and_svd(spark, data_folder):
    folder = data_folder / "sf0.01"
    table = pq.read_table(folder / "embeddings.parquet").sort_by("vec_id")
    vectors = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    fit_vectors = np.unique(vectors, axis=0)
    whitened, variance_ratios = whiten_with_svd(vectors, fit_vectors, 16)

    result = (
        queries.whitened_components(spark, str(folder))
        .sort("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 16) for name in result.column_names
    }
    assert_equal_up_to_sign(actual["whitened"], whitened)
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == len(fit_vectors)
    ).all()
    scaled_deviations = len(fit_vectors) * vectors - fit_vectors.sum(axis=0)
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    assert np.allclose(actual["explained"], variance_ratios, rtol=1e-9)
    assert actual["identity_error"].max() < 1e-9
