"""Shared utilities for exact and approximate vector search.

Both take queries and rows with ``vec_id`` and ``embedding`` columns, and score by inner product.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    concat,
    expr,
    lit,
    size,
    xxhash64,
)

from candlelake.llm.frames import offsets_of, to_matrix
from candlelake.operators.joins import skew_safe_join

# A query's top matches within one tile, as parallel arrays.
MATCHES_SCHEMA = "query_id long, ids array<long>, scores array<double>"

TILE_QUERIES, TILE_ROWS = 1024, 16_384

# Number of groups per query in the first stage of the two-stage merge of per-tile results.
_MERGE_GROUPS = 8


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id and a non-empty, finite embedding.

    Float embeddings are not widened, which halves the shuffle size. All arithmetic uses doubles.
    """
    element_type = (
        "float" if dict(df.dtypes)["embedding"] == "array<float>" else "double"
    )
    vectors = df.selectExpr(
        "bigint(vec_id) vec_id", f"cast(embedding AS array<{element_type}>) vector"
    )
    is_finite_sql = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND size(vector) > 0 AND {is_finite_sql}"
    )


def pad_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Zero-pad vectors to ``dimensions``, which leaves inner products unchanged."""
    padding = array_repeat(expr("0F"), dimensions - size("vector"))
    return vectors.withColumn("vector", concat("vector", padding))


def sample_vectors(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample at most ``count`` rows by hash, so that the result is independent of partitioning."""
    return vectors.orderBy(xxhash64(lit(seed), "vec_id", "vector")).limit(count)


def to_vector_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a matrix of doubles."""
    return to_matrix(table["vector"]).astype(np.float64, copy=False)


def inner_products(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute the inner product of each row of ``matrix`` with ``query``.

    Unlike a BLAS product, the summation order is fixed, so equal vectors get identical scores.
    """
    return np.einsum("ij,j->i", matrix, query)


def select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids with their best scores, breaking ties by smaller id."""
    if len(scores) > 2 * k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        if len(set(ids[top_mask].tolist())) >= k:
            ids, scores = ids[top_mask], scores[top_mask]
    order = np.lexsort((ids, -scores))
    if len(set(ids[order[:k]].tolist())) < len(order[:k]):
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return ids[order[:k]], scores[order[:k]]


def build_matches_table(
    queries: pa.Table, matches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Build a ``MATCHES_SCHEMA`` table from the ids and scores matched for each query."""
    ids, scores = zip(*matches)
    offsets = offsets_of([len(match_ids) for match_ids in ids])
    list_columns = [
        pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
        for arrays in (ids, scores)
    ]
    return pa.table([queries["vec_id"], *list_columns], ["query_id", "ids", "scores"])


def search_in_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    tile_queries: int = TILE_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run ``search_fn`` on the queries and vectors of each ``cell``, giving ``MATCHES_SCHEMA`` rows.

    Both sides of a large cell are hash-partitioned by id, so each call receives at most roughly
    ``tile_queries`` queries and ``tile_rows`` vectors. Query-vector pairs are never materialized
    as rows.
    """

    def count_partitions(df: DataFrame, part_col: str, part_size: int) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(F.count("*") / part_size).alias(f"{part_col}s")
        )

    def assign_tiles(df: DataFrame, part_col: str, other_part_col: str) -> DataFrame:
        return skew_safe_join(df, partition_counts, "cell").select(
            # Re-alias the columns to avoid ambiguity when both sides come from the same table.
            *(col(name).alias(name) for name in df.columns),
            expr(f"pmod(xxhash64(vec_id), {part_col}s) AS {part_col}"),
            expr(f"explode(sequence(0, {other_part_col}s - 1)) AS {other_part_col}"),
        )

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return (
            search_fn(query_table, vector_table)
            if len(query_table) and len(vector_table)
            else pa.table({})
        )

    partition_counts = count_partitions(queries, "query_part", tile_queries).join(
        count_partitions(vectors, "part", tile_rows), "cell"
    )
    tile_keys = ["cell", "query_part", "part"]
    return (
        assign_tiles(queries, "query_part", "part")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(vectors, "part", "query_part").groupBy(*tile_keys))
        .applyInArrow(search_tile, MATCHES_SCHEMA)
    )


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-tile matches into the top ``k`` for each query.

    The result has the columns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    sort_matches_sql = "sort_array(flatten(collect_list(best))) AS best"
    deduplicate_sql = (
        "filter(best, (match, at) -> array_position(ids, match.vec_id) = at + 1)"
    )
    top_matches_df = matches.selectExpr(
        "query_id",
        f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS part",
        "zip_with(scores, ids, (score, id) -> struct(0 - score AS loss, id AS vec_id)) AS best",
    )
    for group_keys in (["query_id", "part"], ["query_id"]):
        top_matches_df = (
            top_matches_df.groupBy(*group_keys)
            .agg(expr(sort_matches_sql))
            .selectExpr("*", "explode(array(best.vec_id)) AS ids")
            .selectExpr(*group_keys, f"slice({deduplicate_sql}, 1, {k}) AS best")
        )
    return top_matches_df.selectExpr(
        "query_id", "posexplode(best) AS (at, match)"
    ).selectExpr(
        "query_id",
        "at + 1 AS rank",
        "match.vec_id AS vec_id",
        "0 - match.loss AS score",
    )


def brute_force_search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Score a few ``queries`` against all ``vectors`` by tile, giving ``MATCHES_SCHEMA`` rows."""

    def score_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        ids = vector_table["vec_id"].to_numpy()
        matrix = to_vector_matrix(vector_table)
        return build_matches_table(
            query_table,
            (
                select_top_k(
                    ids[ids != query_id],
                    inner_products(matrix, query)[ids != query_id],
                    k,
                )
                for query_id, query in zip(
                    query_table["vec_id"].to_numpy(), to_vector_matrix(query_table)
                )
            ),
        )

    input_dfs = (df.withColumn("cell", size("vector")) for df in (queries, vectors))
    return search_in_tiles(*input_dfs, score_tile)
