"""Exact top-k search that rules out rows by their distances to pivots.

By the triangle inequality, a query is at least ``|d(q, p) - d(x, p)|`` away from a row, for every
pivot ``p`` (Mico, Oncina and Vidal's LAESA, 1994). As ``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``, the
greatest of these lower bounds caps the row's score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from candlelake.llm import vectors as V
from candlelake.llm.frames import Batches, to_lists, to_matrix
from candlelake.schemas import ddl
from candlelake.workspace import pin

# Caps are widened by this share of the squared lengths involved, far more than any rounding.
_ROUNDING = 1e-9

# Rows are scored in batches that start at this size and grow by this factor.
_FIRST_BATCH, _GROWTH = 64, 4


def _distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows - point, axis=1)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """The origin, and then each time the sample row that is farthest from the pivots so far."""
    pivots = [np.zeros(sample.shape[1])]
    nearest = _distances(sample, pivots[0])
    while len(pivots) < count and nearest.max() > 0:
        pivots.append(sample[nearest.argmax()])
        nearest = np.minimum(nearest, _distances(sample, pivots[-1]))
    return np.array(pivots)


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``distances`` to the pivots, the first of which is its own length."""

    def measure(batches: Batches) -> Batches:
        for batch in batches:
            rows = V.vector_matrix(batch)
            distances = np.column_stack([_distances(rows, pivot) for pivot in pivots])
            yield batch.append_column("distances", to_lists(distances))

    return vectors.mapInArrow(
        measure, ddl(dict(vectors.dtypes, distances="array<double>"))
    )


def score_caps(table: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """The highest score that each row can reach. ``table`` has a line of distances per pivot."""
    apart = np.zeros(table.shape[1])
    gap = np.empty(table.shape[1])
    for line, distance in zip(table, distances):
        np.maximum(
            apart, np.abs(np.subtract(line, distance, out=gap), out=gap), out=apart
        )
    squares = table[0] ** 2 + distances[0] ** 2
    return (squares - apart**2) / 2 + _ROUNDING * (squares + distances.max() ** 2)


def search_in_bound_order(
    ids: np.ndarray,
    rows: np.ndarray,
    caps: np.ndarray,
    own: int,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Score rows from the highest cap down, until no other row can beat or tie the ``k``-th best.

    Returns the best ids, their scores and the number of rows that were scored.
    """
    order = np.argsort(-caps)
    order = order[ids[order] != own]
    best, scores, done = ids[:0], caps[:0], 0
    while done < len(order) and (len(best) < k or caps[order[done]] >= scores[-1]):
        batch = order[done : _GROWTH * done + _FIRST_BATCH]
        if len(best) == k:
            batch = batch[caps[batch] >= scores[-1]]
        scores = np.append(scores, V.inner_products(rows.take(batch, axis=0), query))
        best, scores = V.best_of(np.append(best, ids[batch]), scores, k)
        done += len(batch)
    return best, scores, done


def exact_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    pivots: int = 24,
    pivot_sample: int = 2048,
    tile_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Each query's ``k`` largest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The pivots come from ``pivot_sample`` rows and affect only the time. They rule out most rows
    of clustered data and few of evenly spread data. Queries meet the rows block by block.

    A query never matches its own id, ties go to the smaller id, and with fewer than ``k``
    candidates it gets them all. Null ids and vectors that are null, empty or hold a null or
    non-finite component take no part; shorter vectors are filled with zeros. A repeated id counts
    once, with its best score. No queries or no rows give no result. Other columns are ignored.
    """
    queries, rows = V.usable_vectors(queries), V.usable_vectors(rows)
    dimensions = queries.union(rows).agg(F.max(size("vector"))).first()[0] or 1
    queries, rows = (V.padded(side, dimensions).distinct() for side in (queries, rows))
    sample = [row.vector for row in V.sampled(rows, pivot_sample, seed).collect()]
    points = choose_pivots(np.array(sample or [[0.0] * dimensions]), pivots)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids = held["vec_id"].to_numpy()
        matrix = V.vector_matrix(held)
        table = np.ascontiguousarray(to_matrix(held["distances"]).T)
        columns = (
            asked["vec_id"].to_numpy(),
            V.vector_matrix(asked),
            to_matrix(asked["distances"]),
        )
        return V.matches_table(
            asked,
            (
                search_in_bound_order(
                    ids, matrix, score_caps(table, distances), own, query, k
                )[:2]
                for own, query, distances in zip(*columns)
            ),
        )

    sides = (
        pin(pivot_table(side, points).withColumn("cell", lit(0)))
        for side in (queries, rows)
    )
    return V.merged(V.in_tiles(*sides, search, tile_rows=tile_rows), k)
