"""Approximate nearest neighbour search with multi-probe p-stable LSH.

Each hash table assigns the bucket ``floor((a.x + b) / width)`` for several Gaussian ``a`` (Datar et
al., SoCG 2004). A query also probes adjacent buckets, starting with those across the nearest bucket
boundaries (Lv et al., "Multi-Probe LSH", VLDB 2007). An extra coordinate gives all rows the same
norm, which reduces maximum inner product search to nearest neighbour search.

Candidates are deduplicated across tables before reranking, without a shuffle. A query probes only
the buckets whose cost is below a cutoff, its ``reach``, so one number per table is enough for a
task to tell which of its rows were already candidates in an earlier table.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, size

from candlelake.llm import vectors as V
from candlelake.llm.frames import Batches, concat_ranges, run_starts, to_matrix
from candlelake.schemas import to_ddl
from candlelake.workspace import pin, temporary_pins

# Initial bucket width for unit vectors, and the target number of rows per bucket.
WIDTH, BUCKET_ROWS = 4.0, 32
# Approximate probability that two unrelated rows collide under one hash of that width.
_TARGET_COLLISION_RATE = 0.6

# If this many probes per table miss the target recall, the bucket width is increased instead.
_MAX_PROBES = 1024
_PROBES_PER_STEP = 1 << 18

# Rows this close to a query's cost cutoff are rescored, so rounding errors never drop a candidate.
_TOLERANCE = 1e-4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions. A bucket's key is a random integer combination of its coordinates."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    longest: float
    width: float = WIDTH
    probes: int = _MAX_PROBES

    @staticmethod
    def draw(
        tables: int, num_hashes: int, dimensions: int, longest: float, seed: int
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((tables, num_hashes, dimensions + 1))
        multipliers = rng.integers(-(2**63), 2**63, (tables, num_hashes))
        return HashTables(
            directions, rng.random((tables, num_hashes)), multipliers, longest
        )

    def _positions(
        self, points: np.ndarray, extra_coordinate: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([points, extra_coordinate])
        return (
            np.einsum("nd,thd->nth", augmented, self.directions) / self.width
            + self.shifts
        )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.multipliers).sum(axis=2)

    def row_positions(self, rows: np.ndarray) -> np.ndarray:
        """Return the projections per row, table and hash, in units of the bucket width."""
        scaled = rows / self.longest
        return self._positions(
            scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        )

    def query_positions(self, queries: np.ndarray) -> np.ndarray:
        """Return the projections for queries, normalized because only their direction matters."""
        normalized = queries / np.abs(queries).max(axis=1, keepdims=True)
        normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
        return self._positions(normalized, np.zeros(len(normalized)))

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's bucket key in each table."""
        return self._keys(self.row_positions(rows))

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per query and table, most likely to hold a neighbour first."""
        return self.visits_and_reach(queries)[0]

    def visits_and_reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe sequence and the cost of the first unprobed bucket, per query and table.

        A bucket's cost is the sum of squared distances to the bucket boundaries crossed. Costs
        accumulate one coordinate at a time, so keeping the cheapest prefixes gives the exact order.
        """
        positions = self.query_positions(queries)
        keys = self._keys(positions)[..., None]
        costs = np.zeros(keys.shape)
        for offset, multiplier in zip(
            np.moveaxis(positions % 1, 2, 0), self.multipliers.T
        ):
            offset = offset[..., None]
            multiplier = multiplier[:, None]
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            keys = np.concatenate([keys, keys - multiplier, keys + multiplier], axis=2)
            best_idx = np.argsort(costs, axis=2, kind="stable")[..., : self.probes + 1]
            costs, keys = (
                np.take_along_axis(array, best_idx, axis=2) for array in (costs, keys)
            )
        return keys[..., : self.probes], costs[..., self.probes :].min(
            axis=2, initial=np.inf
        )


def calibrate_probes(
    hashing: HashTables,
    ground_truth: list[tuple[np.ndarray, np.ndarray]],
    recall: float,
) -> HashTables:
    """Return ``hashing`` with the fewest probes that achieve ``recall`` on ``ground_truth``."""
    required_probes = []
    for query, neighbours in ground_truth:
        hits = (
            hashing.visits(query[None]) == hashing.buckets(neighbours)[..., None]
        ).any(axis=1)
        required_probes.extend(
            np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)
        )
    num_probes = (
        sorted(required_probes)[math.ceil(recall * len(required_probes)) - 1]
        if required_probes
        else 1
    )
    if num_probes == np.inf:
        return calibrate_probes(
            replace(hashing, width=1.5 * hashing.width), ground_truth, recall
        )
    num_found = sum(count <= num_probes for count in required_probes)
    _log.info(
        "%d probes per table find %d of %d true neighbours.",
        num_probes,
        num_found,
        len(required_probes),
    )
    return replace(hashing, probes=int(num_probes))


def _exact_neighbours(
    queries: DataFrame, rows: DataFrame, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Collect each query vector with its exact neighbours' vectors; ``queries`` must be small."""
    top_k_df = V.merge_top_k(V.brute_force_search(queries, rows, k), k)
    neighbours_df = (
        rows.join(broadcast(top_k_df), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("vector").alias("vector"))
        .groupBy(col("query_id").alias("vec_id"))
        .agg(collect_list("vector").alias("neighbours"))
    )
    ground_truth = neighbours_df.join(broadcast(queries), "vec_id").collect()
    return [(np.array(row.vector), np.array(row.neighbours)) for row in ground_truth]


def _assign_cells(
    vectors: DataFrame, hashing: HashTables, cells: int, probing: bool
) -> DataFrame:
    """Emit each vector once per cell (a partition of one hash table) in which it has ``buckets``.

    Queries also carry their probe cost cutoff for every table in ``reach``.
    """
    num_tables = len(hashing.shifts)
    batch_size = max(_PROBES_PER_STEP // (num_tables * hashing.probes), 1)
    column_types = dict(vectors.dtypes) | (
        {"reach": "array<double>"} if probing else {}
    )

    def route_to_cells(batches: Batches) -> Batches:
        for input_batch in batches:
            for offset in range(0, len(input_batch), batch_size):
                batch = input_batch.slice(offset, batch_size)
                if probing:
                    keys, cutoffs = hashing.visits_and_reach(V.to_vector_matrix(batch))
                    batch = batch.append_column("reach", pa.array(cutoffs.tolist()))
                else:
                    keys = hashing.buckets(V.to_vector_matrix(batch))[..., None]
                row_table_idx = np.arange(len(batch) * num_tables).reshape(
                    -1, num_tables, 1
                )
                row_cell_keys = (row_table_idx * cells + (keys >> 16) % cells).ravel()
                order = np.argsort(row_cell_keys, kind="stable")
                starts = run_starts(row_cell_keys[order])
                row_idx, cell_ids = np.divmod(
                    row_cell_keys[order][starts], num_tables * cells
                )
                bucket_lists = pa.ListArray.from_arrays(
                    [*starts, len(order)], keys.ravel()[order]
                )
                routed = batch.take(row_idx).append_column("cell", pa.array(cell_ids))
                yield routed.append_column("buckets", bucket_lists)

    return vectors.mapInArrow(
        route_to_cells, to_ddl(dict(column_types, cell="long", buckets="array<long>"))
    )


def _unprobed_mask(offsets: np.ndarray, cutoff: float) -> np.ndarray:
    """Return a mask of the buckets a query does not probe, given its ``offsets`` to their centres."""
    distances = np.maximum(np.abs(offsets) - 0.5, 0)
    # A probe never moves more than one bucket along a single hash.
    distances[distances > 1 - _TOLERANCE] = np.inf
    return (
        np.einsum("ij,ij->i", distances, distances)
        >= max(math.sqrt(cutoff) - _TOLERANCE, 0) ** 2
    )


def new_candidates(
    hashing: HashTables,
    table_index: int,
    rows: np.ndarray,
    queries: np.ndarray,
    probe_buckets: np.ndarray,
    cutoffs: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield, per query, the indices of the ``rows`` probed in this table but in no earlier one."""
    keys = hashing.buckets(rows)[:, table_index]
    order = np.argsort(keys)
    bucket_coords = np.floor(hashing.row_positions(rows)[order, :table_index]).swapaxes(
        0, 1
    )
    keys = keys[order]
    centres = np.ascontiguousarray(bucket_coords + 0.5, np.float32)
    positions = hashing.query_positions(queries).astype(np.float32)
    for buckets, query_positions, query_cutoffs in zip(
        probe_buckets, positions, cutoffs
    ):
        starts = keys.searchsorted(buckets)
        candidates = concat_ranges(starts, keys.searchsorted(buckets, "right") - starts)
        for table_centres, position, cutoff in zip(
            centres, query_positions, query_cutoffs
        ):
            candidates = candidates[
                _unprobed_mask(
                    table_centres.take(candidates, axis=0) - position, cutoff
                )
            ]
        yield order[candidates]


def _rerank(
    asked: pa.Table, held: pa.Table, hashing: HashTables, cells: int, k: int
) -> pa.Table:
    """Score each query's ``new_candidates`` within one cell, using the original vectors."""
    # Sort by bucket for memory locality, since a bucket's rows are read together.
    held = held.take(np.argsort(to_matrix(held["buckets"])[:, 0]))
    ids = held["vec_id"].to_numpy()
    rows = V.to_vector_matrix(held)
    queries = V.to_vector_matrix(asked)

    def score_candidates(
        query_id: int, query: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = indices[ids[indices] != query_id]
        return V.select_top_k(
            ids[indices], V.inner_products(rows.take(indices, axis=0), query), k
        )

    probes = asked["buckets"].to_numpy(), to_matrix(asked["reach"])
    candidates = new_candidates(
        hashing, held["cell"][0].as_py() // cells, rows, queries, *probes
    )
    return V.build_matches_table(
        asked, map(score_candidates, asked["vec_id"].to_numpy(), queries, candidates)
    )


def approximate_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    recall: float = 0.96,
    tables: int = 4,
    calibration_queries: int = 128,
    tile_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, exact ``score``.

    Every row is indexed. Up to ``calibration_queries`` queries are first answered by brute force,
    and the number of probes is tuned to achieve ``recall`` on them. A row that is a candidate in
    several tables is scored once. Queries with fewer than ``k`` candidates fall back to brute
    force, and their count is logged. Skewed buckets are split across tasks, never truncated.

    A query never matches its own ID, and ties go to the smaller ID. Null IDs are excluded, as are
    vectors that are null, empty, all zero or contain a null or non-finite component. Shorter
    vectors are zero-padded. A duplicate ID counts once, with its best score. If either input is
    empty, so is the result. Other columns are ignored.
    """
    spark = rows.sparkSession
    queries, rows = (
        V.filter_valid_vectors(df).filter("exists(vector, x -> x != 0)")
        for df in (queries, rows)
    )
    dimensions = queries.union(rows).agg(F.max(size("vector"))).first()[0] or 1
    with temporary_pins(spark) as pin_temporarily:
        queries, rows = (
            pin_temporarily(V.pad_vectors(df, dimensions).distinct())
            for df in (queries, rows)
        )
        num_rows, max_norm = rows.selectExpr(
            "count(*)", "max(aggregate(vector, 0d, (length, x) -> hypot(length, x)))"
        ).first()
        num_hashes = max(
            round(math.log(1 + num_rows / BUCKET_ROWS, 1 / _TARGET_COLLISION_RATE)), 1
        )
        ground_truth = _exact_neighbours(
            pin_temporarily(V.sample_vectors(queries, calibration_queries, seed)),
            rows,
            k,
        )
        hashing = HashTables.draw(tables, num_hashes, dimensions, max_norm or 1.0, seed)
        hashing = calibrate_probes(hashing, ground_truth, recall)

        num_cells = num_rows // tile_rows + 1
        index_df = pin_temporarily(
            _assign_cells(rows, hashing, num_cells, probing=False)
        )
        probes_df = pin_temporarily(
            _assign_cells(queries, hashing, num_cells, probing=True)
        )
        rerank = partial(_rerank, hashing=hashing, cells=num_cells, k=k)
        matches_df = V.search_in_tiles(
            probes_df, index_df, rerank, 4 * V.TILE_QUERIES, tile_rows
        )
        top_k_df = pin(V.merge_top_k(matches_df, k))
        complete_df = top_k_df.filter(col("rank") == k).selectExpr("query_id AS vec_id")
        incomplete_df = pin_temporarily(
            queries.join(complete_df, "vec_id", "left_anti")
        )
        if not (num_incomplete := incomplete_df.count()):
            return top_k_df
        _log.warning(
            "%d queries met under %d rows and are compared with all.", num_incomplete, k
        )
        fallback_df = V.merge_top_k(V.brute_force_search(incomplete_df, rows, k), k)
        return pin(
            top_k_df.join(complete_df.toDF("query_id"), "query_id", "left_semi").union(
                fallback_df
            )
        )
