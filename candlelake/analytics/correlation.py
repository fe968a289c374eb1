"""Correlations between symbols. Functions take the result of ``vectors.build_return_vectors``.

Daily returns are mostly noise in about 250 dimensions, so no index can safely prune pairs.
The exact methods therefore use tiled matrix multiplication, whose cost is quadratic in the
number of symbols. For larger markets, use the approximate ``correlated_pairs``.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, lit, posexplode, zip_with

from candlelake.analytics.vectors import (
    MAX_BLOCK_SIZE,
    as_lists,
    as_matrix,
    assign_tiles,
    reduce_tiles,
)
from candlelake.operators.components import connected_components
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.ranking import top_n_per_group
from candlelake.workspace import pin

# LSH bucket sizing: the assumed market-driven correlation between unrelated symbols, and the
# target number of symbols per bucket. Both affect performance only.
BACKGROUND_CORRELATION = 0.2
TARGET_BUCKET_SIZE = 256

# Tiles are hash-partitioned, so keeping every core busy requires more tiles than cores.
TILES_PER_CORE = 2

# Signature length, with one bit per random hyperplane.
SIGNATURE_BITS = 512


def _all_pairs_tiles(vectors: DataFrame, block_vectors: int) -> DataFrame:
    """Split all pairs into tiles: several per core, or more if ``block_vectors`` requires it."""
    num_symbols = vectors.count()
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(math.sqrt(2 * TILES_PER_CORE * num_cores)),
        -(-num_symbols // block_vectors),
    )
    members_df = vectors.withColumn("group_size", lit(num_symbols))
    tiles_df = assign_tiles(members_df, max(-(-num_symbols // num_blocks), 1))
    # Fix the partition count, as Spark would otherwise coalesce small but CPU-heavy tiles.
    return tiles_df.repartition(
        num_blocks * (num_blocks + 1) // 2, "tile_row", "tile_column"
    )


def correlated_peers(
    vectors: DataFrame, count: int = 5, block_vectors: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return each symbol's ``count`` most correlated peers, using an exact search."""

    def top_peers_per_row(
        rows: pa.Table, columns: pa.Table, matrix: np.ndarray
    ) -> Iterator[pa.Table]:
        row_idx = np.arange(len(rows))
        symbols = rows["symbol"]
        for _ in range(count):
            best_idx = matrix.argmax(axis=1)
            peers = columns["symbol"].take(best_idx)
            correlations = matrix[row_idx, best_idx]
            matrix[row_idx, best_idx] = -np.inf
            matches = pa.table(
                {"symbol": symbols, "peer": peers, "correlation": correlations}
            )
            yield matches.filter(np.isfinite(correlations))

    def top_peers_in_tile(
        left: pa.Table, right: pa.Table, matrix: np.ndarray
    ) -> pa.Table:
        right_peers = top_peers_per_row(right, left, matrix.T.copy())
        return pa.concat_tables([*top_peers_per_row(left, right, matrix), *right_peers])

    schema = "symbol string, peer string, correlation double"
    candidates_df = reduce_tiles(
        _all_pairs_tiles(vectors, block_vectors), top_peers_in_tile, schema
    )
    top_peers_df = top_n_per_group(
        candidates_df, ["symbol"], [desc("correlation"), "peer"], count
    )
    return top_peers_df.select("symbol", "position", "peer", "correlation")


def _bipartite_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with the lowest row index in its connected component.

    Rows and columns without edges get the placeholder label 0.
    """
    row_labels, column_labels = (
        np.where(adjacency.any(axis=axis), -1, 0) for axis in (1, 0)
    )
    for root in np.flatnonzero(row_labels < 0):
        frontier_rows = [root] if row_labels[root] < 0 else []
        while len(frontier_rows):
            row_labels[frontier_rows] = root
            frontier_columns = np.flatnonzero(
                adjacency[frontier_rows].any(axis=0) & (column_labels < 0)
            )
            column_labels[frontier_columns] = root
            frontier_rows = np.flatnonzero(
                adjacency[:, frontier_columns].any(axis=1) & (row_labels < 0)
            )
    return np.append(row_labels, column_labels)


def correlation_clusters(
    vectors: DataFrame, threshold: float = 0.7, block_vectors: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Cluster symbols into connected components, linking pairs correlated at least ``threshold``.

    Each tile emits one edge per symbol, to the root of its component within the tile. This
    preserves connectivity without emitting every edge, even if thousands of symbols correlate.
    """

    def edges_in_tile(left: pa.Table, right: pa.Table, matrix: np.ndarray) -> pa.Table:
        symbols = pa.concat_tables([left, right])["symbol"]
        adjacency = matrix >= threshold
        roots = symbols.take(_bipartite_component_labels(adjacency))
        degrees = np.append(adjacency.sum(axis=1), adjacency.sum(axis=0))
        return pa.table({"symbol": symbols, "reached": roots, "links": degrees}).filter(
            degrees > 0
        )

    schema = "symbol string, reached string, links bigint"
    edges_df = pin(
        reduce_tiles(_all_pairs_tiles(vectors, block_vectors), edges_in_tile, schema)
    )
    components_df = connected_components(edges_df.select("symbol", "reached")).toDF(
        "symbol", "least"
    )
    members_df = (
        vectors.join(components_df, "symbol", "left")
        .join(
            edges_df.groupBy("symbol").agg(F.sum("links").alias("links")),
            "symbol",
            "left",
        )
        .selectExpr(
            "symbol",
            "coalesce(least, symbol) AS cluster",
            "coalesce(links, 0) AS links",
        )
    )
    sizes_df = members_df.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return skew_safe_join(members_df, sizes_df, "cluster").select(
        "symbol", "cluster", "cluster_size", "links"
    )


def choose_lsh_params(symbols: int, threshold: float, recall: float) -> tuple[int, int]:
    """Return (bands, bits per band) that find a pair at ``threshold`` with the given ``recall``."""

    def collision_probability(correlation: float) -> float:
        return 1 - math.acos(correlation) / math.pi

    num_buckets = max(symbols / TARGET_BUCKET_SIZE, 1)
    bits_per_band = max(
        2,
        math.ceil(
            math.log(num_buckets, 1 / collision_probability(BACKGROUND_CORRELATION))
        ),
    )
    return (
        math.ceil(
            math.log(1 - recall, 1 - collision_probability(threshold) ** bits_per_band)
        ),
        bits_per_band,
    )


def correlated_pairs(
    vectors: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.999,
    seed: int = 0,
    block_vectors: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Find nearly all pairs with a correlation of at least ``threshold``, with no false positives.

    Uses random-hyperplane locality-sensitive hashing (Charikar, STOC 2002), where each band buckets
    the symbols by a few signature bits. Only signatures are replicated per band. Comparing them
    within a bucket prunes most pairs, and full vectors are joined once per remaining candidate.
    Oversized buckets are split into tiles rather than truncated.
    """
    num_bands, bits_per_band = choose_lsh_params(vectors.count(), threshold, recall)
    rng = np.random.default_rng(seed)
    band_bits = np.array(
        [
            rng.choice(SIGNATURE_BITS, bits_per_band, replace=False)
            for _ in range(num_bands)
        ]
    )
    mismatch_rate = math.acos(threshold) / math.pi
    std_error = math.sqrt(mismatch_rate * (1 - mismatch_rate) / SIGNATURE_BITS)
    min_similarity = 1 - 2 * (mismatch_rate + NormalDist().inv_cdf(recall) * std_error)

    def unpack_signatures(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        packed = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8)
        return np.unpackbits(packed).reshape(len(rows), -1)

    def compute_buckets(bits: np.ndarray) -> np.ndarray:
        return bits[:, band_bits] @ (1 << np.arange(bits_per_band))

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (matrix.shape[1], SIGNATURE_BITS)
            )
            bits = matrix @ hyperplanes > 0
            signatures = [row.tobytes() for row in np.packbits(bits, axis=1)]
            columns = [batch["symbol"], signatures, as_lists(compute_buckets(bits))]
            yield pa.record_batch(columns, ["symbol", "signature", "buckets"])

    def normalize_signatures(rows: pa.Table) -> np.ndarray:
        return (unpack_signatures(rows) - np.float32(0.5)) * np.float32(
            2 / math.sqrt(SIGNATURE_BITS)
        )

    def candidates_in_tile(
        left: pa.Table, right: pa.Table, matrix: np.ndarray
    ) -> pa.Table:
        left_idx, right_idx = np.nonzero(matrix >= min_similarity)
        # Deduplicate across bands: emit a pair only from the first band in which it collides.
        band = left["band"][0].as_py()
        earlier_buckets = (
            compute_buckets(unpack_signatures(side)).T[:band] for side in (left, right)
        )
        for left_buckets, right_buckets in zip(*earlier_buckets):
            is_new = left_buckets[left_idx] != right_buckets[right_idx]
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
        return pa.table(
            {
                "one": left["symbol"].take(left_idx),
                "other": right["symbol"].take(right_idx),
            }
        )

    signatures_df = pin(
        vectors.mapInArrow(
            compute_signatures, "symbol string, signature binary, buckets array<bigint>"
        )
    )
    bucket_keys = ["band", "bucket"]
    members_df = signatures_df.select(
        "symbol", "signature", posexplode("buckets").alias(*bucket_keys)
    )
    sizes_df = (
        members_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    tiles_df = assign_tiles(
        skew_safe_join(members_df, sizes_df, *bucket_keys), block_vectors
    )
    candidates_df = reduce_tiles(
        tiles_df,
        candidates_in_tile,
        "one string, other string",
        bucket_keys,
        normalize_signatures,
    )
    dot_product = (
        "aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    )
    return (
        candidates_df.selectExpr(
            "least(one, other) AS symbol_a", "greatest(one, other) AS symbol_b"
        )
        .join(vectors.toDF("symbol_a", "a"), "symbol_a")
        .join(vectors.toDF("symbol_b", "b"), "symbol_b")
        .selectExpr("symbol_a", "symbol_b", f"least({dot_product}, 1) AS correlation")
        .filter(col("correlation") >= threshold)
    )


def _partial_gram_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's flattened day-by-day Gram matrix, with its vector sum as the last row."""
    total = None
    for batch in batches:
        matrix = as_matrix(batch["vector"])
        batch_total = np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        total = batch_total if total is None else total + batch_total
    if total is not None:
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def market_factor(vectors: DataFrame) -> DataFrame:
    """Return each symbol's loading on the first principal component and its explained variance.

    The symbol-by-symbol correlation matrix has the same non-zero eigenvalues as the day-by-day
    Gram matrix. The latter is at most 366 by 366 regardless of the number of symbols, so Spark
    aggregates it in one pass and the eigendecomposition runs on the driver.
    """
    cells_df = vectors.mapInArrow(_partial_gram_matrix, "cell bigint, value double")
    cell_sums = (
        cells_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    factor, explained_share = np.zeros(0), 0.0
    if num_days := math.isqrt(len(cell_sums)):
        totals = cell_sums["value"].to_numpy().reshape(num_days + 1, num_days)
        gram_matrix, vector_sum = totals[:-1], totals[-1]
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        factor = eigenvectors[:, -1] * (
            1 if vector_sum @ eigenvectors[:, -1] >= 0 else -1
        )
        explained_share = float(eigenvalues[-1] / np.trace(gram_matrix))
    terms = zip_with("vector", lit(factor), lambda x, weight: x * weight)
    loading = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    return vectors.select(
        "symbol",
        loading.alias("loading"),
        lit(explained_share).alias("explained_share"),
    )
