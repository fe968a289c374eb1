"""Build per-symbol unit vectors of a year's returns and compare them with tiled matrix products."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    dayofyear,
    expr,
    greatest,
    least,
    size,
    sort_array,
    struct,
)

from candlelake.operators.series import as_series
from candlelake.workspace import pin_bounded

VECTOR_SCHEMA = "symbol string, vector array<double>"

# Symbols with fewer bars in the year have too little history to correlate.
MIN_BARS = 100

# Expected vectors per block (about 32 MB). Each vector is replicated to one tile per block.
MAX_BLOCK_SIZE = 16_384

# A tile is multiplied in chunks of at most this many rows and columns.
PIECE_VECTORS = 2048


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _standardise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        days = batch["days"][0].as_py()
        bars = batch["bars"].flatten()
        returns = np.zeros((len(batch), len(days)))
        indices = batch["bars"].value_parent_indices(), np.searchsorted(
            days, bars.field("day")
        )
        returns[indices] = bars.field("daily_return").fill_null(0)
        varies = np.ptp(returns, axis=1) > 0
        centred = returns[varies] - returns[varies].mean(axis=1, keepdims=True)
        vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
        yield batch.select(["symbol"]).filter(varies).append_column(
            "vector", as_lists(vectors)
        )


def build_return_vectors(
    bars: DataFrame, year: int, min_bars: int = MIN_BARS
) -> DataFrame:
    """Build a centred, L2-normalised ``vector`` of each eligible symbol's returns in ``year``.

    The dot product of two vectors is then their Pearson correlation. There is one element per day
    on which any symbol traded, so at most 366, and missing returns are filled with 0. Symbols with
    constant returns are excluded.
    """
    in_year = F.year("date") == year
    day = dayofyear("date")
    return pin_bounded(
        as_series(bars)
        .filter(in_year)
        .groupBy("symbol")
        .agg(collect_list(struct(day.alias("day"), "daily_return")).alias("bars"))
        .filter(size("bars") >= min_bars)
        .withColumn(
            "days", bars.filter(in_year).agg(sort_array(collect_set(day))).scalar()
        )
        .mapInArrow(_standardise, VECTOR_SCHEMA)
    )


def assign_tiles(members: DataFrame, block_size: int = MAX_BLOCK_SIZE) -> DataFrame:
    """Replicate each member of a group of ``group_size`` symbols to every tile it belongs to.

    A group is hash-partitioned into blocks of bounded size, and a tile is a pair of blocks. Each
    pair of members is compared in exactly one tile, and no task holds more than two blocks.
    """
    tile = {
        "tile_row": least("block", "partner"),
        "tile_column": greatest("block", "partner"),
    }
    return (
        members.withColumn("blocks", ceil(col("group_size") / block_size))
        .withColumn("block", expr("pmod(xxhash64(symbol), blocks)"))
        .withColumn("partner", expr("explode(sequence(0, blocks - 1))"))
        .withColumns(tile)
        .drop("group_size", "blocks", "partner")
    )


def reduce_tiles(
    assigned: DataFrame,
    reduce: Callable[[pa.Table, pa.Table, np.ndarray], pa.Table],
    schema: str,
    group: Sequence[str] = (),
    vectors_of: Callable[[pa.Table], np.ndarray] = lambda table: as_matrix(
        table["vector"]
    ),
) -> DataFrame:
    """Multiply each tile's vectors in chunks and aggregate each product with ``reduce``.

    ``reduce`` receives the product's row records and column records, both sorted by symbol, and
    the matrix. Each pair appears in one cell only; the remaining cells are masked with ``-inf``.
    Pairs are never materialised as rows. The matrix buffer is reused for the next product, so
    ``reduce`` must not retain a view of it.
    """

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile, results = tile.sort_by("symbol"), []
        blocks = [tile[axis][0].as_py() for axis in ("tile_row", "tile_column")]
        block_indices = [
            np.flatnonzero(tile["block"].to_numpy() == block) for block in blocks
        ]
        chunks = (
            [*map(np.array, batched(indices, PIECE_VECTORS))]
            for indices in block_indices
        )
        buffer = np.empty(
            math.prod(min(len(indices), PIECE_VECTORS) for indices in block_indices)
        )
        for rows, columns in product(*chunks):
            if blocks[0] != blocks[1] or rows[0] < columns[-1]:
                left, right = tile.take(rows), tile.take(columns)
                matrix = buffer[: len(rows) * len(columns)].reshape(
                    len(rows), len(columns)
                )
                np.matmul(vectors_of(left), vectors_of(right).T, out=matrix)
                np.clip(matrix, -1, 1, out=matrix)
                if blocks[0] == blocks[1]:
                    matrix[rows[:, None] >= columns] = -np.inf
                results.append(reduce(left, right, matrix))
        return pa.concat_tables(results) if results else pa.table({})

    return assigned.groupBy(*group, "tile_row", "tile_column").applyInArrow(
        multiply_tile, schema
    )
