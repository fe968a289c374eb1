"""PCA whitening of embeddings that processes each distinct vector only once.

Vectors are deduplicated and their counts stored in ``copies``. The fit weights each vector either
by its count, which gives the covariance of all rows, or by one, so that repeated boilerplate cannot
bias the principal axes. Each distinct vector is whitened once and joined back to its rows. Only the
sums and one dimensions-by-dimensions matrix are collected to the driver.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, lit, struct, xxhash64
from pyspark.sql.types import IntegralType

from candlelake.llm.frames import Batches, concat_ranges, to_lists
from candlelake.workspace import pin

# Axes with less than this fraction of the largest variance contain only rounding error.
MIN_VARIANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """The total ``weight``, weighted ``sums`` and ``covariance`` of a set of vectors.

    Sums of integer vectors are exact. The covariance is normalized by the total weight.
    """

    weight: int
    sums: tuple[int | float, ...]
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A whitening transform and the ``moments`` it was fitted on.

    The columns of ``axes`` are unit vectors, sorted by ``variances`` in descending order.
    """

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / np.trace(self.moments.covariance)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite_sql = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return embeddings.filter(f"size(embedding) > 0 AND {is_finite_sql}")


def _fingerprint() -> Column:
    """Return a 128-bit hash of the embedding, so that the join key is not the full input vector."""
    return array(*(xxhash64(lit(seed), "embedding") for seed in (0, 1))).alias(
        "fingerprint"
    )


def _center_vectors(
    vectors: pa.ListArray, weight: int, sums: tuple[int | float, ...]
) -> np.ndarray:
    """Zero-pad the vectors and subtract their mean.

    The mean is subtracted in two parts, because a single double loses precision for large means.
    """
    lengths = vectors.value_lengths().to_numpy()
    dimensions = len(sums)
    matrix = np.zeros(len(vectors) * dimensions)
    matrix[concat_ranges(np.arange(len(vectors)) * dimensions, lengths)] = (
        vectors.flatten()
    )
    means = [Fraction(total) / weight for total in sums]
    residuals = [float(mean - Fraction(float(mean))) for mean in means]
    return matrix.reshape(-1, dimensions) - np.array(means, float) - residuals


def compute_weighted_moments(
    vectors: DataFrame, column: str, count_copies: bool
) -> Moments:
    """Compute the moments of ``column`` in a materialized table.

    Uses two passes so that the vectors are centred before the covariance is computed.
    """
    weighted_df = vectors.selectExpr(
        f"{column} AS vector", f"{'copies' if count_copies else '1L'} weight"
    )
    is_integral = isinstance(
        weighted_df.schema["vector"].dataType.elementType, IntegralType
    )
    sql_type, python_type = (
        ("decimal(38, 0)", int) if is_integral else ("double", float)
    )
    totals = sorted(
        weighted_df.selectExpr("weight", "posexplode(vector) AS (dimension, x)")
        .groupBy("dimension")
        .agg(F.sum("weight"), F.sum(col("x").cast(sql_type) * col("weight")))
        .collect()
    )
    weight = totals[0][1] if totals else 0
    sums = tuple(python_type(row[2]) for row in totals)

    def compute_partial_scatter(batches: Batches) -> Batches:
        scatter = np.zeros((len(sums), len(sums)))
        for batch in batches:
            centred = _center_vectors(batch["vector"], weight, sums)
            scatter += (centred.T * batch["weight"].to_numpy()) @ centred
        yield pa.record_batch(
            {"cell": np.arange(scatter.size), "scatter": scatter.ravel()}
        )

    scatter_df = (
        weighted_df.mapInArrow(compute_partial_scatter, "cell long, scatter double")
        .groupBy("cell")
        .sum("scatter")
    )
    scatter = scatter_df.toArrow().sort_by("cell").column(1).to_numpy()
    return Moments(weight, sums, scatter.reshape(len(sums), len(sums)) / max(weight, 1))


def deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize each distinct valid ``embedding``, pre-aggregating ``copies`` before the shuffle."""
    return pin(
        _filter_valid_embeddings(embeddings)
        .groupBy("embedding")
        .agg(count("*").alias("copies"))
    )


def fit_whitening(
    distinct_df: DataFrame, components: int | None = None, count_copies: bool = True
) -> Whitening:
    """Fit the top ``components`` principal axes (default: all) to ``deduplicate_vectors`` output.

    Zero-variance axes cannot be whitened and are dropped. Each axis is oriented so that its
    largest-magnitude entry is positive. Axes with equal variances form an arbitrary orthonormal
    basis of their eigenspace.
    """
    moments = compute_weighted_moments(distinct_df, "embedding", count_copies)
    variances, axes = np.linalg.eigh(moments.covariance)
    top_indices = np.flatnonzero(variances > MIN_VARIANCE * variances.max(initial=0))[
        ::-1
    ][:components]
    signs = [
        np.sign(axes[np.abs(axes[:, axis]).argmax(), axis]) for axis in top_indices
    ]
    return Whitening(moments, axes[:, top_indices] * signs, variances[top_indices])


def whiten_distinct(distinct_df: DataFrame, whitening: Whitening) -> DataFrame:
    """Materialize the ``whitened`` form of each vector returned by ``deduplicate_vectors``."""
    weight = whitening.moments.weight
    sums = whitening.moments.sums
    projection = whitening.axes / np.sqrt(whitening.variances)

    @arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        return to_lists(_center_vectors(vectors, weight, sums) @ projection)

    return pin(
        distinct_df.select(
            _fingerprint(), "copies", whiten("embedding").alias("whitened")
        )
    )


def identity_error(whitened_df: DataFrame, count_copies: bool = True) -> float:
    """Return the maximum absolute deviation of the covariance from the identity matrix.

    The covariance is measured on ``whitened_df``, the output of ``whiten_distinct``.
    """
    covariance = compute_weighted_moments(
        whitened_df, "whitened", count_copies
    ).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def join_whitened(embeddings: DataFrame, whitened_df: DataFrame) -> DataFrame:
    """Join the output of ``whiten_distinct`` back to the valid rows, preserving their columns."""
    valid_df = (
        _filter_valid_embeddings(embeddings)
        .drop("whitened")
        .select(struct("*").alias("row"), _fingerprint())
    )
    return valid_df.join(whitened_df, "fingerprint").select("row.*", "whitened")


def whiten_embeddings(
    embeddings: DataFrame, components: int | None = None, count_copies: bool = True
) -> DataFrame:
    """Add ``whitened``: the centred ``embedding`` projected onto unit-variance principal axes.

    Rows whose vector is null, empty or contains a null or non-finite entry are dropped, and shorter
    vectors are treated as zero-padded. Duplicate rows are preserved and get identical results; if
    ``count_copies`` is false, they count once in the fit. If all vectors are equal, ``whitened`` is
    empty. Empty input gives empty output. Other columns pass through, including nulls, and an
    existing ``whitened`` column is replaced.
    """
    distinct_df = deduplicate_vectors(embeddings)
    whitening = fit_whitening(distinct_df, components, count_copies)
    return join_whitened(embeddings, whiten_distinct(distinct_df, whitening))
