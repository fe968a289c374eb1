"""DataFrame and Arrow helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    struct,
    xxhash64,
)

from candlelake.operators.joins import broadcast_if_small

# Process texts in slices of about this size so the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# A task flushes its buffer to the shuffle once it holds this many records.
_SHUFFLE_BATCH_RECORDS = 1 << 18
# Target bucket size: in bytes of input text, or in records if the record count is known.
_TEXT_BYTES_PER_BUCKET = 4 << 20
_RECORDS_PER_BUCKET = 1 << 19

Batches = Iterator[pa.RecordBatch]


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string, keeping its name."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each ``doc_id``, and all rows with a null id."""
    non_null_df = documents.filter("doc_id IS NOT NULL")
    if (
        non_null_df.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .count()
        == 0
    ):
        return documents
    row = struct("*")
    max_row = max_by(row, struct("text", row.cast("string"))).alias("row")
    deduplicated_df = non_null_df.groupBy("doc_id").agg(max_row).select("row.*")
    return deduplicated_df.union(documents.filter("doc_id IS NULL"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty())


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``sample_size`` hash-sampled documents.

    Null labels are ignored. If an id has several labels or texts, the greatest of each is used.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(sample_size)
    )
    examples = select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def lookup_texts(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the ids in ``keys_df``, which should be materialized."""
    doc_ids = keys_df.select("doc_id").distinct()
    return select_id_and_text(documents).join(
        broadcast_if_small(doc_ids, doc_ids.count()), "doc_id", "left_semi"
    )


def split_batch(batch: pa.RecordBatch, row_sizes: np.ndarray) -> Batches:
    """Split a batch into slices of whole rows whose ``row_sizes`` sum to about ``SLICE_BYTES``."""
    slice_ids = np.cumsum(row_sizes, dtype=np.int64) // SLICE_BYTES
    for start, end in pairwise([*run_starts(slice_ids), len(slice_ids)]):
        yield batch.slice(start, end - start)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Apply ``split_batch`` to each batch, using the byte length of a non-null text column."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch[column]).to_numpy())


def flatten_struct_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into their parent row indices and a dict of field arrays."""
    structs = lists.flatten()
    fields = (field.to_numpy(zero_copy_only=False) for field in structs.flatten())
    return lists.value_parent_indices().to_numpy(), dict(
        zip(structs.type.names, fields)
    )


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, *extra_cols: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the ``text`` column and any ``extra_cols``."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = split_batches_by_text_size(
            [pa.record_batch(list(columns), ["text", *extra_cols])]
        )
        return pa.concat_arrays([func(*batch.columns) for batch in slices])

    return arrow_udf(apply_to_slices, result_type)(text_or_empty(), *extra_cols)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated runs of length ``counts``, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = offsets_of(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def span_coverage_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the ``[start, end)`` spans that cover each of ``size`` positions."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one span."""
    return span_coverage_counts(starts, ends, size) > 0


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def reduce_in_buckets(
    texts: DataFrame,
    record_dtype: np.dtype,
    extract_fn: Callable[[pa.RecordBatch], np.ndarray],
    combine_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    reduce_fn: Callable[[np.ndarray], pa.Table],
    schema: str,
    expected_records: int | None = None,
) -> DataFrame:
    """Aggregate small records, hundreds per text, without creating a Spark row for each.

    Each task builds records with ``extract_fn`` and pre-aggregates them with ``combine_fn``, which
    also returns a 64-bit hash per record. Spark shuffles one packed array per task and hash bucket,
    and ``reduce_fn`` processes each bucket in a single call. The number of buckets scales with the
    input so that each fits in memory.
    """
    if expected_records is None:
        text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_buckets = text_bytes // _TEXT_BYTES_PER_BUCKET
    else:
        num_buckets = expected_records // _RECORDS_PER_BUCKET
    num_buckets = max(
        num_buckets, 4 * texts.sparkSession.sparkContext.defaultParallelism
    )

    def pack_buckets(buffer: list[np.ndarray]) -> pa.RecordBatch:
        records, hashes = combine_fn(np.concatenate(buffer))
        bucket_ids = (hashes % np.uint64(num_buckets)).astype(np.int64)
        order = np.argsort(bucket_ids)
        starts = run_starts(bucket_ids[order])
        # Transpose the bytes to column-major order, which compresses far better than row-major.
        byte_matrix = (
            records.take(order)
            .view(np.uint8)
            .reshape(len(order), record_dtype.itemsize)
        )
        payloads = [block.T.tobytes() for block in np.split(byte_matrix, starts[1:])]
        return pa.record_batch(
            {"bucket": bucket_ids[order][starts], "records": payloads}
        )

    def map_partition(batches: Batches) -> Batches:
        buffer, num_buffered = [], 0
        for batch in split_batches_by_text_size(batches):
            buffer.append(extract_fn(batch))
            num_buffered += len(buffer[-1])
            if num_buffered >= _SHUFFLE_BATCH_RECORDS:
                yield pack_buckets(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield pack_buckets(buffer)

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        payloads = (
            np.frombuffer(payload, np.uint8)
            for payload in bucket["records"].to_pylist()
        )
        record_bytes = (
            payload.reshape(record_dtype.itemsize, -1).T.tobytes()
            for payload in payloads
        )
        return reduce_fn(np.frombuffer(b"".join(record_bytes), record_dtype))

    bucketed_df = texts.mapInArrow(map_partition, "bucket long, records binary")
    return bucketed_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)
