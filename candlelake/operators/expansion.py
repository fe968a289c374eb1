"""Flat-map rows with a Python function, emitting Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Flush a batch when its total string and binary length, or its row count, reaches these limits.
MAX_BATCH_CHARS = 16 * 1024 * 1024
MAX_BATCH_ROWS = 10_000


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict | pa.RecordBatch]],
    added_schema: pa.Schema,
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each row, prefixing its outputs with the input columns except ``drop_cols``.

    ``func`` may yield individual rows or record batches.
    """

    def build_batch(
        passthrough: pa.RecordBatch, indices: list[int], rows: list | pa.RecordBatch
    ):
        left = passthrough.take(pa.array(indices, pa.int32()))
        right = (
            pa.RecordBatch.from_pylist(rows, added_schema)
            if isinstance(rows, list)
            else rows
        )
        return pa.record_batch(
            left.columns + right.columns, left.schema.names + added_schema.names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(drop_cols)
            parent_indices = []
            buffer = []
            size = 0
            for parent_index in range(len(batch)):
                for row in func(batch.slice(parent_index, 1).to_pylist()[0]):
                    if isinstance(row, pa.RecordBatch):
                        yield build_batch(passthrough, [parent_index] * len(row), row)
                        continue
                    parent_indices.append(parent_index)
                    buffer.append(row)
                    size += sum(
                        len(value)
                        for value in row.values()
                        if isinstance(value, str | bytes)
                    )
                    if size >= MAX_BATCH_CHARS or len(buffer) >= MAX_BATCH_ROWS:
                        yield build_batch(passthrough, parent_indices, buffer)
                        parent_indices, buffer, size = [], [], 0
            if buffer:
                yield build_batch(passthrough, parent_indices, buffer)

    schema = StructType([*df.drop(*drop_cols).schema, *from_arrow_schema(added_schema)])
    return df.mapInArrow(expand_batches, schema)
