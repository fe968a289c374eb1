"""Find duplicate hashes among the many small records extracted from a corpus."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from candlelake.llm.frames import reduce_in_buckets
from candlelake.llm.words import mix64


def find_colliding_records(
    texts: DataFrame,
    field_dtypes: dict[str, str],
    extract_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
) -> DataFrame:
    """Extract records from ``texts`` with ``extract_fn`` and return those with a duplicate hash.

    ``field_dtypes`` maps field names to NumPy dtypes. The first three fields must be the 64-bit
    hash, the document and the position within it. Only a task's first record for each hash must be
    co-located with those from other tasks. The rest are known duplicates and are salted across
    buckets, so a hash that appears in every text does not cause skew.
    """
    hash_field, doc_field, position_field, *_ = field_dtypes
    record_dtype = np.dtype([*field_dtypes.items(), ("shared", "?")])

    def extract_records(batch: pa.RecordBatch) -> np.ndarray:
        columns = extract_fn(batch)
        return np.rec.fromarrays(
            [*columns, np.zeros(len(columns[0]), bool)], record_dtype
        )

    def flag_duplicates(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        records = records.take(np.argsort(records[hash_field]))
        is_repeat = np.append(
            False, records[hash_field][1:] == records[hash_field][:-1]
        )
        records["shared"] |= is_repeat | np.roll(is_repeat, -1)
        return records, is_repeat

    def assign_salted_keys(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        records, is_repeat = flag_duplicates(records)
        salt = is_repeat * (records[doc_field] + records[position_field])
        return records, mix64((records[hash_field] + salt).view(np.uint64))

    def select_duplicates(records: np.ndarray) -> pa.Table:
        records, _ = flag_duplicates(records)
        return pa.table(
            {name: records[name][records["shared"]] for name in field_dtypes}
        )

    arrow_schema = pa.schema(
        {name: pa.from_numpy_dtype(dtype) for name, dtype in field_dtypes.items()}
    )
    schema = from_arrow_schema(arrow_schema).toDDL()
    return reduce_in_buckets(
        texts,
        record_dtype,
        extract_records,
        assign_salted_keys,
        select_duplicates,
        schema,
    )
