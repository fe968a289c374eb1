"""Executor-side listing, reading and writing of partitioned Parquet with many small files.

Spark's built-in source tracks every partition on the driver, where discovery is quadratic in the
number of partitions and output files are committed sequentially. This module uses the same
Hive-style partition paths as Spark, so each can read the other's output.
"""

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlelake.functions.paths import is_data_file, is_hidden
from candlelake.operators.expansion import MAX_BATCH_ROWS
from candlelake.schemas import Columns, to_ddl
from candlelake.sources.files import (
    file_opener,
    list_files,
    spread_places,
    write_groups,
)
from candlelake.workspace import SharedPath, pin

# The placeholder for null or empty partition values, and the characters escaped in partition paths.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PATH_ESCAPES = {
    code: f"%{code:02X}" for code in (*range(32), *b"\"#%'*/:=?\\\x7f{[]^")
}


def append_partition_files(
    df: DataFrame, folder: str, partition_by: Sequence[str], order_by: str
) -> None:
    """Append ``df`` as one file per task and output partition, each sorted by ``order_by``."""
    write_id = uuid.uuid4().hex

    def serialize_partition(group: pa.Table) -> tuple[str, pa.Buffer]:
        segments = []
        for name in partition_by:
            value = group[name][0].as_py()
            escaped = (
                _HIVE_DEFAULT_PARTITION
                if value in (None, "")
                else str(value).translate(_PARTITION_PATH_ESCAPES)
            )
            segments.append(f"{name}={escaped}")
        segments.append(f"part-{TaskContext.get().partitionId():05}-{write_id}.parquet")
        sink = pa.BufferOutputStream()
        pq.write_table(group.drop_columns([*partition_by]), sink, store_schema=False)
        return "/".join(segments), sink.getvalue()

    write_groups(
        df.sortWithinPartitions(*partition_by, order_by),
        folder,
        partition_by,
        serialize_partition,
    )
    (SharedPath(df.sparkSession, folder) / "_SUCCESS").touch()


def list_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the data files that are neither hidden nor empty, each with a unique ``file_no``."""
    listing = list_files(spark, folder).where(is_data_file("path") & ~is_hidden("path"))
    non_empty_files = listing.where("length > 0").selectExpr(
        "path AS location", "length"
    )
    return pin(non_empty_files.withColumn("file_no", monotonically_increasing_id()))


def _parse_partition_values(location: str) -> dict[str, str | None]:
    pairs = (
        segment.split("=", 1) for segment in location.split("/")[:-1] if "=" in segment
    )
    return {
        name.lower(): None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }


def _conform_to_schema(
    batch: pa.RecordBatch, constants: dict, schema: pa.Schema
) -> pa.RecordBatch:
    file_columns = dict(zip(map(str.lower, batch.schema.names), batch.columns))
    columns = []
    for name, dtype in zip(map(str.lower, schema.names), schema.types):
        if name in file_columns and name not in constants:
            columns.append(
                file_columns[name]
                if file_columns[name].type == dtype
                else file_columns[name].cast(dtype)
            )
        elif constants.get(name) is None:
            columns.append(pa.nulls(len(batch), dtype))
        else:
            columns.append(
                pa.repeat(pa.scalar(constants[name]).cast(dtype), len(batch))
            )
    return pa.record_batch(columns, schema=schema)


def read_rows(files: DataFrame, folder: str, columns: Columns) -> DataFrame:
    """Read ``columns`` from files returned by ``list_visible_files``, adding each row's ``file_no``.

    Partition values take precedence over file columns, and missing columns are null. An unreadable
    file fails with the same error class as Spark's built-in scan.
    """
    schema = StructType.fromDDL(to_ddl(columns | {"file_no": "bigint"}))
    open_file = file_opener(files.sparkSession, folder)
    arrow_schema = to_arrow_schema(schema)

    def read_file_batches(location: str, file_no: int) -> Iterator[pa.RecordBatch]:
        constants = _parse_partition_values(location) | {"file_no": file_no}
        try:
            with open_file(location) as file:
                parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
                for batch in parquet_file.iter_batches(use_threads=False):
                    yield _conform_to_schema(batch, constants, arrow_schema)
        except (pa.ArrowException, OSError) as error:
            raise OSError(
                f"[FAILED_READ_FILE] The file {location} cannot be read."
            ) from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for file_info in (row for batch in batches for row in batch.to_pylist()):
            for file_batch in read_file_batches(
                file_info["location"], file_info["file_no"]
            ):
                buffer.append(file_batch)
                if (row_count := row_count + len(file_batch)) >= MAX_BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return spread_places(files)[0].mapInArrow(read_partition, schema)
