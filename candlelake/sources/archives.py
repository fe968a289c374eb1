"""Read folders of downloaded ZIP archives of any size.

Archives are never fully loaded into memory. A large one is split using its central directory, and
each split's members are decompressed as streams in one task while another task hashes the file.
"""

import hashlib
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from candlelake.operators.archives import BLOCKS_SCHEMA, read_member_blocks
from candlelake.operators.keyed import union_all
from candlelake.sources.files import StorageError, list_files, read_files
from candlelake.workspace import Materializer, SharedPath, pin

# Members are grouped into one split until it reaches this many compressed bytes.
SPLIT_BYTES = 8 * 1024 * 1024

_CHECKSUM_SCHEMA = pa.schema({"sha256": pa.string(), "size": pa.int64()})
_SPLIT_SCHEMA = pa.schema(
    {"first": pa.int32(), "end": pa.int32(), "share_length": pa.int64()}
)


def list_landed_files(
    spark: SparkSession,
    folder: str,
    use_file_times: bool = True,
    names: DataFrame | None = None,
) -> DataFrame:
    """Recursively list the files under ``folder``, including hidden and empty ones.

    ``landed_at`` is the modification time. Disable ``use_file_times`` for a copied folder, whose
    timestamps are unreliable; files are then ordered by path. Restored archives get their id, path
    and arrival time from ``names`` instead, joined on ``location``.
    """
    files = list_files(spark, folder).select(
        col("path").alias("location"),
        "length",
        expr("bigint(NULL) AS archive_id"),
        concat(lit(f"{SharedPath(spark, folder)}/"), "path").alias("path"),
        when(lit(use_file_times), col("modified_at")).alias("landed_at"),
    )
    if names is None:
        return files
    return files.select("location", "length").join(names, "location", "right")


def list_archives(
    spark: SparkSession,
    folder: str,
    use_file_times: bool = True,
    names: DataFrame | None = None,
) -> DataFrame:
    """Return the ``.zip`` files from ``list_landed_files``."""
    return list_landed_files(spark, folder, use_file_times, names).filter(
        "endswith(location, '.zip')"
    )


def _compute_checksum(file: BinaryIO) -> dict:
    return {
        "sha256": hashlib.file_digest(file, "sha256").hexdigest(),
        "size": file.tell(),
    }


def with_streamed_checksum(files: DataFrame, folder: str) -> DataFrame:
    """Add ``sha256`` and ``size`` to a materialized file listing, or ``error`` if opening fails."""
    return read_files(
        files, folder, lambda file, _: [_compute_checksum(file)], _CHECKSUM_SCHEMA
    )


@contextmanager
def _suppress_corruption_errors() -> Iterator[None]:
    """Suppress errors from corrupt data. The catch is broad as exception types vary by codec."""
    try:
        yield
    except (MemoryError, StorageError):
        raise
    except Exception:
        return


def _plan_archive_splits(
    file: BinaryIO, archive: dict, share_bytes: int
) -> Iterator[dict]:
    """Yield a checksum-only split, then ranges of members from the central directory."""
    yield {"first": None, "end": 0, "share_length": archive["length"]}
    member_sizes, first, split_size = [], 0, 0
    with _suppress_corruption_errors():
        member_sizes = [info.compress_size for info in zipfile.ZipFile(file).infolist()]
    for end, member_size in enumerate(member_sizes, start=1):
        split_size += member_size
        if split_size >= share_bytes or end == len(member_sizes):
            yield {"first": first, "end": end, "share_length": split_size}
            first, split_size = end, 0


def read_share(file: BinaryIO, share: dict) -> Iterator[dict]:
    """Yield the text blocks of members ``first`` to ``end``, then an overall ``ok`` status row.

    The split with no ``first`` member also computes the file's checksum.
    """
    status = {"ok": False, "member_no": 0} | (
        _compute_checksum(file) if share["first"] is None else {}
    )
    with _suppress_corruption_errors():
        archive = zipfile.ZipFile(file)
        numbered_members = list(enumerate(archive.infolist(), start=1))
        for member_no, info in numbered_members[share["first"] : share["end"]]:
            with archive.open(info) as member:
                for block in read_member_blocks(member):
                    if not info.is_dir():
                        yield {
                            "ok": True,
                            "member_no": member_no,
                            "member": info.filename,
                            **block,
                        }
        status["ok"] = True
    yield status


def read_archive_blocks(
    archives_df: DataFrame,
    folder: str,
    materialize: Materializer = pin,
    share_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the valid archives in a listing as text blocks, in the ``extract_text_blocks`` format.

    Every archive also gets a status row (member 0) with ``ok``, ``sha256``, ``size`` and, if it
    could not be opened, ``error``. Members are decompressed only once: their text is materialized
    as it is read, then filtered out if any task found the archive corrupt.
    """
    archives_df = materialize(archives_df)
    key_cols = ["archive_id", "path", "landed_at"]
    is_large = expr(f"(length > {share_bytes}) IS TRUE")
    splits_df = archives_df.filter(~is_large).selectExpr(
        "*", "int(NULL) AS first", "int(NULL) AS end"
    )
    if not archives_df.filter(is_large).isEmpty():
        plan_splits = partial(_plan_archive_splits, share_bytes=share_bytes)
        planned_splits_df = read_files(
            archives_df.filter(is_large), folder, plan_splits, _SPLIT_SCHEMA
        )
        planned_splits_df = planned_splits_df.withColumn(
            "length", col("share_length")
        ).select(splits_df.columns)
        splits_df = materialize(splits_df.union(planned_splits_df))

    blocks_df = read_files(
        splits_df, folder, read_share, pa.schema([*BLOCKS_SCHEMA, *_CHECKSUM_SCHEMA])
    )
    blocks_df = materialize(blocks_df.drop("location", "length", "first", "end"))
    status_aggs = [
        F.max(name).alias(name) for name in (*_CHECKSUM_SCHEMA.names, "error")
    ]
    status_df = blocks_df.filter("member_no = 0 OR error IS NOT NULL")
    failed_paths_df = materialize(status_df.filter("ok IS NOT TRUE").select("path"))
    return union_all(
        blocks_df.filter("member_no > 0").join(failed_paths_df, "path", "left_anti"),
        status_df.groupBy(*key_cols)
        .agg(expr("bool_and(ok IS TRUE) AS ok"), *status_aggs)
        .selectExpr("*", "0 AS member_no", "0L AS first_line_no"),
    )
