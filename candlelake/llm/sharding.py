"""Two-pass external shuffle of a corpus into shards.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second shuffles
and writes each bucket. Concatenated, the buckets form a uniform permutation of the corpus, which
is split into shards of equal row counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from candlelake.llm.frames import Batches, offsets_of
from candlelake.operators.joins import broadcast_if_small
from candlelake.workspace import pin, spilled

_ROWS_PER_BATCH = 1024
_BYTES_PER_VALUE = 8
_COPIES_PER_CHUNK = 1 << 16


def _hash_rows(df: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` as a struct with its estimated ``size`` and a null-aware ``hash``."""
    string_cols = [df[index].cast("string") for index in range(len(df.columns))]
    size = sum(zeroifnull(octet_length(column)).cast("long") for column in string_cols)
    return df.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), *string_cols, *map(isnull, string_cols)).alias("hash"),
        (size + _BYTES_PER_VALUE * len(string_cols)).alias("size"),
    )


def _rehash_duplicates(duplicates_df: DataFrame, num_partitions: int) -> DataFrame:
    """Give each duplicate row its own hash by salting it with the row's copy index.

    Duplicates are counted and then regenerated in chunks, so no task has to hold all copies.
    """
    grouped = duplicates_df.groupBy("hash", col("row").alias("key"))
    counts_df = pin(
        grouped.agg(first("row").alias("row"), count("*").alias("copies")).drop("key")
    )
    copy_indices_sql = (
        f"sequence(start, least(start + {_COPIES_PER_CHUNK}, copies) - 1)"
    )
    return (
        counts_df.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK})) AS start"
        )
        .repartition(num_partitions, "hash", "start")
        .selectExpr("row", "hash", f"explode({copy_indices_sql}) AS number")
        .selectExpr("row", "xxhash64(hash, number) AS hash")
    )


def _partition_into_buckets(
    df: DataFrame, seed: int, min_buckets: int, bucket_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return ``row`` and ``hash`` with one partition per bucket, and each bucket's row count."""
    hashed_df = _hash_rows(df, seed)
    stats_df = hashed_df.groupBy("hash").agg(
        count("*").alias("copies"), F.sum("size").alias("size")
    )
    with spilled(df.sparkSession, stats_df) as stats_df:
        total_bytes, num_dup_hashes = stats_df.selectExpr(
            "zeroifnull(sum(size))", "count_if(copies > 1)"
        ).first()
        num_buckets = max(min_buckets, -(-total_bytes // bucket_bytes))
        bucket_id = pmod("hash", lit(num_buckets)).cast("int")
        hashed_df, row_hashes_df = hashed_df.drop("size"), stats_df.filter(
            "copies = 1"
        ).select("hash")
        if num_dup_hashes:
            dup_hashes_df = broadcast_if_small(
                pin(stats_df.filter("copies > 1").select("hash")), num_dup_hashes
            )
            rehashed_df = _rehash_duplicates(
                hashed_df.join(dup_hashes_df, "hash", "left_semi"), num_buckets
            )
            hashed_df = hashed_df.join(dup_hashes_df, "hash", "left_anti").unionByName(
                rehashed_df
            )
            row_hashes_df = row_hashes_df.union(rehashed_df.select("hash"))
        # Collects only one count per bucket, i.e. per second-pass task.
        counts_table = (
            row_hashes_df.groupBy(bucket_id.alias("bucket")).count().toArrow()
        )
    bucket_counts = np.zeros(num_buckets, np.int64)
    bucket_counts[counts_table["bucket"].to_numpy()] = counts_table["count"].to_numpy()
    return hashed_df.repartitionById(num_buckets, bucket_id), bucket_counts


def shuffle_into_shards(
    df: DataFrame, shards: int = 16, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Shuffle ``df`` and assign each row a zero-based ``shard`` and ``slot`` within that shard.

    Shard row counts differ by at most one. The order depends only on the data and the arguments,
    so task retries are deterministic. The hash covers the whole row, so a large source or a
    heavily duplicated text does not cause skew.

    All rows and columns are preserved, including null and empty values. Duplicate rows are
    distributed independently, and a row larger than ``bucket_bytes`` enlarges its bucket. Empty
    input produces no shards. Existing ``shard`` and ``slot`` columns are replaced.
    """
    bucketed_df, bucket_counts = _partition_into_buckets(
        df.drop("shard", "slot"), seed, shards, bucket_bytes
    )
    num_buckets = len(bucket_counts)
    bucket_offsets = df.sparkSession.sparkContext.broadcast(offsets_of(bucket_counts))
    shard_offsets = -(-np.arange(shards) * bucket_counts.sum() // shards)

    def shuffle_bucket(batches: Batches) -> Batches:
        if not (buffered_batches := list(batches)):
            return
        table = pa.concat_batches(buffered_batches)
        buffered_batches.clear()
        hashes = table["hash"].to_numpy()
        bucket_id = int(hashes[0]) % num_buckets
        # Sort first because input order is nondeterministic. NumPy's shuffle uses Fisher-Yates.
        order = np.argsort(hashes)
        np.random.default_rng([seed % 2**64, bucket_id]).shuffle(order)
        for start in range(0, len(order), _ROWS_PER_BATCH):
            indices = order[start : start + _ROWS_PER_BATCH]
            positions = (
                bucket_offsets.value[bucket_id] + start + np.arange(len(indices))
            )
            shard_ids = (
                np.searchsorted(shard_offsets, positions, "right").astype(np.int32) - 1
            )
            columns = [
                table["row"].take(indices),
                shard_ids,
                positions - shard_offsets[shard_ids],
            ]
            yield pa.record_batch(columns, ["row", "shard", "slot"])

    schema = (
        StructType([bucketed_df.schema["row"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    return bucketed_df.mapInArrow(shuffle_bucket, schema).select(
        "row.*", "shard", "slot"
    )


def write_shards(
    df: DataFrame,
    output_path: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to a new ``output_path`` and read it back.

    Each ``shard=N`` partition has one file per bucket; reading them by filename gives slot order.
    """
    shuffled_df = shuffle_into_shards(df, shards, seed, bucket_bytes)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_path)
    written_df = df.sparkSession.read.schema(shuffled_df.schema).parquet(output_path)
    return written_df.select(*(f"`{name}`" for name in shuffled_df.columns))
