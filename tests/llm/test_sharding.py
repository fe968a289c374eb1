"""Tests for shuffled shards: lossless round trip, balanced sizes and reproducible random order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from candlelake.llm import queries
from candlelake.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.samples import make_documents_df, with_conflicting_columns
from tests.support.bars import collect_tuples


def test_write_shards_writes_each_row_once_in_slot_order(spark, tmp_path):
    rows = [(n, "copy" if n % 3 else f"text {n}") for n in range(500)]
    rows += [
        (None, None),
        (1, "copy"),
        (1, "copy"),
        (500, ""),
        (501, "long " * 100_000),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    stale_df = df.selectExpr("*", "'old' AS shard", "'old' AS slot")
    written_df = write_shards(
        stale_df, f"{tmp_path}/shards", shards=7, bucket_bytes=40_000
    )
    assert written_df.columns == [*df.columns, "shard", "slot"]
    assert Counter(written_df.drop("shard", "slot").collect()) == Counter(df.collect())
    for shard in range(7):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) in (72, 73)


def test_shuffle_order_is_uniform_and_depends_only_on_seed(spark):
    def get_shuffled_ids(num_partitions, seed):
        shuffled_df = shuffle_into_shards(
            spark.range(0, 4000, 1, num_partitions), 4, seed
        )
        return np.array(
            [
                row_id
                for _, _, row_id in collect_tuples(shuffled_df, "shard", "slot", "id")
            ]
        )

    baseline = get_shuffled_ids(1, seed=0)
    assert (baseline == get_shuffled_ids(5, seed=0)).all() and (
        baseline == get_shuffled_ids(1, seed=1)
    ).mean() < 0.01
    assert abs(np.corrcoef(baseline, np.arange(4000))[0, 1]) < 0.06
    assert abs((np.diff(baseline) > 0).mean() - 0.5) < 0.03


def test_duplicate_rows_do_not_skew_buckets(spark):
    def shuffle_skewed_rows(num_partitions):
        skewed_df = spark.range(0, 210_000, 1, num_partitions).selectExpr(
            "if(id % 3 = 0, -1, id) AS id"
        )
        shuffled_df = shuffle_into_shards(skewed_df, shards=8).selectExpr(
            "*", "spark_partition_id() bucket"
        )
        return shuffled_df.toArrow().sort_by(
            [("shard", "ascending"), ("slot", "ascending")]
        )

    shuffled = shuffle_skewed_rows(1)
    is_duplicate = shuffled["id"].to_numpy() == -1
    assert len(shuffled) == 210_000 and is_duplicate.sum() == 70_000
    assert np.bincount(shuffled["bucket"]).max() < 1.05 * 210_000 / 8
    assert np.abs(is_duplicate.reshape(8, -1).mean(axis=1) - 1 / 3).max() < 0.02
    assert shuffled.equals(shuffle_skewed_rows(5))


def test_distinct_rows_with_same_string_representation_are_preserved(spark):
    rows = [(["a, b"], {"k": 1}), (["a", "b"], {"k": 1})] * 2 + [(None, None)] * 2
    df = spark.createDataFrame(rows, "copies array<string>, key map<string, int>")
    shuffled_df = shuffle_into_shards(df, shards=2).drop("shard", "slot")
    assert Counter(map(str, shuffled_df.collect())) == Counter(map(str, df.collect()))


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assignments = collect_tuples(
        shuffle_into_shards(spark.range(3), shards=5), "shard", "slot"
    )
    assert len(set(assignments)) == 3 and {slot for _, slot in assignments} == {0}
    assert write_shards(spark.range(0), f"{tmp_path}/shards", shards=2).isEmpty()


def test_order_matches_reference_two_pass_shuffle(spark):
    df = spark.range(300)
    buckets = [[] for _ in range(4)]
    for row_hash, row_id in collect_tuples(
        df.selectExpr("xxhash64(5, string(id), false) AS hash", "id")
    ):
        buckets[row_hash % 4].append(row_id)
    for bucket_id, bucket in enumerate(buckets):
        np.random.default_rng([5, bucket_id]).shuffle(bucket)
    expected = [
        (*divmod(pos, 75), row_id) for pos, row_id in enumerate(sum(buckets, []))
    ]
    assert (
        collect_tuples(shuffle_into_shards(df, shards=4, seed=5), "shard", "slot", "id")
        == expected
    )


def test_shard_manifest_lists_every_document_in_balanced_shards(spark, data_folder):
    folder = f"{data_folder}/sf0.001"
    texts = collect_tuples(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )
    manifest_df = queries.shard_manifest(spark, folder)
    assert collect_tuples(
        manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for n, text in texts
    ]
    assignments = collect_tuples(manifest_df, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(16) for slot in range(counts[shard])
    ]
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1
