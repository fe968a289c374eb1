"""Keyed, partitioned Parquet tables with upsert support."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, lit, pmod

from candlelake.operators.keyed import upsert
from candlelake.schemas import INDICATORS, Columns, to_ddl
from candlelake.session import get_task_count
from candlelake.workspace import SharedPath, spilled

# Partition column derived from a hash of the table's first key column.
BUCKET_COLUMN = "bucket"
DEFAULT_BUCKETS = 8

# Indicator columns have high cardinality, so dictionary encoding only adds overhead.
_PLAIN_ENCODING_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in INDICATORS
}

# Files are sorted by key and use small row groups and pages, so selective key lookups can skip most
# rows: row groups by dictionary filtering, and pages by min/max statistics.
PAGE_ROWS, ROW_GROUP_ROWS = 1024, 65_536
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.block.row.count.limit": ROW_GROUP_ROWS,
}

# Maximum number of keys pushed down to Parquet as a set and as equality predicates, respectively.
LISTED_KEYS, SINGLE_KEYS = 10_000, 100
# Spark pushes down IN lists up to this size as individual equality predicates.
_KEYS_PER_LIST = 10

_PENDING = "_pending"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet table with a declared schema and key. Supports one writer at a time.

    Writes use dynamic partition overwrite. Spark does not swap partitions atomically, so a rewrite
    first stages their complete new content under ``_pending``, which readers ignore. If the rewrite
    is interrupted, the next writer republishes the staged copy.
    """

    spark: SparkSession
    path: str
    columns: Columns
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = (BUCKET_COLUMN,)
    buckets: int = DEFAULT_BUCKETS

    @cached_property
    def _folder(self) -> SharedPath:
        return SharedPath(self.spark, self.path)

    def exists(self) -> bool:
        return self._folder.exists()

    def scan(self, **options: str) -> DataFrame:
        """Read the table with all partition columns and access to Spark's file metadata."""
        bucket_schema = (
            {BUCKET_COLUMN: "int"} if BUCKET_COLUMN in self.partition_by else {}
        )
        reader = self.spark.read.schema(to_ddl(self.columns | bucket_schema))
        return reader.options(**options).parquet(self.path)

    def read(self, **options: str) -> DataFrame:
        """Read the declared columns, failing on a missing folder or a corrupt file."""
        return self.scan(**options).select(*self.columns)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if self.exists():
            return self.read()
        null_columns = [
            f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        return self.spark.range(0).selectExpr(*null_columns).limit(0)

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read all stored rows in the partitions affected by ``df``."""
        return self._pruned(self.scan(), df, self.partition_by)

    def in_partitions_of(self, candidates: DataFrame, df: DataFrame) -> DataFrame:
        """Filter ``candidates`` to the table partitions affected by ``df``."""
        return self._pruned(self._with_bucket(candidates), df, self.partition_by)

    def buckets_of(self, df: DataFrame) -> DataFrame:
        """Read every partition that may contain a value from the first key column of ``df``."""
        columns = [
            name for name in self.partition_by if name in (BUCKET_COLUMN, self.keys[0])
        ]
        return self._pruned(self.scan(), df, columns)

    def rows_of(self, wanted: DataFrame, exact: bool = True) -> DataFrame:
        """Look up the rows that match ``wanted`` on the first key column, which must be a string.

        Up to ``LISTED_KEYS`` keys are pushed down as a filter that skips buckets, row groups and
        pages. Larger key sets are semi-joined to their buckets, or, if ``exact`` is false, those
        buckets are returned in full.
        """
        key = self.keys[0]
        keys = wanted.select(key).dropna().distinct()
        key_buckets = (
            keys.select(F.hex(key), self.bucket_of(key))
            .limit(LISTED_KEYS + 1)
            .collect()
        )
        if len(key_buckets) > LISTED_KEYS:
            stored_df = self.buckets_of(keys)
            return (
                stored_df.join(keys, key, "left_semi").select(*self.columns)
                if exact
                else stored_df
            )
        # Hex literals prevent special characters in a key from being parsed as SQL.
        literals = [f"string(X'{hex_key}')" for hex_key, _ in key_buckets]
        in_lists = batched(
            literals, _KEYS_PER_LIST if len(literals) <= SINGLE_KEYS else len(literals)
        )
        key_filter = " OR ".join(
            f"`{key}` IN ({', '.join(in_list)})" for in_list in in_lists
        )
        stored_df = self.scan().filter(key_filter or "false")
        if BUCKET_COLUMN in self.partition_by:
            stored_df = stored_df.filter(
                col(BUCKET_COLUMN).isin({bucket for _, bucket in key_buckets})
            )
        return stored_df.select(*self.columns)

    def write(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the partitions affected by ``df`` with files sorted by key.

        Disable ``shuffle`` if ``df`` is already suitably partitioned. For a bucketed table, that
        means hash-partitioned by the first key into ``tasks`` partitions.
        """
        df = self._with_bucket(df.select(*self.columns))
        if self.keys[0] in self.partition_by:
            # Per-key partitions are tiny, so write exactly one file for each.
            df = df.repartition(self.tasks(), self.keys[0])
        elif shuffle:
            # Salt by key to keep parallelism with few partitions; rebalancing splits oversized ones.
            salted_df = df.withColumn("_spread", self.bucket_of(self.keys[0]))
            df = salted_df.hint("rebalance", *self.partition_by, "_spread").drop(
                "_spread"
            )
        # Append to an empty table so that Spark does not move partitions into place one by one.
        mode = "append" if self._folder.is_empty() else "overwrite"
        (
            df.sortWithinPartitions(*dict.fromkeys(self.partition_by + self.keys))
            .write.partitionBy(*self.partition_by)
            .options(
                partitionOverwriteMode="dynamic",
                **_PLAIN_ENCODING_OPTIONS,
                **_SMALL_ROW_GROUP_OPTIONS,
            )
            .parquet(self.path, mode=mode)
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating by key. Skewed partitions are split across tasks."""
        df = self._with_bucket(df.select(*self.columns))
        if self.partition_by:
            df = df.repartitionByRange(
                self.tasks(), *self.partition_by, F.hash(*self.columns)
            )
        df.write.parquet(self.path, mode="append", partitionBy=list(self.partition_by))

    @contextmanager
    def rewriting(self, df: DataFrame, shuffle: bool = True) -> Iterator[DataFrame]:
        """Overwrite partitions with ``df``, which may derive from them, and yield the staged copy.

        The rewrite stays pending until the with block exits, so the block can update dependent
        tables. Extra columns of ``df`` are kept only in the staged copy. For ``shuffle``, see
        ``write``.
        """
        with (self._folder / _PENDING).work_folder(
            "rewrite", keep_on_error=True
        ) as staging_dir:
            df.write.mode("append").parquet(str(staging_dir))
            staged_df = self.spark.read.schema(df.schema).parquet(str(staging_dir))
            # The marker is deleted before the data, so a partly deleted copy is never published.
            with staging_dir.marker(_READY):
                self.write(staged_df, shuffle)
                yield staged_df

    def recover(self, repair: Callable[[], None] = lambda: None) -> None:
        """Complete any interrupted rewrite, then call ``repair`` to rebuild dependent data."""
        for staging_dir in (self._folder / _PENDING).children():
            if (staging_dir / _READY).exists() and not (
                staging_dir / _PUBLISHED
            ).exists():
                self.write(
                    self.spark.read.schema(to_ddl(self.columns)).parquet(
                        str(staging_dir)
                    )
                )
                repair()
                (staging_dir / _PUBLISHED).touch()

    def upsert(
        self, df: DataFrame, then: Callable[[DataFrame], None] = lambda _: None
    ) -> None:
        """Upsert ``df``, replacing stored rows with matching keys and inserting the rest.

        The ``then`` callback receives the new content of the written partitions.
        """
        if not self.exists():
            self.write(df)
            then(self.read())
            return
        self.recover()
        with (
            spilled(self.spark, df.select(*self.columns)) as updates_df,
            self.rewriting(
                upsert(self.partitions_of(updates_df), updates_df, self.keys)
            ) as merged_df,
        ):
            then(merged_df)

    def tasks(self, row_count: int = 0) -> int:
        """Return a fixed task count, as Spark would coalesce tasks with few bytes but many files.

        It is a multiple of the bucket count and Spark uses the same hash, so each task gets rows
        from only one bucket.
        """
        return -(-get_task_count(self.spark, row_count) // self.buckets) * self.buckets

    def _pruned(
        self, df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Filter ``df`` to the rows that match ``reference_df`` on the given partition ``columns``.

        Years and buckets have low cardinality, so their values are collected into a partition
        filter. A partition column that is the first key is unbounded, so it is semi-joined.
        """
        affected_partitions = self._with_bucket(reference_df).select(*columns)
        excluded_columns = (
            (self.keys[0], BUCKET_COLUMN) if self.buckets == 1 else (self.keys[0],)
        )
        if filter_columns := [name for name in columns if name not in excluded_columns]:
            partition_key = concat_ws("/", *filter_columns)
            df = df.filter(
                partition_key.isin(
                    affected_partitions.agg(collect_set(partition_key)).first()[0]
                )
            )
        if self.keys[0] in columns:
            df = df.join(affected_partitions.distinct(), list(columns), "left_semi")
        return df.select(*self.columns)

    def bucket_of(self, key: Column | str) -> Column:
        """Return the hash bucket for a value of the first key column."""
        return pmod(F.hash(key), lit(self.buckets))

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if BUCKET_COLUMN not in self.partition_by:
            return df
        return df.withColumn(BUCKET_COLUMN, self.bucket_of(self.keys[0]))
