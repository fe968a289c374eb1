"""Incrementally maintained token totals by source, language and tokenizer version.

Each document change is logged as a signed delta: its new counts minus its previous counts. Totals
are additive, so a batch only tokenizes its own documents and adds its deltas to the latest
totals.
"""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, explode

from candlelake.llm.frames import apply_text_udf
from candlelake.llm.tokens import Tokenizer
from candlelake.operators.joins import broadcast_if_small
from candlelake.workspace import SharedPath, spilled

GROUP_KEYS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)
_DELTAS_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(documents: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` per row and tokenizer.

    Texts are not truncated. Null or empty texts have zero tokens. Other columns are ignored.
    """
    encoders = {
        tokenizer.version: tokenizer.encoder(documents.sparkSession)
        for tokenizer in tokenizers
    }

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = [
            [(version, len(encode(text))) for version, encode in encoders.items()]
            for text in texts.to_pylist()
        ]
        return pa.array(counts, pa.map_(pa.string(), pa.int64()))

    token_counts = explode(apply_text_udf(count_batch, "map<string, long>")).alias(
        "tokenizer", "tokens"
    )
    return documents.select("doc_id", "source", "lang", token_counts)


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    sums_df = df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("documents", "tokens"))
    )
    return sums_df.filter("documents != 0 OR tokens != 0")


def _list_markers(marker_dir: SharedPath) -> list[str]:
    return sorted(str(marker).rpartition("/")[2] for marker in marker_dir.children())


class TokenRollup:
    """Token totals stored as a folder of committed batches. Supports one writer at a time.

    Each batch attempt writes its deltas and the new totals under a unique name, then creates an
    empty commit marker. Only committed attempts are read, so batches are atomic and can be retried
    after any failure.

    Every ``snapshot_every`` batches, the log is compacted into a snapshot sorted by id. A batch
    reads previous counts from the latest snapshot and later deltas, filtered to its own id range.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot_every: int = 32):
        self._spark = spark
        self._folder = folder
        self._snapshot_every = snapshot_every
        self._markers = SharedPath(spark, f"{folder}/commits")
        self._snapshot_markers = SharedPath(spark, f"{folder}/snapshot_commits")

    def _commits(self) -> list[str]:
        """Return the commit names in order, formatted as ``<sequence>_<batch id>_<uuid>``."""
        return _list_markers(self._markers)

    def _read(self, table_name: str, schema: str, commits: Sequence[str]) -> DataFrame:
        paths = [f"{self._folder}/{table_name}/{name}" for name in commits]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*paths)

    def _balances(self) -> DataFrame:
        """Return signed rows that sum to each document's current counts, snapshotting if due."""
        commits = self._commits()
        latest_snapshot = _list_markers(self._snapshot_markers)[-1:]
        new_commits = (
            commits[int(latest_snapshot[0].split("_")[0]) :]
            if latest_snapshot
            else commits
        )
        balances_df = self._read("snapshots", _DELTAS_SCHEMA, latest_snapshot)
        balances_df = balances_df.union(
            self._read("deltas", _DELTAS_SCHEMA, new_commits)
        )
        if len(new_commits) < self._snapshot_every:
            return balances_df
        snapshot_name = f"{len(commits):09d}_{uuid.uuid4().hex}"
        snapshot_df = _sum_counts(balances_df, "doc_id", *GROUP_KEYS).orderBy("doc_id")
        snapshot_df.write.parquet(f"{self._folder}/snapshots/{snapshot_name}")
        (self._snapshot_markers / snapshot_name).touch()
        return self._read("snapshots", _DELTAS_SCHEMA, [snapshot_name])

    def batches(self) -> list[int]:
        """Return the ids of the committed batches, oldest first."""
        return [int(name.split("_")[1]) for name in self._commits()]

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` per group, including null sources and languages."""
        return self._read("totals", _TOTALS_SCHEMA, self._commits()[-1:])

    def deltas(self) -> DataFrame:
        """Return the signed delta log. Summing it by document gives the current counts."""
        return self._read("deltas", _DELTAS_SCHEMA, self._commits())

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        ``counts``, in the format returned by ``count_tokens``, is upserted by document and
        tokenizer. ``deleted`` lists the ``doc_id`` values to delete across all tokenizers; deletes
        are applied first. Deleting an unknown id is a no-op, and an empty batch leaves the totals
        unchanged. Rows with the same id are all counted and are replaced together. Rows with a
        null id are counted but can never be updated or deleted.
        """
        if batch_id in self.batches():
            return False
        empty_df = self._read("deltas", _DELTAS_SCHEMA, [])
        upserts_df = (empty_df if counts is None else counts).selectExpr(
            "bigint(doc_id) AS doc_id",
            *(f"string({key}) AS {key}" for key in GROUP_KEYS),
            "1L AS documents",
            "coalesce(bigint(tokens), 0) AS tokens",
        )
        deletes_df = (empty_df if deleted is None else deleted).selectExpr(
            "bigint(doc_id) AS doc_id"
        )
        commit_name = f"{len(self._commits()):09d}_{batch_id:d}_{uuid.uuid4().hex}"
        with spilled(self._spark, upserts_df) as upserts_df:
            keys_df = upserts_df.selectExpr("doc_id", "tokenizer", "false AS gone")
            keys_df = keys_df.union(deletes_df.selectExpr("doc_id", "NULL", "true"))
            num_keys, *id_range = keys_df.selectExpr(
                "count(*)", "min(doc_id)", "max(doc_id)"
            ).first()
            changes_df = keys_df.groupBy("doc_id").agg(
                collect_set("tokenizer").alias("revised"), bool_or("gone").alias("gone")
            )
            retractions_df = (
                self._balances()
                .filter(col("doc_id").between(*id_range))
                .join(broadcast_if_small(changes_df, num_keys), "doc_id")
                .filter("gone OR array_contains(revised, tokenizer)")
                .selectExpr("doc_id", *GROUP_KEYS, "-documents", "-tokens")
            )
            deltas_df = _sum_counts(
                upserts_df.union(retractions_df), "doc_id", *GROUP_KEYS
            )
            deltas_df.write.parquet(f"{self._folder}/deltas/{commit_name}")
        written_df = self._read("deltas", _DELTAS_SCHEMA, [commit_name]).drop("doc_id")
        _sum_counts(self.totals().union(written_df), *GROUP_KEYS).write.parquet(
            f"{self._folder}/totals/{commit_name}"
        )
        (self._markers / commit_name).touch()
        return True

    def apply_feed(self, feed: DataFrame, tokenizers: Sequence[Tokenizer]) -> list[int]:
        """Commit the batches of a change feed in id order and return the newly committed ids.

        Each row has a ``batch_id`` and holds either the current version of a document or, if
        ``deleted`` is true, the id to delete. Committed batches are skipped without tokenizing,
        and rows with a null batch id are ignored. See ``commit`` for other edge cases.
        """
        batch_id_rows = feed.select("batch_id").dropna().distinct().collect()
        pending_ids = sorted(
            {batch_id for (batch_id,) in batch_id_rows} - set(self.batches())
        )
        for batch_id in pending_ids:
            batch_df = feed.filter(col("batch_id") == batch_id)
            counts = count_tokens(batch_df.filter("deleted IS NOT TRUE"), tokenizers)
            self.commit(batch_id, counts, batch_df.filter("deleted"))
        return pending_ids
