"""Registry of delivered archives, deduplicated by content hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from candlelake.operators.archives import inspect_archives, with_checksum
from candlelake.schemas import Columns
from candlelake.sources.table import ParquetTable
from candlelake.streaming.runner import for_each_batch

ARCHIVE_REGISTRY: Columns = {
    "sha256": "string",
    "size": "bigint",
    "deliveries": "bigint",
    "first_archive_id": "bigint",
    "first_landed_at": "timestamp",
    "ok": "boolean",
    "members_count": "int",
}


def get_registry_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the archive registry table, which has one row per content hash."""
    return ParquetTable(spark, path, ARCHIVE_REGISTRY, ("sha256",))


def register_archives(
    archives: DataFrame,
    checkpoint: str,
    register: ParquetTable,
    every: str | None = None,
) -> StreamingQuery:
    """Validate incoming archives, count deliveries per content hash and upsert into ``register``.

    Archives are hashed and validated map-side, so only digests are shuffled and kept in the
    state store.
    """
    arrival = expr(
        "struct(landed_at AS first_landed_at, archive_id AS first_archive_id)"
    )
    delivery_stats = (
        inspect_archives(
            with_checksum(archives.select("archive_id", "landed_at", "content"))
        )
        .groupBy("sha256", "size", "ok", "members_count")
        .agg(count("*").alias("deliveries"), F.min(arrival).alias("earliest"))
        .select("*", "earliest.*")
    )
    return for_each_batch(delivery_stats, register.upsert, checkpoint, every)
