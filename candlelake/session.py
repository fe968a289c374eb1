"""Spark configuration tuned for these jobs. It affects performance only, never results."""

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Bars have a high parsing cost per byte, so balance tasks by bytes rather than by file count.
    "spark.sql.files.openCostInBytes": "32k",
    # For the same reason, even a small shuffle is worth spreading across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"
_REQUIRE_ALL_CLUSTER_KEYS_KEY = "spark.sql.requireAllClusterKeysForCoPartition"

# Spark sizes tasks by compressed bytes, but a bar is about 20 times larger in memory.
_MAX_BYTE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A row can hold an entire file, so a row limit does not bound the batch size sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Spark coalesces small shuffle partitions but cannot split those of an aggregation.
_PARTITIONS_PER_CORE = 64

# Number of bars, with all their indicators, that one task can sort in memory.
ROWS_PER_TASK = 500_000

_open_blocks = Counter()
_own_settings = {}
_blocks_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("candlelake")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def get_task_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the number of tasks for a stage that Spark cannot size automatically.

    Uses the shuffle partition count if set, else the core count, or more if ``row_count`` needs it.
    """
    default_tasks = int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    return max(default_tasks, -(-row_count // ROWS_PER_TASK))


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _get_bounded_settings(spark: SparkSession) -> dict[str, str | int]:
    cores = spark.sparkContext.defaultParallelism
    get_conf = spark.conf.get
    partitions = int(get_conf(_INITIAL_PARTITIONS_KEY, None) or get_task_count(spark))
    settings = {
        _INITIAL_PARTITIONS_KEY: max(partitions, _PARTITIONS_PER_CORE * cores),
        # A micro-batch passes individual file paths, and by default each gets its own listing task.
        _LISTING_PARALLELISM_KEY: get_conf(_LISTING_PARALLELISM_KEY, None) or cores,
        _PARQUET_CODEC_KEY: get_conf(_PARQUET_CODEC_KEY, None) or "zstd",
        # Allow bars partitioned by symbol to be joined on symbol and date without another shuffle.
        _REQUIRE_ALL_CLUSTER_KEYS_KEY: get_conf(_REQUIRE_ALL_CLUSTER_KEYS_KEY, None)
        or "false",
    }
    for name, max_size in _MAX_BYTE_SETTINGS.items():
        settings[name] = min(
            get_conf(name, None) or max_size, max_size, key=_parse_byte_size
        )
    return settings


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap task size for jobs in this context, so that larger inputs produce more tasks.

    This keeps sorts and aggregations in memory. Output is compressed with Zstandard unless the
    session sets a codec, and any stricter session limits are preserved. The last context to exit,
    on any thread, restores the session's original settings.
    """
    with _blocks_lock:
        if not _open_blocks[spark]:
            settings = _get_bounded_settings(spark)
            _own_settings[spark] = {
                name: spark.conf.get(name, None) for name in settings
            }
            for name, value in settings.items():
                spark.conf.set(name, value)
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _blocks_lock:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                for name, value in _own_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Use ``get_task_count`` state stores instead of Spark's 200 for streams started in context.

    A stream copies the settings when it starts, so the session's are restored on exit.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, get_task_count(spark))
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
