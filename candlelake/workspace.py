"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlelake.session import bounded_tasks

# Materializes a DataFrame like ``pin``, but only for the duration of a ``with`` block.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writes_per_session = Counter()
_writes_lock = threading.Lock()


class SharedPath:
    """A path on any Hadoop-compatible file system. Intended for marker files, not data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_empty(self) -> bool:
        return (
            not self.exists()
            or not self._files.listStatusIterator(self._path).hasNext()
        )

    def touch(self) -> None:
        self._files.create(self._path).close()

    def children(self) -> list["SharedPath"]:
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [self / entry.getPath().getName() for entry in entries]

    def _new_folder(self, prefix: str) -> "SharedPath":
        """Create a subfolder whose name is unique across runs."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(folder._path)
        return folder

    def session_folder(self, prefix: str) -> "SharedPath":
        """Create a subfolder that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        self._files.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def work_folder(
        self, prefix: str, keep_on_error: bool = False
    ) -> Iterator["SharedPath"]:
        """Create a temporary subfolder that is deleted when the context exits."""
        folder = self._new_folder(prefix)
        skip_cleanup = keep_on_error
        try:
            yield folder
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._files.delete(folder._path, True)

    @contextmanager
    def marker(self, name: str) -> Iterator[None]:
        """Create a new, empty marker file that is deleted on success and retained on failure."""
        marker_path = (self / name)._path
        self._files.create(marker_path, False).close()
        yield
        self._files.delete(marker_path, False)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="candlelake-")
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return str(
        SharedPath(spark, get_shared_folder(spark)).session_folder(
            f"candlelake-{purpose}"
        )
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each job, unless the session already configures it.

    Shuffle files are not needed once a table is materialized, but by default they occupy executor
    disks until the driver runs garbage collection. The last thread to exit unsets the config.
    """
    with _writes_lock:
        owns_config = (
            spark in _writes_per_session
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_config:
            _writes_per_session[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _writes_lock:
            if owns_config:
                _writes_per_session[spark] -= 1
                if not _writes_per_session[spark]:
                    del _writes_per_session[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a shared Parquet table for the lifetime of the application.

    This truncates the lineage like a checkpoint. Spark can also prune the table's columns and
    knows its actual size, so it broadcasts a small table instead of shuffling the other join side.
    """
    return _materialize_to_parquet(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession, "pin")
    )


def pin_bounded(rows: DataFrame) -> DataFrame:
    """Run ``pin`` under ``bounded_tasks``, for aggregations with nearly as many groups as rows."""
    with bounded_tasks(rows.sparkSession):
        return pin(rows)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``pin`` whose tables are deleted when the context exits."""
    with SharedPath(spark, get_shared_folder(spark)).work_folder(
        "candlelake-spill"
    ) as folder:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, str(folder / uuid.uuid4().hex)
        )


@contextmanager
def spilled(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the context exits, so long-running streams do not leak storage."""
    with temporary_pins(spark) as materialize:
        yield materialize(rows)


def iterate_until_converged(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``has_converged`` is true and materialize the result.

    Each iteration deletes the previous iteration's output.
    """
    spark = rows.sparkSession
    with ExitStack() as stack:
        rows = stack.enter_context(spilled(spark, rows))
        while not has_converged(rows):
            with stack.pop_all():
                rows = stack.enter_context(spilled(spark, step(rows)))
        return pin(rows)
