"""Utilities for Spark sessions, shared scratch storage, scoped caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Condition
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12
# Fraction of executor memory that concurrent jobs may use for caching. The rest is for task execution.
CACHE_MEMORY_FRACTION = 0.75

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The log's narrow columns compress so well that one megabyte takes about a second to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per user, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_current_working_tables: ContextVar["WorkingTables | None"] = ContextVar(
    "innermost_tables", default=None
)


def open_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource settings are left to ``spark-submit``."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fadeout-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate lineage by checkpointing to shared storage, preserving partitions and their row order."""
    checkpoint_dir = _get_checkpoint_dir(frame.sparkSession)
    sc = frame.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


def materialize(frame: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Truncate lineage by writing a Parquet table to shared storage, where it survives executor loss.

    ``by`` lists partition columns, for tables later read one partition at a time. The table is never
    cleaned up unless it is written inside a :class:`WorkingTables` scope.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.parquet(path, partitionBy=list(by) or None, compression="zstd")
    table = spark.read.schema(frame.schema).parquet(path)
    if scope := _current_working_tables.get():
        scope._written[path] = table
    return table


class WorkingTables:
    """Context manager that cleans up only the tables written by :func:`materialize` within its scope.

    Tables are deleted on exit, except those passed to the last :meth:`keep_only` call, which are
    transferred to the parent scope. If the block raises, all of its tables are deleted.
    """

    def __init__(self) -> None:
        self._written: dict[str, DataFrame] = {}
        self._kept: tuple[DataFrame, ...] = ()

    def __enter__(self) -> "WorkingTables":
        self._entry = _current_working_tables.set(self)
        return self

    def __exit__(self, exc_type, *_) -> None:
        _current_working_tables.reset(self._entry)
        self.keep_only(*(() if exc_type else self._kept))
        if parent_scope := _current_working_tables.get():
            parent_scope._written |= self._written

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all other tables in this scope now. Pass the exact objects returned by :func:`materialize`."""
        retained = {
            path: table
            for path, table in self._written.items()
            if any(table is df for df in tables)
        }
        if len(retained) != len(tables):
            raise ValueError(
                "only a table that was materialized inside the block can be kept"
            )
        for path in self._written.keys() - retained.keys():
            filesystem, hadoop_path = resolve_path(
                self._written[path].sparkSession, path
            )
            filesystem.delete(hadoop_path, True)
        self._written, self._kept = retained, tables


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, by default in memory and on disk."""
    if frame.is_cached:
        yield frame
        return
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


class CacheLimiter:
    """Limits concurrent actions so that their cached data fits in executor memory."""

    def __init__(self) -> None:
        self._n_taken = 0
        self._freed = Condition()

    @contextmanager
    def taken(self, spark: SparkSession, n_bytes: int) -> Iterator[None]:
        """Wait for ``n_bytes`` of cache and reserve it until exit. An action exceeding total capacity runs alone."""
        with self._freed:
            self._freed.wait_for(
                lambda: not self._n_taken
                or self._n_taken + n_bytes <= cache_bytes(spark)
            )
            self._n_taken += n_bytes
        try:
            yield
        finally:
            with self._freed:
                self._n_taken -= n_bytes
                self._freed.notify_all()


def cache_bytes(spark: SparkSession) -> float:
    """Return the cache capacity of the current executors, in bytes."""
    memory_statuses = spark._jsc.sc().getExecutorMemoryStatus().values().toVector()
    capacities = [memory_statuses.apply(i)._1() for i in range(memory_statuses.size())]
    # The driver is also listed, without a distinct name, and only caches data when it is the sole entry.
    return CACHE_MEMORY_FRACTION * (sum(capacities) - max(capacities) or capacities[0])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Iterative training leaves most of the cluster idle between short jobs, so concurrency improves utilisation.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently."""
    return run_concurrently(spark, (partial(action, item) for item in items))
