"""Spark session defaults and shared scratch storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from nightledger.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Keep streaming state on disk because the set of processed request IDs outgrows the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Split join partitions skewed by high-volume subjects, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, making them slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Every micro-batch reuses the same generated classes, which exceed the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Use hash aggregation for sketches instead of falling back to sorting beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording the call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scoped_folders: ContextVar[list[Location]] = ContextVar("scoped_folders")


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("nightledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return temporary_settings(spark, missing_settings)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the file scan created by ``read_fn``, with ``settings`` applied only to that scan.

    A scan uses the configuration of the session that created it, regardless of when or where it
    runs. It is therefore created in an isolated session and shared through a global temp view.
    """
    if not settings:
        return read_fn(spark)
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # The config may include application-wide settings, which cannot be changed per session.
        with suppress(AnalysisException):
            scan_session.conf.set(name, value)
    for name, value in settings.items():
        scan_session.conf.set(name, value)
    view_name = f"scan_{uuid.uuid4().hex}"
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    The path comes from ``spark.checkpoint.dir`` or the context's checkpoint directory. Both may be
    unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="nightledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder, scoped to the active ``scratch_scope`` or the application."""
    parent = Location(spark, get_shared_folder(spark))
    folder = parent.make_temporary_child(f"nightledger-{uuid.uuid4().hex}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    An application that runs jobs sequentially then only needs enough space for the largest job. Any
    data needed afterwards must be written elsewhere before the block exits.
    """
    folders: list[Location] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` like ``cached``, but on disk only, leaving executor memory for tasks."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
