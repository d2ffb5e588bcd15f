"""Distributed discovery of new files in an upload folder.

Spark's file stream source lists and tracks every file on the driver, which does not scale to
millions of uploads. This module lists folders on the executors and anti-joins the result against
existing manifests to find new files. These are recorded in new Parquet manifests, and the file
stream tracks only the manifests.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import TimestampType

from nightledger.schemas import BIGINT, STRING, struct
from nightledger.session import cached, read_with_settings
from nightledger.sources.location import Location, generate_sortable_id, without_globs
from nightledger.sources.tables import file_stream_options
from nightledger.sources.upload_folders import (
    ONE_TASK_PER_FILE,
    FILE_OPEN_COST_BYTES,
    TASK_BYTES,
    resolve_arrow_path,
)

# The length column is null for folders.
_FILE_ENTRY_SCHEMA = struct(
    path=STRING, modificationTime=TimestampType(), length=BIGINT
)

# Matches the names that Spark's built-in file listing skips.
_HIDDEN_FILE_PATTERN = re.compile(r"(?s)\..*|_[^=]*|.*\._COPYING_")


def _list_entries(folders_df: DataFrame, suffix: str) -> DataFrame:
    """List each path's direct subfolders and files ending in ``suffix``. A file path lists that file."""

    def iter_entries(path: str) -> Iterator[tuple]:
        filesystem, base_path = resolve_arrow_path(path := path.rstrip("/"))
        entries = [filesystem.get_file_info(base_path)]
        if not entries[0].is_file:
            entries = filesystem.get_file_info(
                fs.FileSelector(base_path, allow_not_found=True)
            )
        for entry in entries:
            if _HIDDEN_FILE_PATTERN.fullmatch(entry.base_name):
                continue
            if entry.type == fs.FileType.Directory:
                yield path + entry.path[len(base_path) :], None, None
            elif entry.is_file and entry.path.endswith(suffix):
                # Convert to microseconds, truncated to match Hadoop's millisecond precision.
                yield path + entry.path[
                    len(base_path) :
                ], entry.mtime_ns // 10**6 * 1000, entry.size

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_type = pa.struct(to_arrow_schema(_FILE_ENTRY_SCHEMA))
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield pa.RecordBatch.from_struct_array(
                    pa.array([*iter_entries(path)], entry_type)
                )

    return folders_df.select("path").mapInArrow(list_folders, _FILE_ENTRY_SCHEMA)


@contextmanager
def _list_files_recursively(
    spark: SparkSession, paths: Sequence[str], suffix: str
) -> Iterator[DataFrame]:
    """List files under ``paths`` breadth-first, repartitioning each level's folders across cores."""
    folders_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    level_dfs = []
    with ExitStack() as stack:
        while True:
            level_dfs.append(
                stack.enter_context(cached(_list_entries(folders_df, suffix)))
            )
            folders_df = level_dfs[-1].where("length IS NULL")
            if not (n_folders := folders_df.count()):
                break
            folders_df = folders_df.repartition(
                min(n_folders, spark.sparkContext.defaultParallelism)
            )
        yield reduce(DataFrame.union, level_dfs).where("length IS NOT NULL")


def record_new_files(
    manifest_dir: Location, folder: str, suffix: str, files_per_batch: int | None
) -> None:
    """Write manifests for the unrecorded files under ``folder`` that end in ``suffix``.

    Each new manifest is sized for one task, or for one micro-batch if ``files_per_batch`` is set.
    """
    spark = manifest_dir.spark
    known_files_df = spark.read.load(
        without_globs(manifest_dir.path),
        "parquet",
        _FILE_ENTRY_SCHEMA,
        recursiveFileLookup=True,
    )
    with (
        _list_files_recursively(
            spark, Location(spark, folder).matches(), suffix
        ) as files_df,
        cached(
            files_df.join(known_files_df.hint("merge"), "path", "anti")
        ) as new_files_df,
    ):
        n_files, cost_bytes = new_files_df.agg(
            F.count("*"), F.sum(F.col("length") + FILE_OPEN_COST_BYTES)
        ).first()
        if not n_files:
            return
        n_tasks = min(
            n_files,
            max(spark.sparkContext.defaultParallelism, cost_bytes // TASK_BYTES),
        )
        manifest_df = (
            new_files_df.orderBy("modificationTime")
            if files_per_batch
            else new_files_df.repartition(n_tasks)
        )
        staging_dir = manifest_dir / f"_unfinished-{generate_sortable_id()}"
        manifest_df.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
            staging_dir.path
        )
        # If two concurrent jobs started from the same manifests, the second commit fails.
        staging_dir.move_to(manifest_dir / f"after-{len(known_files_df.inputFiles())}")


def stream_new_files(manifest_dir: Location, files_per_batch: int | None) -> DataFrame:
    """Stream the path and modification time of each non-empty file listed in the manifests."""
    options = file_stream_options(1 if files_per_batch else None) | {
        "recursiveFileLookup": "true"
    }

    def read_manifests(session: SparkSession) -> DataFrame:
        return session.readStream.load(
            without_globs(manifest_dir.path), "parquet", _FILE_ENTRY_SCHEMA, **options
        )

    files_df = read_with_settings(
        manifest_dir.spark, ONE_TASK_PER_FILE, read_manifests
    ).where("length > 0")
    if files_per_batch:
        files_df = files_df.repartition(
            min(files_per_batch, manifest_dir.spark.sparkContext.defaultParallelism)
        )
    return files_df.drop("length")
