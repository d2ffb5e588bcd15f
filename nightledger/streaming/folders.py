"""Streaming queries that watch a folder for new uploads."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.sources.arrivals import record_new_files, stream_new_files
from nightledger.sources.location import Location
from nightledger.sources.upload_folders import (
    UploadSource,
    stream_uploads,
    is_arrow_readable,
    parse_uploads,
)
from nightledger.streaming.runner import Pace, ChainedQuery, checkpointed_writer


@dataclass(frozen=True)
class Watch(ChainedQuery):
    """Chained queries where ``first`` polls for files via ``look`` and ``second`` ingests them."""

    look: Callable[[], None]

    def processAllAvailable(self) -> None:
        """Block until all files currently in the folder have been processed."""
        self.look()
        self.second.processAllAvailable()

    def exception(self) -> StreamingQueryException | None:
        """Return the exception that terminated either query, if any."""
        return self.first.exception() or self.second.exception()

    def __getattr__(self, name: str) -> Any:
        return getattr(self.second, name)


def start_folder_stream(
    source: type[UploadSource],
    folder: str,
    checkpoint: Location,
    pace: Pace,
    start_query: Callable[[DataFrame], StreamingQuery],
    **options: object,
) -> StreamingQuery | Watch:
    """Parse each file under ``folder`` once with ``source``, writing the rows via ``start_query``.

    Executors discover the files and record them in manifests under ``checkpoint``. Spark's file
    stream handles discovery instead if only Hadoop can access the folder, or if the checkpoint was
    created in that mode.
    """
    spark = checkpoint.spark
    manifest_dir = checkpoint / "arrivals"
    can_init_manifests = (
        is_arrow_readable(spark, folder) and not (checkpoint / "sources").is_folder()
    )
    if not (can_init_manifests or manifest_dir.is_folder()):
        return start_query(
            stream_uploads(spark, source, folder, pace.files_per_batch, **options)
        )
    poll_lock = Lock()

    def poll_new_files(*_args: object) -> None:
        with poll_lock:
            record_new_files(manifest_dir, folder, source.suffix, pace.files_per_batch)

    manifest_dir.make_folder()
    poll_new_files()
    query = start_query(
        parse_uploads(
            stream_new_files(manifest_dir, pace.files_per_batch), source, **options
        )
    )
    if not pace.interval:
        return query
    try:
        rate_stream = spark.readStream.format("rate").load()
        poll_writer = checkpointed_writer(
            rate_stream, checkpoint.path, pace, "clock"
        ).foreachBatch(poll_new_files)
        return Watch(poll_writer.start(), query, poll_new_files)
    except BaseException:
        query.stop()
        raise
