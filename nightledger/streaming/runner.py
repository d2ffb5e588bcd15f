"""Shared streaming utilities: triggers, checkpoints and exactly-once commits."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightledger.session import ROCKSDB_STATE_SETTINGS, default_settings
from nightledger.sources.partitioned import TableFolder, open_for_update
from nightledger.sources.tables import no_rows

CHECKPOINT = "checkpoint"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        interval: How often to poll for new files, such as ``"1 minute"``. By default, the query
            processes all available input and then stops.
        files_per_batch: Maximum number of files per micro-batch. Unlimited by default.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class ChainedQuery:
    """Two streaming queries managed as one, where ``second`` reads the output of ``first``."""

    first: StreamingQuery
    second: StreamingQuery

    def processAllAvailable(self) -> None:
        """Block until both queries have processed all available input."""
        self.first.processAllAvailable()
        self.second.processAllAvailable()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for the second query to terminate. If either query fails, stop the other.

        Returns False and leaves both running if roughly ``timeout`` seconds elapse first.
        """
        deadline = math.inf if timeout is None else time.monotonic() + timeout
        try:
            while not self.second.awaitTermination(1):
                if error := self.first.exception():
                    raise error
                if time.monotonic() >= deadline:
                    return False
        except BaseException:
            self.stop()
            raise
        self.stop()
        return True

    def stop(self) -> None:
        """Stop both queries."""
        self.first.stop()
        self.second.stop()


def checkpointed_writer(
    stream: DataFrame, output: str, pace: Pace, checkpoint: str = CHECKPOINT
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``output`` so a restart resumes from its offsets."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.trigger(**trigger)
    return writer.option("checkpointLocation", f"{output}/{checkpoint}")


def append_table(
    stream: DataFrame, output: str, name: str, pace: Pace
) -> StreamingQuery:
    """Append ``stream`` to the Parquet table ``name`` exactly once, using Spark's file sink."""
    writer = checkpointed_writer(stream, output, pace, f"{CHECKPOINT}/{name}")
    # A query copies the session config at startup and persists it in its checkpoint.
    with default_settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.start(f"{output}/{name}", "parquet")


def is_next_batch(store: TableFolder, feed: str, batch_id: int) -> bool:
    """Return True if ``batch_id`` is next for ``feed``, or False if it was the last one committed.

    Each commit records its feed and batch id under the metadata keys ``feed`` and ``load``. An
    out-of-sequence batch id raises ``RuntimeError``.
    """
    commit_metadata = store.journal.marks
    last_batch_id = (
        commit_metadata["load"] if commit_metadata.get("feed") == feed else -1
    )
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise RuntimeError(
            f"{store.root.path} is at load {last_batch_id}, but {feed} is at {batch_id}."
        )
    return batch_id > last_batch_id


def stream_to_tables(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[TableFolder, DataFrame, int], object],
    pace: Pace,
    checkpoint: str = CHECKPOINT,
    **commit_metadata: Any,
) -> StreamingQuery:
    """Apply each micro-batch to the tables at ``output`` exactly once, using ``process_batch``.

    A batch's changes are committed atomically with its id and ``commit_metadata``. When Spark
    replays the last batch after a restart, it is either applied in full or skipped as already
    committed.
    """
    spark = stream.sparkSession
    store = open_for_update(spark, output)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_next_batch(store, checkpoint, batch_id):
            # The union rebinds the batch to the caller's session. A stateful stream's own session
            # disables adaptive query execution, and therefore skew join handling.
            process_batch(
                store, no_rows(spark, batch_df.schema).unionByName(batch_df), batch_id
            )
            store.commit(feed=checkpoint, load=batch_id, **commit_metadata)
        else:
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    writer = checkpointed_writer(stream, output, pace, checkpoint).foreachBatch(
        commit_batch
    )
    with default_settings(spark, ROCKSDB_STATE_SETTINGS):
        return writer.start()
