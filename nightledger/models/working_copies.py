"""Executor-local disk cache of array blocks, for model fits that make hundreds of passes.

Spark transfers a cached partition from the JVM to Python again on every pass. Here Spark caches
only a handle to the partition's local copy, so it schedules the task on that executor, which
memory-maps the copy. The cache is only an optimization: on a miss, the task is rerun on the source
partition.
"""

import gc
import os
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

import numpy as np
from pyspark import RDD, StorageLevel

# A sequence of arrays. The first has one column per data row.
Block = Sequence[np.ndarray]

# Aggregates one task's (block, predictions) pairs into a partial result.
AggregateFn = Callable[[Iterable[tuple[Block, np.ndarray]]], np.ndarray]

# Updates a block's predictions with additional model steps.
UpdateFn = Callable[[Block, Sequence, np.ndarray | float], np.ndarray]

# Runs one pass: sums an aggregate over all tasks for the given model steps. Steps are append-only.
PassRunner = Callable[[Sequence, AggregateFn], np.ndarray]


@cache
def _freeze_worker_gc() -> None:
    """Freeze existing objects so the garbage collection after each task skips imported modules."""
    gc.freeze()


class _PartitionCache:
    """On-disk cache of a partition's blocks, with predictions in a file named by step count.

    Files are published atomically and are immutable, so retried or concurrent tasks are safe.
    """

    def __init__(self, partition_id: int, blocks: Iterable[Block]) -> None:
        # Spark clears these directories on executor exit, which removes any leftover cache files.
        local_dirs = os.environ["SPARK_LOCAL_DIRS"].split(",")
        self.folder = Path(
            tempfile.mkdtemp(
                prefix="blocks-", dir=local_dirs[partition_id % len(local_dirs)]
            )
        )
        self.layouts, self.bounds = [], [0]
        with open(self.folder / "arrays", "wb") as file:
            for block in blocks:
                self.layouts.append(layout := [])
                self.bounds.append(self.bounds[-1] + block[0].shape[1])
                for array in block:
                    layout.append((array.shape, array.dtype.str, file.tell()))
                    file.write(array.tobytes() + bytes(-array.nbytes % 8))

    def count(
        self, advance: UpdateFn, steps: Sequence, count: AggregateFn
    ) -> np.ndarray | None:
        """Return this partition's partial result for one pass, or None on a cache miss."""
        _freeze_worker_gc()
        if not self.layouts:
            return count([])
        try:
            buffer = np.memmap(self.folder / "arrays", mode="r")
            blocks = [
                [np.ndarray(*spec, buffer, offset) for *spec, offset in layout]
                for layout in self.layouts
            ]
            predictions = self._predictions(blocks, advance, steps)
        except FileNotFoundError:
            return None
        return count(zip(blocks, predictions))

    def remove(self) -> None:
        shutil.rmtree(self.folder, ignore_errors=True)

    def _predictions(
        self, blocks: list[Block], advance: UpdateFn, steps: Sequence
    ) -> list:
        cached_step_counts = [
            int(name) for name in os.listdir(self.folder) if name.isdigit()
        ]
        n_applied = max(
            (n for n in cached_step_counts if n <= len(steps)), default=None
        )
        if n_applied != len(steps):
            previous_predictions = (
                [0.0] * len(blocks) if n_applied is None else self._stored(n_applied)
            )
            with tempfile.NamedTemporaryFile(
                dir=self.folder, delete=False
            ) as temp_file:
                for block, predictions in zip(blocks, previous_predictions):
                    temp_file.write(advance(block, steps[n_applied:], predictions))
            os.replace(temp_file.name, self.folder / str(len(steps)))
            if n_applied is not None:
                (self.folder / str(n_applied)).unlink(missing_ok=True)
        return self._stored(len(steps))

    def _stored(self, n_steps: int) -> list[np.ndarray]:
        predictions = np.asarray(np.memmap(self.folder / str(n_steps), float, "r"))
        return np.split(predictions, self.bounds[1:-1])


def _run_cached_pass(
    blocks: RDD, copies: RDD, advance: UpdateFn, steps: Sequence, count: AggregateFn
) -> np.ndarray:
    def recompute_partition(partition_blocks: Iterable[Block]) -> list[np.ndarray]:
        return [
            count((block, advance(block, steps, 0.0)) for block in partition_blocks)
        ]

    partial_results = copies.map(
        lambda partition_cache: partition_cache.count(advance, steps, count)
    ).collect()
    if cache_misses := [
        partition_id
        for partition_id, result in enumerate(partial_results)
        if result is None
    ]:
        for partition_id, result in zip(
            cache_misses,
            blocks.context.runJob(blocks, recompute_partition, cache_misses),
        ):
            partial_results[partition_id] = result
    return sum(partial_results)


@contextmanager
def passes_on_cluster(blocks: RDD, advance: UpdateFn) -> Iterator[PassRunner]:
    """Yield a runner that submits one job per pass, caching ``blocks`` on disk until exit."""
    copies = blocks.mapPartitionsWithIndex(lambda *args: [_PartitionCache(*args)])
    copies.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield partial(_run_cached_pass, blocks, copies, advance)
    finally:
        copies.foreach(_PartitionCache.remove)
        copies.unpersist()


def make_local_pass_runner(blocks: list[Block], advance: UpdateFn) -> PassRunner:
    """Return a pass runner for a small set of blocks held in a single task's memory."""
    n_applied, predictions = 0, [0.0] * len(blocks)

    def run_pass(steps: Sequence, count: AggregateFn) -> np.ndarray:
        nonlocal n_applied, predictions
        predictions = [
            advance(block, steps[n_applied:], p)
            for block, p in zip(blocks, predictions)
        ]
        n_applied = len(steps)
        return count(zip(blocks, predictions))

    return run_pass
