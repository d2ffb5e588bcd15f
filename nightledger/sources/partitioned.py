"""Plain partitioned Parquet tables, updated by overwriting only the partitions that change.

Spark's dynamic partition overwrite deletes a partition before moving the new one in, so a crash in
between loses rows that an upsert should have kept. Here new partitions are staged and committed
with a marker, and only then swapped with the old ones, which move to ``_replaced``. The next job
completes any interrupted swap. Only one writer is supported at a time.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.sources.journal import CommitLog
from nightledger.sources.location import Location
from nightledger.sources.tables import read_files

# A table is rebucketed when its average bucket size exceeds this threshold.
BUCKET_BYTES = 64 << 20

PARTITION_COLUMN = "part"
_UNBUCKETED_PARTITION = "all"


@dataclass(frozen=True)
class Table:
    """A table that starts as a single partition and is split into hash buckets as it grows.

    Attributes:
        key: The column hashed to assign a row to a bucket.
        period: An optional integer SQL expression, such as a year, that subpartitions each bucket.
        fineness: The divisor applied to ``BUCKET_BYTES``; higher values give smaller buckets.
    """

    name: str
    schema: StructType
    key: str = "subject_id"
    period: str = "NULL"
    fineness: int = 1

    def partition(self, n_buckets: int) -> Column:
        """Return each row's partition name, such as ``3-of-16`` or ``2024-3-of-16``."""
        bucket = F.pmod(F.xxhash64(self.key), n_buckets)
        return F.concat_ws("-", F.expr(self.period), bucket, F.lit(f"of-{n_buckets}"))


class PartitionRewrite(NamedTuple):
    """Partition contents ``before`` and ``after`` a rewrite, readable until it is committed."""

    before: DataFrame
    after: DataFrame


class PartitionSelection(NamedTuple):
    """The ``names`` and existing ``rows`` of partitions that are about to be overwritten.

    Attributes:
        new_buckets: The new bucket count if the whole table needs rebucketing, otherwise 0.
    """

    table: Table
    names: list[str]
    rows: DataFrame
    new_buckets: int


class TableFolder:
    """A directory of tables that commit atomically. Each table may be modified once per commit."""

    def __init__(self, spark: SparkSession, path: str, lenient: bool = False) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.journal = CommitLog(spark, f"{path}/_commits", lenient)
        self._draft = uuid.uuid4().hex
        self._changed: list[Table] = []
        self._own: set[str] = set()

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has been written, even if it is empty."""
        return bool(self._partitions(table))

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read the committed rows of ``table``, optionally pruned to the partitions of ``keys``."""
        partitions = self._partitions(table)
        names = (
            partitions
            if keys is None
            else _find_affected_partitions(table, partitions, keys)
        )
        return self._scan(
            table, [partitions[name] for name in names if name in partitions]
        )

    def replace(
        self, table: Table, df: DataFrame, expected_bytes: int = 0
    ) -> PartitionRewrite:
        """Overwrite all of ``table`` with ``df``, sizing its buckets for ``expected_bytes``."""
        partitions = self._partitions(table)
        n_buckets = _plan_bucket_count(
            table, partitions, expected_bytes
        ) or _infer_bucket_count(partitions)
        return PartitionRewrite(
            self.read(table), self._write(table, df, partitions, n_buckets)
        )

    def select(
        self, table: Table, keys: DataFrame, added_bytes: int = 0
    ) -> PartitionSelection:
        """Select the partitions that ``keys`` map to, for use with ``overwrite``.

        If ``added_bytes`` would make the table outgrow its buckets, all partitions are selected. It
        is then rebucketed during the write, which avoids a second read and write at commit time.
        """
        partitions = self._partitions(table)
        stored_bytes = (
            (self.root / table.name).size() if partitions and added_bytes else 0
        )
        new_buckets = _plan_bucket_count(table, partitions, stored_bytes + added_bytes)
        names = (
            list(partitions)
            if new_buckets
            else _find_affected_partitions(table, partitions, keys)
        )
        existing = self._scan(
            table, [partitions[name] for name in names if name in partitions]
        )
        return PartitionSelection(table, names, existing, new_buckets)

    def overwrite(
        self, selection: PartitionSelection, df: DataFrame
    ) -> PartitionRewrite:
        """Overwrite the partitions in ``selection`` with ``df``.

        Raises ``ValueError`` if a row maps to an unselected partition, whose data would be lost.
        """
        table, names = selection.table, selection.names
        if selection.new_buckets:
            return PartitionRewrite(
                selection.rows, self._write(table, df, names, selection.new_buckets)
            )
        after = self._write(
            table, df, names, _infer_bucket_count(self._partitions(table))
        )
        staged = (
            self.root / f"_drafts/{self._draft}/{table.name}/{PARTITION_COLUMN}=*"
        ).names()
        if unexpected := set(staged) - {f"{PARTITION_COLUMN}={name}" for name in names}:
            self._draft, self._changed = uuid.uuid4().hex, []
            raise ValueError(
                f"A change of {table.name} reaches the untouched {min(unexpected)}."
            )
        return PartitionRewrite(selection.rows, after)

    def rewrite(
        self, table: Table, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> PartitionRewrite:
        """Apply ``transform`` to the partitions that ``keys`` map to and overwrite them."""
        selection = self.select(table, keys)
        return self.overwrite(selection, transform(selection.rows))

    def upsert(self, table: Table, keys: DataFrame, df: DataFrame) -> PartitionRewrite:
        """Replace all rows matching ``keys`` with ``df``, whose keys must all be in ``keys``."""

        def merge(existing: DataFrame) -> DataFrame:
            return existing.join(keys, keys.columns, "anti").unionByName(
                df.select(existing.columns)
            )

        return self.rewrite(table, keys, merge)

    def commit(self, **marks: Any) -> None:
        """Commit all staged changes together with ``marks`` that checkpoint input progress."""
        staging_id = self._draft
        changed_tables = self._changed
        self.journal.commit(draft=staging_id, **marks)
        self._draft, self._changed = uuid.uuid4().hex, []
        self._own.update(self.settle())
        (self.root / f"_drafts/{staging_id}").remove()
        for table in changed_tables:
            self._add_buckets(table)

    def settle(self) -> list[str]:
        """Move committed partitions from staging into their tables and return the new paths."""
        staging_id = self.journal.marks.get("draft")
        moved_paths = []
        for table in (self.root / f"_drafts/{staging_id}/*").names():
            for name in (
                self.root / f"_drafts/{staging_id}/{table}/{PARTITION_COLUMN}=*"
            ).names():
                target = self.root / f"{table}/{name}"
                if target.path in self._own:
                    # Skip the backup, or a streaming job would leave one copy per micro-batch.
                    target.remove()
                elif target.exists():
                    target.move_to(self.root / f"_replaced/{staging_id}/{table}/{name}")
                (self.root / f"_drafts/{staging_id}/{table}/{name}").move_to(target)
                moved_paths.append(target.path)
        return moved_paths

    def _partitions(self, table: Table) -> dict[str, str]:
        """Map committed partition names to paths, including any left in staging by a crash."""
        staging_dir = (
            self.root / f"_drafts/{self.journal.marks.get('draft')}/{table.name}"
        )
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{directory.path}/{name}"
            for directory in (self.root / table.name, staging_dir)
            for name in (directory / f"{PARTITION_COLUMN}=*").names()
        }

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        return read_files(self.spark, paths, table.schema).drop(PARTITION_COLUMN)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        replaced_partitions: Collection[str],
        n_buckets: int,
    ) -> DataFrame:
        """Write ``df`` to staging. Replaced partitions that receive no rows become empty."""
        staging_dir = self.root / f"_drafts/{self._draft}/{table.name}"
        df = df.select(*table.schema.names)
        if n_buckets:
            bucketed = df.withColumn(PARTITION_COLUMN, table.partition(n_buckets))
            ordered = bucketed.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
                PARTITION_COLUMN, table.key
            )
            ordered.write.parquet(staging_dir.path, partitionBy=PARTITION_COLUMN)
        else:
            df.write.parquet(
                f"{staging_dir.path}/{PARTITION_COLUMN}={_UNBUCKETED_PARTITION}"
            )
        for name in replaced_partitions:
            (staging_dir / f"{PARTITION_COLUMN}={name}").make_folder()
        self._changed.append(table)
        return self._scan(table, [staging_dir.path])

    def _add_buckets(self, table: Table) -> None:
        """Rebucket ``table`` if it has outgrown its current bucket count."""
        partitions = self._partitions(table)
        if new_buckets := _plan_bucket_count(
            table, partitions, (self.root / table.name).size()
        ):
            self._write(table, self.read(table), partitions, new_buckets)
            self._changed = []
            self.commit()


def open_for_update(
    spark: SparkSession, path: str, lenient: bool = False
) -> TableFolder:
    """Open the table store at ``path`` and complete any interrupted partition swap."""
    store = TableFolder(spark, path, lenient)
    store.settle()
    return store


def _infer_bucket_count(names: Collection[str]) -> int:
    """Infer the bucket count from partition names; return 0 for an unbucketed table."""
    return max(
        (
            int(name.rpartition("-")[2])
            for name in names
            if name != _UNBUCKETED_PARTITION
        ),
        default=0,
    )


def _plan_bucket_count(table: Table, partitions: Collection[str], n_bytes: int) -> int:
    """Return the new bucket count for a table of ``n_bytes``, or 0 if the current one is enough.

    The count leaves room for the table to double, so rebucketing gets less frequent as it grows.
    """
    min_buckets = -(-n_bytes * table.fineness // BUCKET_BYTES)
    return (
        2 * min_buckets if min_buckets > max(_infer_bucket_count(partitions), 1) else 0
    )


def _find_affected_partitions(
    table: Table, partitions: Collection[str], df: DataFrame
) -> list[str]:
    if n_buckets := _infer_bucket_count(partitions):
        return [
            name
            for (name,) in df.select(table.partition(n_buckets)).distinct().collect()
        ]
    return [_UNBUCKETED_PARTITION]
