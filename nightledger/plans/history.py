"""Jobs that incrementally update a stored daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.operators.daily import build_daily
from nightledger.operators.tallies import tally_samples
from nightledger.operators.versions import classify_changes, diff_rows
from nightledger.plans.incremental import DAILY_TABLE, check_rules_metadata
from nightledger.schemas import BIGINT, DAILY, DAY, SAMPLES, STRING, extend
from nightledger.session import cached
from nightledger.sources.daily_table import STORED_DAILY, read_daily
from nightledger.sources.location import generate_sortable_id
from nightledger.sources.partitioned import Table, TableFolder, open_for_update
from nightledger.sources.tables import read_table, read_table_stream
from nightledger.streaming.runner import (
    AVAILABLE_NOW,
    CHECKPOINT,
    stream_to_tables,
    is_next_batch,
)

# Differences below this tolerance are stored but not reported as changes.
CHANGE_TOLERANCE = 1e-6

_KEYS = DAILY[: len(DAY)]
_MEASURES = DAILY[len(DAY) :]
_CHANGES = Table(
    "last_changes", extend(_KEYS, old=_MEASURES, new=_MEASURES, load=BIGINT)
)
_OUTCOMES = Table("last_outcomes", extend(_KEYS, outcome=STRING))

_NUMBERED_LOADS = "the caller"


def refresh_daily_table(
    spark: SparkSession, samples: str, store_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update a stored daily table with the sample files added since its last refresh.

    The first run builds the table. Returns the nights that were inserted, updated or deleted, with
    their old and new scores. Rerunning without new files is a no-op.

    Spark's file stream source discovers new files, so late-arriving samples are always included. If
    older files were rewritten or removed (e.g. by compaction), the table is fully rebuilt.
    """
    partial_aggs = tally_samples(read_table_stream(spark, samples, SAMPLES), rules)
    prev_metadata = TableFolder(spark, store_path).journal.marks
    batch_ids = []
    seen_digest, file_metadata = _fingerprint_files(
        spark, samples, prev_metadata.get("modified_until")
    )
    can_resume = prev_metadata.get("feed", "").startswith(
        CHECKPOINT
    ) and seen_digest == prev_metadata.get("digest")
    checkpoint = (
        prev_metadata["feed"]
        if can_resume
        else f"{CHECKPOINT}-{generate_sortable_id()}"
    )

    def process_batch(store: TableFolder, batch: DataFrame, batch_id: int) -> None:
        batch_ids.append(batch_id)
        _apply_load(store, batch, rules, batch_id, listed_from=batch_ids[0])

    metadata = check_rules_metadata(spark, store_path, rules) | file_metadata
    stream_to_tables(
        partial_aggs, store_path, process_batch, AVAILABLE_NOW, checkpoint, **metadata
    ).awaitTermination()
    changes = _read_last_changes(TableFolder(spark, store_path))
    return changes if batch_ids else changes.limit(0)


def refresh_with_load(
    samples: DataFrame, store_path: str, batch_id: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like ``refresh_daily_table``, but the caller supplies the batches, numbered from 0.

    Replaying the latest batch is idempotent and returns the same changes.
    """
    metadata = check_rules_metadata(samples.sparkSession, store_path, rules)
    store = open_for_update(samples.sparkSession, store_path)
    if is_next_batch(store, _NUMBERED_LOADS, batch_id):
        _apply_load(
            store, tally_samples(samples, rules), rules, batch_id, listed_from=batch_id
        )
        store.commit(feed=_NUMBERED_LOADS, load=batch_id, **metadata)
    return _read_last_changes(store)


def _fingerprint_files(
    spark: SparkSession, table_path: str, cutoff_micros: int | None
) -> tuple[int, dict]:
    """Return a digest of the files modified up to ``cutoff_micros``, and metadata for all files."""
    files = spark.read.load(table_path, "binaryFile").select(
        F.unix_micros("modificationTime").alias("modified"),
        F.xxhash64("path", "length", "modificationTime").alias("file"),
    )
    seen_digest_expr = F.bit_xor(
        F.when(F.col("modified") <= cutoff_micros, F.col("file"))
    )
    seen_digest, digest, last_modified = files.agg(
        seen_digest_expr, F.bit_xor("file"), F.max("modified")
    ).first()
    return seen_digest or 0, {"digest": digest or 0, "modified_until": last_modified}


def _apply_load(
    store: TableFolder,
    partial_aggs: DataFrame,
    rules: Rules,
    batch_id: int,
    listed_from: int,
) -> None:
    before, after = DAILY_TABLE.take_in(store, partial_aggs, rules, batch_id)
    changes = diff_rows(before, after, DAY).withColumn(
        "load", F.lit(batch_id).cast(BIGINT)
    )
    if batch_id > listed_from:
        changes = changes.union(store.read(_CHANGES))
    store.replace(_CHANGES, changes)


def _read_last_changes(store: TableFolder) -> DataFrame:
    net_change_exprs = F.min_by("old", "load").alias("old"), F.max_by(
        "new", "load"
    ).alias("new")
    net_changes = store.read(_CHANGES).groupBy(*DAY).agg(*net_change_exprs)
    return classify_changes(net_changes, CHANGE_TOLERANCE).selectExpr(
        *DAY, "change", "old.sleep_score AS old_score", "new.sleep_score AS new_score"
    )


def upsert_daily_history(
    spark: SparkSession,
    samples: str,
    history: str,
    store_path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert newly built nights into the stored history used for training.

    An empty store is seeded from ``history``, which is never modified. An incoming night replaces
    the entire matching row, and nothing is deleted. Only the partitions of subjects with incoming
    nights are written. Returns the merged history with each row's ``outcome``: ``inserted``,
    ``replaced`` or ``kept``.
    """
    store = open_for_update(spark, store_path)
    if not store.has(STORED_DAILY):
        store.replace(STORED_DAILY, read_daily(spark, history))
        store.commit()
    with cached(build_daily(read_table(spark, samples, SAMPLES), rules)) as updates:
        update_keys = updates.select(*DAY)
        before, _ = store.upsert(STORED_DAILY, update_keys, updates)
        replaced = before.select(*DAY, F.lit("replaced").alias("outcome"))
        store.replace(
            _OUTCOMES, update_keys.join(replaced, DAY, "left").fillna("inserted")
        )
        store.commit()
    return (
        store.read(STORED_DAILY).join(store.read(_OUTCOMES), DAY, "left").fillna("kept")
    )
