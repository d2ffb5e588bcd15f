"""Model store backed by a partitioned Parquet table, ``bundles``, with one row per subject.

A save overwrites only the affected subjects' partitions. Reads are strict, and files are checked
individually only after a read fails. Serving then skips and reports corrupt files. Saving also
quarantines them in ``_damaged``: valid bundles are kept, and the rest are treated as missing until
republished or retrained. Access and configuration errors are never treated as corruption.

Every page checksum is verified, so a changed byte is detected instead of silently altering a model.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.bundles import current_bundles
from nightledger.schemas import BUNDLES
from nightledger.session import create_scratch_folder
from nightledger.sources.location import (
    Location,
    is_corruption_error,
    path_of_uri,
    generate_sortable_id,
)
from nightledger.sources.partitioned import Table, TableFolder, open_for_update
from nightledger.sources.tables import PAGE_CHECKSUM_OPTIONS, no_rows, read_files

_log = logging.getLogger(__name__)

# Small buckets (a few thousand subjects each) limit the data lost to one corrupt file.
STORED_BUNDLES = Table("bundles", BUNDLES, fineness=16)

_SPARK_ERRORS = Py4JJavaError, PySparkException


class ModelSnapshot(NamedTuple):
    """Each subject's current bundle, and the corrupt files that were skipped (``damaged``)."""

    bundles: DataFrame
    damaged: list[str]


def open_models(spark: SparkSession, path: str) -> ModelSnapshot:
    """Snapshot the readable bundles in a model store or a plain Parquet table.

    A missing store or corrupt file is not an error; its bundles are omitted. The snapshot is
    isolated from later changes to the store.
    """
    store = TableFolder(spark, path, lenient=True)
    is_store = store.has(STORED_BUNDLES)
    scan = store.read(STORED_BUNDLES) if is_store else _scan_plain_table(store.root)

    def create_snapshot(df: DataFrame) -> DataFrame:
        snapshot_path = f"{create_scratch_folder(spark)}/bundles"
        (df if is_store else current_bundles(df)).write.parquet(snapshot_path)
        return spark.read.schema(BUNDLES).parquet(snapshot_path)

    try:
        return ModelSnapshot(create_snapshot(scan), store.journal.damaged)
    except _SPARK_ERRORS as error:
        if not is_corruption_error(error):
            raise
    valid_files, corrupt_files = _classify_files(scan)
    # A plain table may encode partition columns in its directory names.
    options = {} if is_store or not store.root.is_folder() else {"basePath": path}
    valid_bundles = read_files(spark, valid_files, BUNDLES, **options)
    return ModelSnapshot(
        create_snapshot(valid_bundles), store.journal.damaged + corrupt_files
    )


def load_bundles(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load bundles with ``open_models`` and pass any skipped files to ``report_corrupt_files``."""
    bundles, corrupt_files = open_models(spark, path)
    report_corrupt_files(spark, corrupt_files, output_dir)
    return bundles


def report_corrupt_files(
    spark: SparkSession, files: Sequence[str], output_dir: str | None
) -> None:
    """Log corrupt files and, if ``output_dir`` is set, list them in ``reports/damaged_models``."""
    for file in files:
        _log.warning("No models loaded from %s, which is damaged.", file)
    if output_dir:
        with Location(
            spark, f"{output_dir}/reports/damaged_models"
        ).replacing() as staging_dir:
            Location(spark, f"{staging_dir}/files.txt").create(
                "".join(f"{file}\n" for file in files)
            )


def quarantine_corrupt_files(spark: SparkSession, path: str) -> list[str]:
    """Move a model store's corrupt files to ``_damaged`` and return their new paths."""
    store = open_for_update(spark, path, lenient=True)
    run_id = generate_sortable_id()
    quarantined = []
    _, corrupt_files = _classify_files(store.read(STORED_BUNDLES))
    for file in corrupt_files:
        target = store.root / "/".join(["_damaged", run_id, *file.split("/")[-2:]])
        Location(spark, file).move_to(target)
        _log.warning("Set the damaged model file %s aside, as %s.", file, target.path)
        quarantined.append(target.path)
    if store.journal.damaged:
        store.commit()
    return quarantined


def replace_bundles(bundles: DataFrame, path: str) -> None:
    """Overwrite the entire store with ``bundles``, which must have one row per subject."""
    store = open_for_update(bundles.sparkSession, path, lenient=True)
    store.replace(STORED_BUNDLES, bundles)
    store.commit()


def save_bundles(bundles: DataFrame, path: str) -> None:
    """Upsert one bundle per subject, unconditionally replacing any existing one."""
    _upsert(bundles, path, lambda existing: bundles)


def publish_bundles(bundles: DataFrame, path: str) -> None:
    """Upsert only the bundles that are newer than their subject's stored bundle.

    Idempotent and independent of arrival order. Nothing is written if no bundle is newer.
    """
    incoming = current_bundles(bundles)
    version = F.struct("saved_at", "bundle_id")

    def select_newer(existing: DataFrame) -> DataFrame:
        stored_versions = existing.select("subject_id", version.alias("stored"))
        joined = incoming.join(stored_versions, "subject_id", "left")
        return joined.where(F.isnull("stored") | (version > F.col("stored"))).drop(
            "stored"
        )

    _upsert(incoming, path, select_newer)


def _upsert(
    incoming: DataFrame, path: str, get_updates: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert the bundles that ``get_updates`` selects, given the affected partitions' rows."""
    spark = incoming.sparkSession
    store = open_for_update(spark, path, lenient=True)
    if not store.has(STORED_BUNDLES):
        # When creating a store in a plain table's directory, migrate that table's bundles.
        previous = (
            load_bundles(spark, path)
            if store.root.exists()
            else no_rows(spark, BUNDLES)
        )
        updates = get_updates(previous)
        replace_bundles(
            previous.join(updates, "subject_id", "anti").unionByName(updates), path
        )
        return
    existing = store.read(STORED_BUNDLES, incoming)
    if store.journal.damaged or _is_corrupt(existing):
        quarantine_corrupt_files(spark, path)
        store = open_for_update(spark, path)
        existing = store.read(STORED_BUNDLES, incoming)
    if not (updates := get_updates(existing)).isEmpty():
        store.upsert(STORED_BUNDLES, updates.select("subject_id"), updates)
        store.commit()


def _scan_plain_table(location: Location) -> DataFrame:
    if not location.exists():
        return no_rows(location.spark, BUNDLES)
    return location.spark.read.load(
        location.path, "parquet", BUNDLES, **PAGE_CHECKSUM_OPTIONS
    )


def _is_corrupt(scan: DataFrame) -> bool:
    """Return whether fully decoding ``scan`` hits corrupt data. Other errors are re-raised."""
    try:
        scan.write.format("noop").mode("append").save()
    except _SPARK_ERRORS as error:
        if is_corruption_error(error):
            return True
        raise
    return False


def _classify_files(scan: DataFrame) -> tuple[list[str], list[str]]:
    """Split the input files of ``scan`` into valid and confirmed corrupt files.

    Files whose rows all decode in a lenient read are valid. The rest could just be empty or
    inaccessible, so each is re-read strictly to confirm corruption.
    """
    spark = scan.sparkSession
    files = set(map(path_of_uri, scan.inputFiles()))
    if not files:
        return [], []
    lenient_scan = read_files(spark, files, BUNDLES, ignoreCorruptFiles=True)
    by_file = lenient_scan.groupBy(F.col("_metadata.file_path").alias("uri"))
    decoded_counts = by_file.agg(
        F.count_if(F.hash(*BUNDLES.names) % 2 < 2).alias("count")
    )
    fully_decoded = by_file.count().join(decoded_counts, ["uri", "count"])
    unverified = files - {path_of_uri(uri) for uri, _ in fully_decoded.collect()}
    corrupt_files = {
        file for file in unverified if _is_corrupt(read_files(spark, [file], BUNDLES))
    }
    return sorted(files - corrupt_files), sorted(corrupt_files)
