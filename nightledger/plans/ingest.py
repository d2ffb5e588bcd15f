"""Jobs that ingest uploaded files into sample tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.operators.exports import MERGED_RECORDS, combine_merged, merge_records
from nightledger.operators.readings import (
    READINGS,
    UNREADABLE_STATUSES,
    deduplicate_readings,
)
from nightledger.operators.samples import localize_time
from nightledger.schemas import BIGINT, EXPORTS, SAMPLE_FILES, STRING, extend, struct
from nightledger.session import cached
from nightledger.sources import delimited, health_xml
from nightledger.sources.location import MissingInputError
from nightledger.sources.partitioned import Table, TableFolder, open_for_update
from nightledger.sources.record_folders import Layout, write_records
from nightledger.sources.tables import (
    read_texts,
    select_uploads,
    write_report,
    write_table,
)

_MERGED_SAMPLES_TABLE = Table("samples", MERGED_RECORDS)
_LOADED_EXPORTS_TABLE = Table(
    "loaded_exports", struct(export_id=BIGINT), key="export_id"
)

_READINGS_LAYOUT = Layout.of(
    "readings", extend(READINGS, path=STRING), ("subject_id", "upload_id", "path")
)


def _extract_valid_records(
    records: DataFrame, output: str, file_format: str, table: str | None, strict: bool
) -> DataFrame:
    stored = write_records(
        records, output, file_format, table, health_xml.ERROR_STATUSES if strict else ()
    )
    columns = records.drop("received_at", "record_no", "status", "path").columns
    return health_xml.valid_records(stored).select(*columns)


def extract_exports(
    spark: SparkSession,
    exports: str,
    output: str,
    file_format: str = "csv",
    table: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract a table of XML exports into one CSV folder per record type.

    Samples are written to ``records/status=valid/record_type=<type>``, or to a new version of the
    catalog table ``table``. Malformed exports and invalid Records are quarantined by status in the
    same pass; in ``strict`` mode they fail the job and nothing is overwritten. Returns the samples.
    """
    records = health_xml.parse_exports(read_texts(spark, exports, EXPORTS))
    return _extract_valid_records(records, output, file_format, table, strict)


def extract_export_files(
    spark: SparkSession,
    folder: str,
    output: str,
    subject_id: int | None = None,
    file_format: str = "csv",
    table: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract XML export files from folders, as ``extract_exports`` does for a table."""
    records = health_xml.read_health_xml(spark, folder, subject_id)
    return _extract_valid_records(records, output, file_format, table, strict)


def ingest_upload_folders(
    spark: SparkSession,
    folder: str,
    output: str,
    subject_id: int | None = None,
    table: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load folders of XML exports and delimited files into one deduplicated readings table.

    Each file is read once, in its own format and dialect. Readings are written to
    ``readings.parquet/status=valid/record_type=<type>``, or to a new version of the catalog table
    ``table``. Malformed and rejected files are listed in ``reports/unreadable_files``; in
    ``strict`` mode they fail the job and nothing is overwritten. Returns the readings.
    """
    records = health_xml.read_health_xml(spark, folder, subject_id)
    lines = delimited.read_delimited(spark, folder, subject_id, with_rejected=True)
    fatal_statuses = UNREADABLE_STATUSES if strict else ()
    stored = write_records(
        deduplicate_readings(records, lines),
        output,
        "parquet",
        table,
        fatal_statuses,
        _READINGS_LAYOUT,
    )
    unreadable = stored.where(F.col("status").isin(*UNREADABLE_STATUSES))
    write_report(
        unreadable.select(*_READINGS_LAYOUT.origin, "format", "status"),
        output,
        "unreadable_files",
    )
    return health_xml.valid_records(stored).select(*READINGS.names)


def parse_localized_samples(
    files: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse delimited files into local-time samples, plus a ``headers`` row per rejected file."""
    lines = delimited.parse_lines(delimited.detect_dialects(files), with_rejected=True)
    localized = localize_time(lines, rules, unless=F.col("status") != "ok")
    return localized.drop("line_no", "has_end", "wall_sec")


def load_sample_files(
    spark: SparkSession, files: str, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load a table of delimited files of any dialect into one table of samples with local dates.

    Samples are written to ``samples/status=ok``. Unreadable files are quarantined by status in the
    same pass and listed in ``reports/rejected_files``. Returns the samples.
    """
    lines = parse_localized_samples(read_texts(spark, files, SAMPLE_FILES), rules)
    lines = write_table(lines, output, "samples", ["status"])
    is_rejected = F.col("status") != "ok"
    report_columns = "file_id", "subject_id", "record_type", "status", "headers"
    write_report(
        lines.where(is_rejected).select(*report_columns), output, "rejected_files"
    )
    return lines.where(~is_rejected).drop("status", "headers")


def merge_exports(exports: DataFrame, store_path: str) -> DataFrame:
    """Merge exports into a stored sample table, keeping the latest version of each reading.

    A second table tracks the exports already loaded, so batches may overlap, repeat or arrive out
    of order. A batch overwrites only its subjects' partitions. Returns the stored table.
    """
    store = open_for_update(exports.sparkSession, store_path)
    new_exports = select_uploads(
        exports, store.read(_LOADED_EXPORTS_TABLE), "export_id", "anti"
    )
    new_records = merge_records(
        health_xml.valid_records(health_xml.parse_exports(new_exports))
    )
    if store.has(_MERGED_SAMPLES_TABLE):
        with cached(new_records):
            store.rewrite(
                _MERGED_SAMPLES_TABLE,
                new_records,
                lambda existing: combine_merged(existing.union(new_records)),
            )
    else:
        store.replace(_MERGED_SAMPLES_TABLE, new_records)
    store.rewrite(
        _LOADED_EXPORTS_TABLE,
        new_exports,
        lambda loaded: loaded.union(new_exports.select("export_id")),
    )
    store.commit()
    return read_merged(store.spark, store_path)


def read_merged(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the sample table written by ``merge_exports``."""
    store = TableFolder(spark, store_path)
    if not store.has(_MERGED_SAMPLES_TABLE):
        raise MissingInputError(
            f"No merged samples at {store_path}. Merge the exports first."
        )
    return store.read(_MERGED_SAMPLES_TABLE).drop("received_at", "record_no")


def merge_export_table(spark: SparkSession, exports: str, store_path: str) -> DataFrame:
    """Read a table of exports and merge those not yet loaded into the stored sample table."""
    return merge_exports(read_texts(spark, exports, EXPORTS), store_path)
