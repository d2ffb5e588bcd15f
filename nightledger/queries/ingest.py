"""Queries over uploads: XML exports and delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators import exports, uploads
from nightledger.plans import ingest
from nightledger.queries.data_folder import (
    INITIAL_LOAD_CUTOFF,
    load_text_table,
    get_table_path,
)
from nightledger.session import create_scratch_folder
from nightledger.sources.delimited import describe_dialects, detect_dialects
from nightledger.sources.health_xml import VALID, parse_exports


def extract_health_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the valid Records of all well-formed exports and read them back from CSV."""
    return ingest.extract_exports(
        spark, get_table_path(data_dir, "health_exports"), create_scratch_folder(spark)
    )


def export_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each export's parse status, valid and invalid Record counts, and time range."""
    return exports.export_inventory(
        parse_exports(load_text_table(spark, data_dir, "health_exports"))
    )


def set_aside_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each Record and export quarantined by extraction, with its position and the reason."""
    records = parse_exports(load_text_table(spark, data_dir, "health_exports"))
    quarantined = records.where(F.col("status") != VALID)
    return quarantined.select(
        "export_id", "subject_id", "record_no", "record_type", "status"
    )


def merge_repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all exports into a store in two batches and return each reading's latest version."""
    raw_exports = load_text_table(spark, data_dir, "health_exports")
    store_path = create_scratch_folder(spark)
    is_initial_load = F.col("received_at") < INITIAL_LOAD_CUTOFF
    ingest.merge_exports(raw_exports.where(is_initial_load), store_path)
    return ingest.merge_exports(raw_exports.where(~is_initial_load), store_path)


def sample_file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's detected delimiter and columns, or its rejection reason."""
    return describe_dialects(
        detect_dialects(load_text_table(spark, data_dir, "sample_files"))
    )


def load_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data rows of all accepted files into one table with local dates."""
    return ingest.load_sample_files(
        spark, get_table_path(data_dir, "sample_files"), create_scratch_folder(spark)
    )


def incomplete_file_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the signals for which a subject has no readable file, and therefore no daily table."""
    dialects = detect_dialects(load_text_table(spark, data_dir, "sample_files"))
    return uploads.find_incomplete_sets(uploads.select_file_sets(dialects))
