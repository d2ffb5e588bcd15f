"""Jobs that build the daily table from scratch and export it, as CSV by default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, SIGNAL_TYPES, Rules
from nightledger.operators.daily import build_daily
from nightledger.operators.uploads import select_file_sets, find_incomplete_sets
from nightledger.plans.ingest import read_merged
from nightledger.schemas import DAILY, SAMPLE_FILES, SAMPLES
from nightledger.sources.daily_table import read_daily, write_daily
from nightledger.sources.delimited import (
    detect_dialects,
    parse_lines,
    read_delimited,
    read_headers,
)
from nightledger.sources.health_xml import valid_records
from nightledger.sources.record_folders import read_published, read_records
from nightledger.sources.tables import (
    read_table,
    read_texts,
    select_uploads,
    write_report,
    write_table,
)


def build_daily_table(
    spark: SparkSession,
    samples: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "csv",
) -> DataFrame:
    """Build the cleaned, scored daily table from a table of raw samples."""
    return write_daily(
        build_daily(read_table(spark, samples, SAMPLES), rules), output, file_format
    )


def daily_table_from_records(
    spark: SparkSession,
    extracted: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "csv",
) -> DataFrame:
    """Build the daily table from extracted records, assuming one export per subject."""
    records = valid_records(read_records(spark, extracted, file_format, SIGNAL_TYPES))
    samples = records.withColumnRenamed("record_no", "sample_id")
    return write_daily(build_daily(samples, rules), output, file_format)


def daily_table_from_catalog(
    spark: SparkSession,
    table: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "csv",
) -> DataFrame:
    """Build the daily table from extracted records published as a catalog table."""
    records = valid_records(read_published(spark, table, SIGNAL_TYPES))
    samples = records.withColumnRenamed("record_no", "sample_id")
    return write_daily(build_daily(samples, rules), output, file_format)


def daily_table_from_merged(
    spark: SparkSession,
    store_path: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "csv",
) -> DataFrame:
    """Build the daily table from merged exports, including records missing from the latest one.

    Merged readings have no common file order, so each day's first watch is chosen by timestamp.
    """
    return write_daily(
        build_daily(read_merged(spark, store_path), rules), output, file_format
    )


def _select_latest_files(files: DataFrame, output: str) -> DataFrame:
    """Report subjects with incomplete file sets and return the dialects of the complete sets."""
    file_sets = write_table(
        select_file_sets(detect_dialects(files)), output, "file_sets"
    )
    write_report(find_incomplete_sets(file_sets), output, "incomplete_subjects")
    return detect_dialects(
        select_uploads(files, file_sets.where("complete"), "file_id")
    )


def daily_table_from_files(
    spark: SparkSession,
    files: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "csv",
) -> DataFrame:
    """Build the daily table from a table of delimited files, using the latest per subject and signal.

    Subjects without a readable file for each of the four signals are excluded and listed in
    ``reports/incomplete_subjects``. Sleep files without end times fall back to reported durations,
    and step files without sources have all their steps counted.
    """
    lines = parse_lines(
        _select_latest_files(read_texts(spark, files, SAMPLE_FILES), output)
    )
    samples = lines.withColumnRenamed("line_no", "sample_id")
    return write_daily(build_daily(samples, rules), output, file_format)


def daily_table_from_folders(
    spark: SparkSession,
    folder: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    subject_id: int | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Build the daily table from ``<subject_id>/<record_type>.csv`` files under ``folder``."""
    headers = write_table(read_headers(spark, folder, subject_id), output, "headers")
    lines = read_delimited(
        spark, folder, subject_id, only=_select_latest_files(headers, output)
    )
    samples = lines.withColumnRenamed("line_no", "sample_id")
    return write_daily(build_daily(samples, rules), output, file_format)


def hand_over_daily(spark: SparkSession, daily: str, output: str) -> DataFrame:
    """Export a daily table as CSV for training, then read it back and summarize it per subject."""
    exported_df = write_daily(read_daily(spark, daily), output)
    has_null = " OR ".join(f"{name} IS NULL" for name in DAILY.names)
    return exported_df.groupBy("subject_id").agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.expr(has_null)).alias("n_incomplete"),
        F.avg("sleep_score").alias("mean_score"),
        F.avg("hr_night_avg").alias("mean_hr"),
    )
