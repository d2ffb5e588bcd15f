"""Summaries and deduplication of extracted records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct

# The deduplication key identifies a reading; the recency columns order its versions.
DEDUP_KEY = ("subject_id", "record_type", "timestamp_start", "timestamp_end", "source")
_RECENCY_COLUMNS = ("received_at", "export_id", "record_no")
_VALUE_COLUMNS = ("value", "unit", "device")

MERGED_RECORDS = struct(
    subject_id=BIGINT,
    record_type=STRING,
    timestamp_start=DOUBLE,
    timestamp_end=DOUBLE,
    source=STRING,
    value=STRING,
    unit=STRING,
    device=STRING,
    export_id=BIGINT,
    n_exports=BIGINT,
    received_at=TIMESTAMP,
    record_no=BIGINT,
)


def export_inventory(records: DataFrame) -> DataFrame:
    """Summarize each export: parse status, valid and invalid record counts, and time range."""
    group_stats = records.groupBy(
        "export_id", "subject_id", "status", "record_type"
    ).agg(
        F.count("record_no").alias("n"),
        F.min("timestamp_start").alias("first_start"),
        F.max("timestamp_start").alias("last_start"),
    )
    export_aggs = (
        "bool_and(status != 'ill_formed') AS well_formed",
        "sum(if(status = 'valid', n, 0)) AS n_valid",
        "sum(if(status = 'valid', 0, n)) AS n_invalid",
        "count_if(status = 'valid') AS n_types",
        "min(if(status = 'valid', first_start, NULL)) AS first_start",
        "max(if(status = 'valid', last_start, NULL)) AS last_start",
    )
    return group_stats.groupBy("export_id", "subject_id").agg(*map(F.expr, export_aggs))


def record_coverage(samples: DataFrame) -> DataFrame:
    """Return the valid record count, export count and time range per subject and record type."""
    return samples.groupBy("subject_id", "record_type").agg(
        F.count_distinct("export_id").alias("n_exports"),
        F.count("*").alias("n_records"),
        F.min("timestamp_start").alias("first_start"),
        F.max("timestamp_start").alias("last_start"),
    )


def combine_merged(versions: DataFrame) -> DataFrame:
    """Combine merged records from different exports, keeping each reading's latest version."""
    merged = versions.groupBy(*DEDUP_KEY).agg(
        F.max(F.struct(*_RECENCY_COLUMNS, *_VALUE_COLUMNS)).alias("winner"),
        F.sum("n_exports").alias("n_exports"),
    )
    return merged.select("*", "winner.*").select(*MERGED_RECORDS.names)


def merge_records(samples: DataFrame) -> DataFrame:
    """Deduplicate valid records to one row per reading and count the exports that contain it."""
    latest_per_export = (
        samples.fillna({"source": ""})
        .groupBy(*DEDUP_KEY, "received_at", "export_id")
        .agg(F.max(F.struct("record_no", *_VALUE_COLUMNS)).alias("last"))
        .select("*", "last.*", F.lit(1).alias("n_exports"))
    )
    return combine_merged(latest_per_export)
