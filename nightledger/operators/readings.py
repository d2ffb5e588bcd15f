"""Deduplication of readings from XML exports and delimited files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.clock import is_valid_epoch, valid_epoch_or_null
from nightledger.schemas import BIGINT, DOUBLE, STRING, struct
from nightledger.sources import delimited, health_xml

READINGS = struct(
    subject_id=BIGINT,
    record_type=STRING,
    ts_start=DOUBLE,
    ts_end=DOUBLE,
    source=STRING,
    value=STRING,
    format=STRING,
    upload_id=BIGINT,
    n_copies=BIGINT,
)

# Statuses of files that could not be parsed.
UNREADABLE_STATUSES = (health_xml.ILL_FORMED, *delimited.ERROR_STATUSES)

_DEDUP_KEY = ("subject_id", "record_type", "ts_start", "ts_end", "source")

# XML exports take precedence when received_at is tied, because "xml" sorts after "delimited".
_RECENCY_COLUMNS = ("received_at", "format", "upload_id", "place")


def deduplicate_readings(
    xml_records: DataFrame, delimited_records: DataFrame
) -> DataFrame:
    """Deduplicate ``read_health_xml`` and ``read_delimited`` rows into ``READINGS`` with a status.

    The null-safe deduplication key is subject, type, start, end and source. The value comes from the
    last duplicate in the latest upload. Samples with an invalid start are dropped, and an invalid
    end becomes null. A file in ``UNREADABLE_STATUSES`` keeps its single row, with its ``path``.
    """
    xml_samples = xml_records.withColumnsRenamed(
        {
            "export_id": "upload_id",
            "record_no": "place",
            "timestamp_start": "ts_start",
            "timestamp_end": "ts_end",
        }
    ).withColumn("format", F.lit("xml"))
    delimited_samples = (
        delimited_records.withColumnsRenamed(
            {"file_id": "upload_id", "line_no": "place"}
        )
        .withColumn("format", F.lit("delimited"))
        .replace("ok", health_xml.VALID, "status")
    )
    columns = *_DEDUP_KEY, *_RECENCY_COLUMNS, "value", "status", "path"
    is_valid_sample = (F.col("status") == health_xml.VALID) & is_valid_epoch("ts_start")
    is_unreadable = F.col("status").isin(*UNREADABLE_STATUSES)
    return (
        xml_samples.select(*columns)
        .union(delimited_samples.select(*columns))
        .where(is_valid_sample | is_unreadable)
        .withColumn("ts_end", valid_epoch_or_null("ts_end"))
        .groupBy(
            *_DEDUP_KEY, "status", F.when(is_unreadable, F.col("path")).alias("path")
        )
        .agg(
            F.max(F.struct(*_RECENCY_COLUMNS, "value")).alias("winner"),
            F.count("*").alias("n_copies"),
        )
        .select("*", "winner.*")
        .select(*READINGS.names, "status", "path")
    )
