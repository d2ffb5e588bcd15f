"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators.exports import record_coverage
from nightledger.plans import incremental
from nightledger.queries.data_folder import get_table_path
from nightledger.session import create_scratch_folder
from nightledger.streaming import requests, samples


def _run_rollup_stream(
    spark: SparkSession, data_dir: str, rollup: incremental.Rollup
) -> DataFrame:
    samples_path = get_table_path(data_dir, "health_samples")
    output_dir = create_scratch_folder(spark)
    samples.maintain_rollup(spark, rollup, samples_path, output_dir).awaitTermination()
    return rollup.read(spark, output_dir)


def _request_and_model_paths(data_dir: str) -> tuple[str, str]:
    return get_table_path(data_dir, "prediction_requests"), get_table_path(
        data_dir, "model_bundles"
    )


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exports into the sample store and report coverage per subject and record type."""
    output_dir = create_scratch_folder(spark)
    samples.ingest_exports(
        spark, get_table_path(data_dir, "health_exports"), output_dir
    ).awaitTermination()
    return record_coverage(samples.read_ingested_records(spark, output_dir))


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily steps and energy from the sample stream."""
    return _run_rollup_stream(spark, data_dir, incremental.ACTIVITY)


def stream_night_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute mean night heart rate and stuck-sensor flags from the sample stream."""
    return _run_rollup_stream(spark, data_dir, incremental.NIGHT_HEART_RATE)


def stream_sleep_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute nightly sleep totals from the sample stream."""
    return _run_rollup_stream(spark, data_dir, incremental.SLEEP_NIGHTS)


def stream_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the cleaned, scored daily table from the sample stream."""
    return _run_rollup_stream(spark, data_dir, incremental.DAILY_TABLE)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return one response per request."""
    output_dir = create_scratch_folder(spark)
    requests.score_request_stream(
        spark, *_request_and_model_paths(data_dir), output_dir
    ).awaitTermination()
    return requests.read_responses(spark, output_dir)


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored, rejected and unserved requests per day from the request stream."""
    output_dir = create_scratch_folder(spark)
    requests.monitor_requests(
        spark, *_request_and_model_paths(data_dir), output_dir
    ).awaitTermination()
    return requests.read_daily_counts(spark, output_dir)
