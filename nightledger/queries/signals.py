"""Queries over raw samples: individual signals, audits and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.config import Rules
from nightledger.operators import (
    activity,
    audits,
    heart_rate,
    samples,
    sketches,
    sleep,
    staging,
)
from nightledger.queries.data_folder import load


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "health_samples")


def localize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable sample with its local time, night flag and numeric value."""
    return samples.localize_samples(_samples(spark, data_dir))


def sleep_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sleep segment with its stage and the night it belongs to."""
    return sleep.sleep_segments(_samples(spark, data_dir))


def merged_sleep_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sleep segments into continuous intervals per night and stage."""
    return sleep.merged_sleep_intervals(_samples(spark, data_dir))


def sleep_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sleep duration per subject and night, counting overlapping time once."""
    return sleep.sleep_daily(_samples(spark, data_dir))


def sleep_nights_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nightly sleep totals using only the reported durations."""
    return sleep.sleep_daily_by_duration(_samples(spark, data_dir))


def sleep_night_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's core, awake, in-bed and time-in-bed minutes."""
    return sleep.sleep_detail(_samples(spark, data_dir))


def detect_stage_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when stage tracking began per subject and report mismatches with the fixed cutoff."""
    return staging.detect_stage_cutoffs(sleep.sleep_daily(_samples(spark, data_dir)))


def sleep_stage_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heart rate by night and recorded sleep stage."""
    return staging.stage_heart_rate(_samples(spark, data_dir))


def night_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean night heart rate per calendar date, or null if the sensor was stuck."""
    return heart_rate.night_hr_daily(_samples(spark, data_dir))


def night_heart_rate_by_sleep_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean night heart rate, assigning after-midnight readings to the previous date."""
    return heart_rate.night_hr_daily(
        _samples(spark, data_dir), Rules(night_key="sleep_date")
    )


def daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily step totals, using the first watch source when available."""
    return activity.steps_daily(_samples(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active energy across all sources."""
    return activity.energy_daily(_samples(spark, data_dir))


def sample_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate and late-arriving samples per subject and record type."""
    return audits.sample_quality(_samples(spark, data_dir))


def double_counting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the steps and sleep that naive sums would double-count for each subject."""
    return audits.audit_double_counting(_samples(spark, data_dir))


def approx_night_hr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of night heart rate per subject."""
    return sketches.night_hr_quantiles(_samples(spark, data_dir))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subject and subject-day counts per record type and month."""
    return sketches.monthly_coverage(_samples(spark, data_dir))
