"""Queries that build, clean and maintain the daily table."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.config import DEFAULT_RULES
from nightledger.functions.score import COMPONENTS
from nightledger.operators import audits, daily, runs
from nightledger.operators.impute import impute_median
from nightledger.plans import daily as daily_jobs
from nightledger.plans import history, ingest
from nightledger.queries.data_folder import INITIAL_LOAD_CUTOFF, load, get_table_path
from nightledger.schemas import DAY
from nightledger.session import create_scratch_folder


def _load_heart_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "daily_history").select(*DAY, "hr_night_avg")


def build_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, scored daily table from raw samples and read it back from CSV."""
    samples_path = get_table_path(data_dir, "health_samples")
    return daily_jobs.build_daily_table(
        spark, samples_path, create_scratch_folder(spark)
    )


def daily_table_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from each subject's latest set of four delimited files."""
    files_path = get_table_path(data_dir, "sample_files")
    return daily_jobs.daily_table_from_files(
        spark, files_path, create_scratch_folder(spark)
    )


def daily_table_from_merged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from the deduplicated records of all exports."""
    output = create_scratch_folder(spark)
    ingest.merge_export_table(
        spark, get_table_path(data_dir, "health_exports"), f"{output}/merged"
    )
    return daily_jobs.daily_table_from_merged(spark, f"{output}/merged", output)


def assemble_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each night with its other signals before cleaning, and why it is kept or dropped."""
    return daily.assemble_days(load(spark, data_dir, "health_samples"))


def daily_build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row counts after each build stage and heart rate imputation, per subject."""
    return daily.build_summary(load(spark, data_dir, "health_samples"))


def night_key_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how assigning after-midnight heart rate to the previous night changes each score."""
    return audits.night_key_impact(load(spark, data_dir, "health_samples"))


def refresh_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nights changed by an incremental load into a stored daily table."""
    samples = load(spark, data_dir, "health_samples")
    store_path = create_scratch_folder(spark)
    is_initial_load = samples["received_at"] < INITIAL_LOAD_CUTOFF
    history.refresh_with_load(samples.where(is_initial_load), store_path, 0)
    return history.refresh_with_load(samples.where(~is_initial_load), store_path, 1)


def upsert_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history after upserting the newly built nights."""
    samples_path = get_table_path(data_dir, "health_samples")
    history_path = get_table_path(data_dir, "daily_history")
    return history.upsert_daily_history(
        spark, samples_path, history_path, create_scratch_folder(spark)
    )


def daily_csv_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per subject, the history that training reads after a CSV round trip."""
    history_path = get_table_path(data_dir, "daily_history")
    return daily_jobs.hand_over_daily(spark, history_path, create_scratch_folder(spark))


def missing_hr_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing night heart rate in each subject's history."""
    return runs.missing_runs(_load_heart_rates(spark, data_dir), "hr_night_avg")


def prune_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop days with no heart rate, without taking a subject below the minimum day count."""
    days = _load_heart_rates(spark, data_dir)
    return runs.prune_missing_runs(days, "hr_night_avg", DEFAULT_RULES.min_days)


def constant_hr_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical night heart rates, a sign of a stuck sensor or prior imputation."""
    days = _load_heart_rates(spark, data_dir)
    return runs.constant_runs(days, "hr_night_avg", DEFAULT_RULES.frozen_run)


def recording_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar gaps in each subject's history, which lag features silently span."""
    return runs.recording_gaps(load(spark, data_dir, "daily_history"))


def impute_daily_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute steps and night heart rate with each subject's median, and flag imputed values."""
    imputed = impute_median(
        load(spark, data_dir, "daily_history"), "steps_total", "hr_night_avg"
    )
    return imputed.selectExpr(
        *DAY,
        "steps_total",
        "steps_total_imputed AS steps_imputed",
        "hr_night_avg",
        "hr_night_avg_imputed AS hr_imputed",
    )


def sleep_score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's score and its components using the formula for its era."""
    scored = daily.score_nights(load(spark, data_dir, "daily_history"), "formula_score")
    return scored.select(*DAY, *COMPONENTS, "formula_score")
