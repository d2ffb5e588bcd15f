"""Queries that profile the daily history and provide the data for common charts."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import histograms, profile, sketches
from nightledger.operators.features import night_features
from nightledger.queries.data_folder import load


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "daily_history")


def overview_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-subject histograms of score, sleep duration, heart rate, stages and activity."""
    return histograms.overview_histograms(_load_history(spark, data_dir))


def score_histogram_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-subject score histograms before and after sleep stage tracking began."""
    return histograms.score_histogram_by_era(_load_history(spark, data_dir))


def hr_imputation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much imputation contributes to each subject's heart rate histogram peak."""
    return histograms.imputation_histogram(_load_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-subject correlations between score, sleep, heart rate and activity."""
    return profile.correlation_matrix(_load_history(spark, data_dir))


def score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's scored nights in date order, with their era and train/test split."""
    return profile.score_timeline(_load_history(spark, data_dir))


def era_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-subject drift in scores and good-night frequency across device eras."""
    return profile.era_drift(_load_history(spark, data_dir))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with the good-night label, overall and within subjects."""
    return profile.feature_label_correlation(
        night_features(_load_history(spark, data_dir))
    )


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate population quartiles of the daily metrics for each era."""
    return sketches.population_quantiles(_load_history(spark, data_dir))


def boundary_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subject's test labels that flip when the label boundary uses only past data."""
    return profile.boundary_leakage(_load_history(spark, data_dir))
