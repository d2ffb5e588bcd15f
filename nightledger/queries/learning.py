"""Queries for training data preparation, model training and model comparison."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.models import boosting, experiments, personal
from nightledger.operators import features, scaling
from nightledger.operators.selection import exact_quantiles
from nightledger.operators.splits import IS_TRAINING, validation_split
from nightledger.plans import end_to_end, training
from nightledger.queries.data_folder import load, get_table_path
from nightledger.schemas import DAY, FEATURES
from nightledger.session import cached, create_scratch_folder
from nightledger.sources.model_store import publish_bundles
from nightledger.sources.tables import no_rows


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "daily_history")


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal.split_features(_load_history(spark, data_dir)).where(IS_TRAINING)


def good_night_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each night as good or bad relative to the subject's median score."""
    labelled_df = features.label_above_median(_load_history(spark, data_dir))
    return labelled_df.select(*DAY, "boundary", "good_night")


def night_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled nights with their 14 classifier features."""
    return features.night_features(_load_history(spark, data_dir)).drop("boundary")


def chronological_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each subject's feature rows chronologically into training, validation and test sets."""
    return validation_split(night_features(spark, data_dir)).select(
        *DAY, "row_no", "split"
    )


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's median, mean and scale over each subject's training rows."""
    return scaling.scaling_stats(_load_training_rows(spark, data_dir))


def weighted_scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each subject's training rows and add balanced class weights."""
    return scaling.weighted_scaled_rows(_load_training_rows(spark, data_dir))


def train_night_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune, evaluate and save one classifier per subject, and return the results."""
    history_path = get_table_path(data_dir, "daily_history")
    return training.train_night_models(
        spark, history_path, create_scratch_folder(spark)
    )


def trained_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each subject's classifier and report per-class test precision, recall and F1."""
    return personal.class_report(
        personal.train_night_models(_load_history(spark, data_dir))
    )


def retrain_stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a model store with the saved bundles, retrain stale models and report the reasons."""
    history_path = get_table_path(data_dir, "daily_history")
    output_dir = create_scratch_folder(spark)
    store_path = training.models_path(output_dir)
    publish_bundles(load(spark, data_dir, "model_bundles"), store_path)
    return training.retrain_stale_models(spark, history_path, store_path, output_dir)


def exports_to_night_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from each subject's latest export, and return the results."""
    exports_path = get_table_path(data_dir, "health_exports")
    return end_to_end.exports_to_night_models(
        spark, exports_path, create_scratch_folder(spark)
    )


def night_classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and odds ratios of each subject's classifier."""
    return personal.coefficients(_load_history(spark, data_dir))


def pooled_night_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single classifier on all subjects and score the held-out nights."""
    history_path = get_table_path(data_dir, "daily_history")
    return training.train_pooled_classifier(
        spark, history_path, create_scratch_folder(spark)
    )


def pooled_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact quartiles over all subjects' training rows."""
    with cached(_load_training_rows(spark, data_dir).select(*FEATURES)) as features_df:
        quartiles = exact_quantiles(features_df, FEATURES, [0.25, 0.5, 0.75])
    rows = [
        (feature, *values)
        for feature, values in zip(FEATURES, quartiles)
        if None not in values
    ]
    return spark.createDataFrame(
        rows, "feature STRING, q1 DOUBLE, median DOUBLE, q3 DOUBLE"
    )


def saved_pipeline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the pooled ML pipeline, then score every usable night."""
    history_path = get_table_path(data_dir, "daily_history")
    output_dir = create_scratch_folder(spark)
    if training.train_pipeline(spark, history_path, output_dir).isEmpty():
        return no_rows(spark, training.PIPELINE_PREDICTIONS)
    return training.apply_pipeline(
        spark, f"{output_dir}/pipeline", history_path, output_dir
    )


def evaluate_score_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out night's score from the other columns using boosted trees."""
    history_path = get_table_path(data_dir, "daily_history")
    return training.evaluate_score_regressor(
        spark, history_path, create_scratch_folder(spark)
    )


def personal_score_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one boosted score regressor per subject and return the holdout errors."""
    return boosting.personal_score_errors(_load_history(spark, data_dir))


def boosted_versus_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overfitting between boosted trees and logistic regression."""
    return experiments.boosted_versus_logistic(_load_history(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much activity, weekday and heart rate features each add to per-subject models."""
    return experiments.feature_group_ablation(_load_history(spark, data_dir))


def cross_subject_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's own model with a model trained on other subjects."""
    return experiments.cross_subject_transfer(_load_history(spark, data_dir))


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a pooled classifier for each year and evaluate it on the following year."""
    return experiments.walk_forward_validation(_load_history(spark, data_dir))
