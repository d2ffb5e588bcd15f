"""Queries over scoring requests and saved models."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import bundles, monitoring, requests, scoring
from nightledger.plans import end_to_end, serving
from nightledger.queries.data_folder import load, load_text_table, get_table_path
from nightledger.schemas import FEATURES
from nightledger.session import create_scratch_folder


def _load_checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.check_requests(
        load_text_table(spark, data_dir, "prediction_requests")
    )


def _load_current_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles.current_bundles(load(spark, data_dir, "model_bundles"))


def publish_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each subject's latest bundle to a model store and return the reloaded parameters."""
    store_path = f"{create_scratch_folder(spark)}/models"
    return serving.publish_models(
        spark, get_table_path(data_dir, "model_bundles"), store_path
    )


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model load status and metrics for every subject with a model or a request."""
    requests_df = load(spark, data_dir, "prediction_requests")
    return bundles.model_info(_load_current_bundles(spark, data_dir), requests_df)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and first out-of-range field."""
    return _load_checked_requests(spark, data_dir).select(
        "request_id", "status", "error_field"
    )


def request_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason for each rejected request: missing key, invalid value or violated bounds."""
    return requests.rejection_reasons(
        load_text_table(spark, data_dir, "prediction_requests")
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 classifier features for each valid request."""
    valid_df = _load_checked_requests(spark, data_dir).where(requests.IS_OK)
    return requests.request_features(valid_df).select("request_id", *FEATURES)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request: a good/bad night prediction or an error."""
    requests_path = get_table_path(data_dir, "prediction_requests")
    models_path = get_table_path(data_dir, "model_bundles")
    return serving.score_requests(
        spark, requests_path, models_path, create_scratch_folder(spark)
    )


def samples_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request, using a model trained on the subject's own raw samples."""
    input_paths = get_table_path(data_dir, "health_samples"), get_table_path(
        data_dir, "prediction_requests"
    )
    return end_to_end.samples_to_predictions(
        spark, *input_paths, create_scratch_folder(spark)
    )


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's signed contribution to each prediction."""
    return scoring.explain_predictions(
        _load_checked_requests(spark, data_dir), _load_current_bundles(spark, data_dir)
    )


def tonight_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tonight's outcome for each subject directly from their samples."""
    samples_df = load(spark, data_dir, "health_samples")
    return scoring.forecast_tonight(samples_df, _load_current_bundles(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join served predictions to each night's actual outcome."""
    requests_df = _load_checked_requests(spark, data_dir)
    history_df = load(spark, data_dir, "daily_history")
    return monitoring.request_outcomes(
        requests_df, _load_current_bundles(spark, data_dir), history_df
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request inputs with recorded values and report whether the prediction differs."""
    requests_df = _load_checked_requests(spark, data_dir)
    history_df = load(spark, data_dir, "daily_history")
    return monitoring.serving_skew(
        requests_df, _load_current_bundles(spark, data_dir), history_df
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each subject's requests and their model's training data."""
    return monitoring.feature_drift(
        _load_checked_requests(spark, data_dir), _load_current_bundles(spark, data_dir)
    )


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare responses to logged requests from the current model and the model at request time."""
    requests_df = load_text_table(spark, data_dir, "prediction_requests")
    return monitoring.model_change_impact(
        requests_df, load(spark, data_dir, "model_bundles")
    )
