"""Queries that evaluate forecasts against the daily history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators import metrics
from nightledger.operators.bundles import current_bundles
from nightledger.operators.scoring import backtest
from nightledger.operators.significance import model_skill
from nightledger.operators.splits import IS_TEST, IS_VALIDATION
from nightledger.queries.data_folder import load


def _load_previous_night_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.previous_night_forecast(load(spark, data_dir, "daily_history"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-subject error metrics for a baseline that predicts the previous night's score."""
    return metrics.regression_metrics(
        _load_previous_night_forecasts(spark, data_dir), ["subject_id"]
    )


def mae_by_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous-night baseline's MAE by subject and whether heart rate looks imputed."""
    forecasts = _load_previous_night_forecasts(spark, data_dir)
    return metrics.mae_by(forecasts, ["subject_id", "looks_imputed"])


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each subject's current saved model on their full history."""
    bundles = current_bundles(load(spark, data_dir, "model_bundles"))
    return backtest(load(spark, data_dir, "daily_history"), bundles)


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's best threshold on the validation set with its stored threshold."""
    validation = backtest_predictions(spark, data_dir).where(IS_VALIDATION)
    stored_accuracy = F.expr("avg(int(prediction = good_night))")
    return metrics.tune_threshold(
        validation, ["subject_id"], stored_accuracy=stored_accuracy
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's test accuracy with the majority-class baseline."""
    test_predictions = backtest_predictions(spark, data_dir).where(IS_TEST)
    return metrics.classification_metrics(test_predictions, ["subject_id"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's per-class precision, recall and F1 on the test set."""
    return metrics.classification_report(
        classification_metrics(spark, data_dir), ["subject_id"]
    )


def model_skill_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which saved models beat the majority-class baseline, correcting for multiple testing."""
    return model_skill(backtest_predictions(spark, data_dir).where(IS_TEST))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved models' predicted probabilities with observed rates on the test set."""
    return metrics.calibration(backtest_predictions(spark, data_dir).where(IS_TEST))
