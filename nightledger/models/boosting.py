"""Population-level and per-subject gradient-boosted trees trained on the daily table."""

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.models.personal import feature_matrix
from nightledger.models.pooled_trees import BoostingParams, fit_trees
from nightledger.models.small_trees import fit_predict_boosted
from nightledger.operators.impute import impute_median, looks_imputed
from nightledger.operators.metrics import regression_metrics
from nightledger.operators.splits import IS_TEST, holdout_split
from nightledger.schemas import DAILY, DAY, FEATURES

N_TREES = 200
DEPTH = 4
LEARNING_RATE = 0.05
SEED = 42
MAX_BINS = 64

SCORE_FEATURES = tuple(
    name for name in DAILY.names if name not in (*DAY, "sleep_score")
)

# Tasks per core for per-subject fits, whose runtimes are long and skewed relative to input size.
_TASKS_PER_CORE = 2

# Each task packs this many rows into one block; a core then processes many blocks per pass.
ROWS_PER_TREE_TASK = 50_000


def prepare_regression_rows(daily: DataFrame) -> DataFrame:
    """Add ``hr_at_median``, impute medians, drop incomplete rows and add the holdout ``split``."""
    flagged_df = daily.withColumn("hr_at_median", looks_imputed("hr_night_avg"))
    imputed_df = impute_median(flagged_df, "hr_night_avg", "steps_total")
    return holdout_split(imputed_df.dropna(subset=DAILY.names))


def repartition_for_trees(training: DataFrame) -> DataFrame:
    """Repartition and sort ``training`` deterministically, regardless of its input layout."""
    n_partitions = training.count() // ROWS_PER_TREE_TASK + 1
    return training.repartition(n_partitions, *DAY).sortWithinPartitions(*DAY)


def _fit_trees(
    training: DataFrame,
    label: str,
    features: tuple[str, ...],
    prediction: str,
    classifies: bool,
) -> PipelineModel:
    train_df = repartition_for_trees(
        training.select(*DAY, label, "weight", *features)
    ).drop(*DAY)
    params = BoostingParams(N_TREES, DEPTH, LEARNING_RATE, MAX_BINS, SEED)
    return PipelineModel([fit_trees(train_df, params, classifies, prediction)])


def fit_score_regressor(training: DataFrame) -> PipelineModel:
    """Fit a regressor that adds ``predicted_score`` to rows from ``prepare_regression_rows``."""
    train_df = training.withColumn("weight", F.lit(1.0))
    return _fit_trees(
        train_df, "sleep_score", SCORE_FEATURES, "predicted_score", classifies=False
    )


def fit_boosted_classifier(training: DataFrame) -> PipelineModel:
    """Fit a ``good_night`` classifier on feature rows with a ``weight`` column."""
    return _fit_trees(training, "good_night", FEATURES, "prediction", classifies=True)


def _forecast_subject(nights: pa.Table) -> pa.Table:
    nights = nights.sort_by("row_no")
    y_train = nights["sleep_score"].to_numpy()[nights["split"].to_numpy() != "test"]
    x = feature_matrix(nights, SCORE_FEATURES)
    predictions = fit_predict_boosted(
        x, y_train, N_TREES, DEPTH, LEARNING_RATE, MAX_BINS
    )
    return (
        nights.select(["subject_id", "split", "sleep_score"])
        .append_column("predicted_score", pa.array(predictions))
        .append_column("training_mean", pa.array(np.full(len(x), y_train.mean())))
    )


def personal_score_errors(daily: DataFrame) -> DataFrame:
    """Return holdout error metrics for each subject's regressor and training-mean baseline."""
    spark = daily.sparkSession
    n_partitions = max(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Exclude single-row subjects: that row is in the test split, leaving no training data.
    has_training_data = f"row_no > 1 OR NOT {IS_TEST}"
    df = prepare_regression_rows(daily.repartition(n_partitions, "subject_id")).where(
        has_training_data
    )
    predictions_df = (
        df.select("subject_id", "row_no", "split", "sleep_score", *SCORE_FEATURES)
        .groupBy("subject_id")
        .applyInArrow(
            _forecast_subject,
            "subject_id BIGINT, split STRING, sleep_score DOUBLE, predicted_score DOUBLE,"
            " training_mean DOUBLE",
        )
    )
    baseline_rmse = F.expr(
        f"sqrt(avg(if({IS_TEST}, pow(sleep_score - training_mean, 2), NULL)))"
    )
    return regression_metrics(
        predictions_df, ["subject_id"], baseline_rmse=baseline_rmse
    )
