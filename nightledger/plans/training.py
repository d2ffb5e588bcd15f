"""Jobs that train, evaluate and save models."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.functions.clock import local_date
from nightledger.models import boosting, personal
from nightledger.models.estimator import (
    GoodNightClassifier,
    GoodNightModel,
    NightFeatures,
    SingleClassError,
)
from nightledger.operators import metrics
from nightledger.operators.splits import IS_TEST
from nightledger.schemas import BIGINT, DATE, DAY, DOUBLE, FEATURES, INT, STRING, struct
from nightledger.session import cached
from nightledger.sources.daily_table import read_daily
from nightledger.sources.location import Location
from nightledger.sources.model_store import (
    open_models,
    replace_bundles,
    report_corrupt_files,
    save_bundles,
    quarantine_corrupt_files,
)
from nightledger.sources.tables import no_rows, write_report, write_table

PIPELINE_PREDICTIONS = struct(
    subject_id=BIGINT,
    date=DATE,
    split=STRING,
    good_night=INT,
    probability=DOUBLE,
    prediction=DOUBLE,
)

_MODEL_TERMS_SCHEMA = struct(
    feature=STRING, median=DOUBLE, mean=DOUBLE, scale=DOUBLE, coefficient=DOUBLE
)
_MODEL_SUMMARY_COLUMNS = ("boundary", "n_train", "n_test", "threshold", "accuracy")


def models_path(output: str) -> str:
    """Return the model store path under a job's output folder."""
    return f"{output}/models"


def _now() -> Column:
    return F.lit(datetime.now(UTC))


def train_night_models(
    spark: SparkSession, daily: str, output: str, subject_id: int | None = None
) -> DataFrame:
    """Train, tune, evaluate and save each subject's good-night classifier.

    Writes bundles to the ``models`` store, each subject's result to the ``training`` table, and
    per-class precision, recall and F1 to ``reports/classification``. A rerun overwrites all three,
    so models from earlier runs are no longer served. Returns the training results.
    """
    history = read_daily(spark, daily, subject_id)
    trained = write_table(personal.train_night_models(history), output, "training")
    replace_bundles(personal.to_bundles(trained, _now()), models_path(output))
    write_report(personal.class_report(trained), output, "classification")
    return trained.select(
        "subject_id", "status", *_MODEL_SUMMARY_COLUMNS, "balanced_accuracy", "baseline"
    )


def retrain_stale_models(
    spark: SparkSession,
    daily: str,
    models: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Retrain models that are missing, unreadable or older than their subject's latest night.

    Their bundles are replaced in the ``models`` store in one commit; other bundles are unchanged.
    Corrupt files are quarantined and listed in ``reports/damaged_models``, and their models count
    as missing. Returns each subject's ``reason`` and ``outcome``, also written to ``retraining``.
    """
    history = read_daily(spark, daily)
    bundles, corrupt_files = open_models(spark, models)
    report_corrupt_files(spark, corrupt_files, output)
    if corrupt_files:
        quarantine_corrupt_files(spark, models)
    existing_models = bundles.select(
        "subject_id",
        F.col("bundle_id").alias("old_bundle_id"),
        F.col("saved_at").alias("old_saved_at"),
        F.isnull("model").alias("unreadable"),
    )
    reason = (
        F.when(F.isnull("old_bundle_id"), "missing")
        .when(F.col("unreadable"), "unreadable")
        .when(local_date("old_saved_at", rules.time_zone) < F.col("last_date"), "stale")
        .otherwise("fresh")
    )
    outcome = F.expr("""CASE WHEN reason = 'fresh' THEN 'kept'
                WHEN status = 'trained' THEN 'retrained'
                ELSE 'untrainable' END""")
    last_dates = history.groupBy("subject_id").agg(F.max("date").alias("last_date"))
    with cached(
        last_dates.join(existing_models, "subject_id", "left").withColumn(
            "reason", reason
        )
    ) as subjects:
        retrain_history = history.join(
            subjects.where("reason != 'fresh'"), "subject_id", "semi"
        )
        results = subjects.join(
            personal.train_night_models(retrain_history), "subject_id", "left"
        )
        results = write_table(
            results.withColumn("outcome", outcome), output, "retraining"
        )

    # A new bundle must sort after the old one, even if clock skew gave that one a future timestamp.
    saved_at = F.greatest(_now(), F.expr("old_saved_at + INTERVAL 1 SECOND"))
    save_bundles(personal.to_bundles(results, saved_at), models)
    return results.select(
        "subject_id", "old_bundle_id", "reason", "outcome", *_MODEL_SUMMARY_COLUMNS
    )


def _score_test_nights(model: GoodNightModel, features: DataFrame) -> DataFrame:
    threshold = F.lit(model.getThreshold()).alias("threshold")
    scored = model.transform(features.where(IS_TEST))
    return scored.select(
        *DAY, "good_night", "probability", threshold, scored.prediction.cast(INT)
    )


def train_pooled_classifier(spark: SparkSession, daily: str, output: str) -> DataFrame:
    """Train, tune and save one good-night classifier for the whole population.

    Labels and splits are still computed per subject. The shared model is saved to the
    ``pooled_models`` store once per subject, with that subject's label boundary, so the scoring
    jobs can serve it unchanged. Metrics are written to ``reports/pooled_metrics``. Returns the
    scored test nights, or no rows unless the ``sub`` training split contains both classes.
    """
    with cached(personal.split_features(read_daily(spark, daily))) as features:
        try:
            model = GoodNightClassifier(splitCol="split").fit(features)
        except SingleClassError:
            model, features = GoodNightModel.undecided(), features.limit(0)
        predictions = write_table(
            _score_test_nights(model, features), output, "pooled_predictions"
        )
        test_metrics = metrics.classification_metrics(predictions, [])
        write_report(test_metrics, output, "pooled_metrics")

        accuracy, n_test = test_metrics.select("accuracy", "n_test").first()
        model_columns = {
            "model": model.as_struct(),
            "threshold": F.lit(model.getThreshold()),
            "accuracy": F.lit(accuracy).cast(DOUBLE),
            "n_train": F.lit(model.getOrDefault("trainingRows")).cast(BIGINT),
            "n_test": F.lit(n_test).cast(BIGINT),
        }
        subject_models = (
            features.select("subject_id", "boundary")
            .distinct()
            .withColumns(model_columns)
        )
        replace_bundles(
            personal.to_bundles(subject_models, _now()), f"{output}/pooled_models"
        )
    return predictions


def train_pipeline(
    spark: SparkSession, daily: str, output: str, penalty: float = 1.0
) -> DataFrame:
    """Fit and save a Spark ML pipeline with the feature stage and the pooled classifier.

    The pipeline is saved to ``pipeline`` and can be restored with ``PipelineModel.load``. Returns
    the model terms on the standardised scale. Saves nothing and returns no rows unless the ``sub``
    training split contains both classes.
    """
    stages = [NightFeatures(), GoodNightClassifier(splitCol="split", penalty=penalty)]
    try:
        pipeline_model = Pipeline(stages=stages).fit(read_daily(spark, daily))
    except SingleClassError:
        return no_rows(spark, _MODEL_TERMS_SCHEMA)
    with Location(spark, f"{output}/pipeline").replacing() as staging_path:
        pipeline_model.save(staging_path)
    term_values = (
        pipeline_model.stages[-1].getOrDefault(f"{name}s")
        for name in _MODEL_TERMS_SCHEMA.names[1:]
    )
    return spark.createDataFrame(list(zip(FEATURES, *term_values)), _MODEL_TERMS_SCHEMA)


def apply_pipeline(
    spark: SparkSession, pipeline: str, daily: str, output: str
) -> DataFrame:
    """Score a daily table with a saved pipeline and write ``pipeline_predictions``."""
    pipeline_model = PipelineModel.load(
        Location(spark, pipeline).require("pipeline", "Train it first.")
    )
    scored = pipeline_model.transform(read_daily(spark, daily))
    return write_table(
        scored.select(*PIPELINE_PREDICTIONS.names), output, "pipeline_predictions"
    )


def evaluate_score_regressor(spark: SparkSession, daily: str, output: str) -> DataFrame:
    """Evaluate how well boosted trees predict the sleep score from the other daily columns.

    Those columns largely determine the score, so this is a sanity check rather than a forecast.
    Row counts and error metrics are written to ``reports/score_metrics`` and
    ``reports/mae_by_hr_at_median``. Returns the test nights with their predictions.
    """
    with cached(boosting.prepare_regression_rows(read_daily(spark, daily))) as features:
        training = features.where(f"NOT {IS_TEST}")
        test = features.where(IS_TEST)
        if training.isEmpty():
            scored = test.limit(0).withColumn("predicted_score", F.expr("double(NULL)"))
        else:
            scored = boosting.fit_score_regressor(training).transform(test)
        predictions = write_table(
            scored.select(*DAY, "sleep_score", "hr_at_median", "predicted_score"),
            output,
            "score_predictions",
        )
        test_predictions = predictions.withColumn("split", F.lit("test"))
        nights = test_predictions.unionByName(
            training.select("split"), allowMissingColumns=True
        )
        write_report(metrics.regression_metrics(nights, []), output, "score_metrics")
    write_report(
        metrics.mae_by(test_predictions, ["hr_at_median"]),
        output,
        "mae_by_hr_at_median",
    )
    return predictions
