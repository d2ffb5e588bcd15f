"""Experiments that evaluate the good-night classifier's design choices and limitations.

Experiments that fit population models run eagerly and return a checkpointed result.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.classifier import log_odds
from nightledger.functions.columns import explode_rows
from nightledger.models.boosting import fit_boosted_classifier
from nightledger.models.personal import (
    Trial,
    fit_personal_models,
    explode_holdout_predictions,
    split_features,
)
from nightledger.models.pooled import fit_pooled_models, with_pooled_model
from nightledger.operators.features import night_features
from nightledger.operators.metrics import classification_metrics, log_odds_metrics
from nightledger.operators.splits import IS_TEST, IS_TRAINING
from nightledger.schemas import (
    ACTIVITY_FEATURES,
    FEATURES,
    HR_FEATURES,
    WEEKDAY_FEATURES,
)
from nightledger.session import cached, checkpoint

# Features excluded from each ablation variant.
ABLATIONS = {
    "all": (),
    "no_activity": ACTIVITY_FEATURES,
    "no_weekday": WEEKDAY_FEATURES,
    "no_hr": HR_FEATURES,
}
N_FOLDS = 5


def feature_group_ablation(daily_df: DataFrame) -> DataFrame:
    """Compute per-subject test loss and accuracy with all features and with each group removed."""
    trials = [
        Trial(
            name, features=[feature for feature in FEATURES if feature not in excluded]
        )
        for name, excluded in ABLATIONS.items()
    ]
    scored_df = explode_holdout_predictions(
        fit_personal_models(split_features(daily_df), trials)
    )
    metrics_df = log_odds_metrics(scored_df, ["subject_id", "trial"])
    metric_cols = "n_test", "log_loss", "accuracy"
    return metrics_df.selectExpr("subject_id", "trial AS feature_set", *metric_cols)


def cross_subject_transfer(daily_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Compare each subject's test loss under their own model and an out-of-fold pooled model."""
    fold = F.pmod("subject_id", n_folds).cast("int")
    with cached(split_features(daily_df).withColumn("fold", fold)) as df:
        other_folds = F.array_remove(F.lit(list(range(n_folds))), F.col("fold"))
        fits = fit_pooled_models(df.where(IS_TRAINING), other_folds)
        test_df = with_pooled_model(df.where(IS_TEST), fits, F.col("fold"))
        scored_df = test_df.withColumn("log_odds", log_odds())
        pooled_metrics_df = log_odds_metrics(scored_df, ["subject_id", "fold"])
        personal_metrics_df = log_odds_metrics(
            explode_holdout_predictions(fit_personal_models(df, [Trial("own")])),
            ["subject_id"],
        )
        personal_loss_df = personal_metrics_df.selectExpr(
            "subject_id", "log_loss AS own_log_loss"
        )
        comparison_df = pooled_metrics_df.join(personal_loss_df, "subject_id")
        return checkpoint(
            comparison_df.selectExpr(
                "subject_id",
                "fold",
                "n_test",
                "own_log_loss",
                "log_loss AS foreign_log_loss",
            )
        )


def walk_forward_validation(daily_df: DataFrame) -> DataFrame:
    """For each calendar year, evaluate a population model trained on all earlier years."""
    with cached(night_features(daily_df).withColumn("test_year", F.year("date"))) as df:
        years = [year for (year,) in df.select("test_year").distinct().collect()]
        years_array = F.expr(f"CAST(array({', '.join(map(str, years))}) AS ARRAY<INT>)")
        fits = fit_pooled_models(
            df, F.filter(years_array, lambda year: year > F.col("test_year"))
        )
        test_df = with_pooled_model(df, fits, F.col("test_year")).where(
            "n_train IS NOT NULL"
        )
        scored_df = test_df.withColumn("log_odds", log_odds())
        metrics_df = log_odds_metrics(scored_df, ["test_year", "n_train"])
        return checkpoint(
            metrics_df.select(
                "test_year", "n_train", "n_test", "log_loss", "baseline", "accuracy"
            )
        )


def boosted_versus_logistic(daily_df: DataFrame) -> DataFrame:
    """Compare train and test accuracy of pooled boosted and logistic models to show overfitting."""
    with cached(split_features(daily_df)) as df:
        train_df = df.where(IS_TRAINING)
        fits = fit_pooled_models(train_df, F.array(F.lit(0)))
        if fits:
            negative_weight, positive_weight = fits[0]["label_weights"]
            weight = F.when(F.col("good_night") == 1, positive_weight).otherwise(
                negative_weight
            )
            gbt = fit_boosted_classifier(train_df.withColumn("weight", weight))
            scored_df = gbt.transform(df).withColumn(
                "boosted", vector_to_array("probability")[1]
            )
        else:
            scored_df = df.limit(0).withColumn("boosted", F.lit(None))
        prediction_exprs = {
            "logistic": log_odds() >= 0,
            "boosted": F.col("boosted") >= 0.5,
        }
        predictions_df = with_pooled_model(scored_df, fits, F.lit(0)).select(
            F.expr(f"if({IS_TEST}, 'test', 'train') AS split"),
            "good_night",
            explode_rows(
                {"model": F.lit(k), "prediction": v.cast("int")}
                for k, v in prediction_exprs.items()
            ),
        )
        metrics_df = classification_metrics(predictions_df, ["model", "split"])
        metric_cols = "baseline", "accuracy", "balanced_accuracy"
        return checkpoint(
            metrics_df.selectExpr("model", "split", "n_test AS n", *metric_cols)
        )
