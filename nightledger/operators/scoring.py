"""Inference with each subject's saved model: request scoring, backtests and tonight's forecast.

The bundles table grows with the number of subjects, so no join here uses a broadcast hint. Spark
broadcasts it while its measured size allows and otherwise uses a shuffle join, where adaptive query
execution splits partitions skewed by a high-volume subject.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.functions.classifier import predict_label, log_odds, sigmoid
from nightledger.functions.columns import alias_columns
from nightledger.functions.numbers import round_half_up
from nightledger.operators.bundles import explode_by_feature, unpack_models
from nightledger.operators.daily import (
    assemble_daily,
    clean_days,
    measure_days,
    tally_signals,
)
from nightledger.operators.features import night_features
from nightledger.operators.requests import (
    HR_FIELDS,
    IS_OK,
    request_features,
    validate_requests,
)
from nightledger.operators.runs import subject_window
from nightledger.operators.splits import validation_split
from nightledger.schemas import DAY, FEATURES

# Response display labels for a bad and a good night.
LABELS = ("Špatná noc", "Dobrá noc")

RESPONSE_COLUMNS = (
    "status",
    "error_field",
    "prediction",
    "label",
    "probability",
    "threshold",
    "boundary",
)


def predict(df: DataFrame) -> DataFrame:
    """Add the unrounded ``probability`` and the ``prediction`` to features joined to a bundle."""
    scored = df.withColumn("probability", sigmoid(log_odds()))
    return scored.withColumn("prediction", predict_label("probability", "threshold"))


def join_models(df: DataFrame, current_bundles: DataFrame) -> DataFrame:
    """Join rows to their subject's bundle, dropping subjects without a readable model."""
    return df.join(
        unpack_models(current_bundles.where("model IS NOT NULL")), "subject_id"
    )


def add_response_columns(
    validated: DataFrame, current_bundles: DataFrame, labels: tuple[str, str] = LABELS
) -> DataFrame:
    """Add ``RESPONSE_COLUMNS`` to validated requests, using each subject's current bundle.

    A subject without a readable model gets ``no_model``, regardless of the request. Probability and
    threshold are returned as rounded percentages, but the prediction uses the unrounded values.
    """
    bundles = unpack_models(
        current_bundles.select("subject_id", "model", "threshold", "boundary")
    )
    scored = predict(request_features(validated.join(bundles, "subject_id", "left")))
    bad_label, good_label = labels
    results = {
        "prediction": F.col("prediction"),
        "label": F.when(F.col("prediction") == 1, good_label).when(
            F.col("prediction") == 0, bad_label
        ),
        "probability": round_half_up(F.col("probability") * 100, 1),
        "threshold": round_half_up(F.col("threshold") * 100, 1),
        "boundary": F.col("boundary"),
    }
    is_served = F.expr(f"intercept IS NOT NULL AND {IS_OK}")
    return scored.withColumns(
        {
            "status": F.expr("if(intercept IS NULL, 'no_model', status)"),
            "error_field": F.expr("if(intercept IS NULL, NULL, error_field)"),
            **{name: F.when(is_served, value) for name, value in results.items()},
        }
    )


def score_requests(
    validated: DataFrame, current_bundles: DataFrame, labels: tuple[str, str] = LABELS
) -> DataFrame:
    """Return one response per validated request, with either a prediction or an error status."""
    return add_response_columns(validated, current_bundles, labels).select(
        "request_id", "subject_id", *RESPONSE_COLUMNS
    )


def explain_predictions(validated: DataFrame, current_bundles: DataFrame) -> DataFrame:
    """Compute each feature's contribution to the log-odds of a good night per served request."""
    served = request_features(join_models(validated.where(IS_OK), current_bundles))
    feature_values = F.expr(
        f"array({', '.join(f'double({name})' for name in FEATURES)})"
    )
    return explode_by_feature(
        served.withColumn("given", feature_values), ["request_id"], value="given"
    ).selectExpr(
        "request_id",
        "feature",
        "coalesce(value, median) AS feature_value",
        "value IS NULL AS imputed",
        "coefficient * (coalesce(value, median) - mean) / scale AS contribution",
    )


def backtest(daily: DataFrame, current_bundles: DataFrame) -> DataFrame:
    """Score each subject's full history with their current model."""
    nights = validation_split(night_features(daily)).drop("boundary")
    scored = predict(join_models(nights, current_bundles))
    return scored.select(
        *DAY, "bundle_id", "split", "good_night", "probability", "prediction"
    )


def build_tonight_requests(
    samples: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a scoring request for each subject's latest day with a non-null ``active_kcal``.

    Heart rates come from the last seven cleaned nights before that day.
    """
    latest_activity = F.expr(
        """max(if(active_kcal IS NULL, NULL, named_struct(
               'date', date, 'steps', coalesce(steps_total, 0), 'kcal', active_kcal)))"""
    )
    days = measure_days(tally_signals(samples, rules), rules)
    nights = assemble_daily(
        days.withColumn("today", latest_activity.over(subject_window())), rules
    )
    recency_rank = F.row_number().over(subject_window().orderBy(F.desc("date")))
    heart_rates = {
        field: F.expr(f"max(if(nights_back = {lag}, hr_night_avg, NULL))")
        for lag, field in enumerate(HR_FIELDS, 1)
    }
    return (
        clean_days(nights, rules)
        .where("date < today.date")
        .select(
            "subject_id", "today", "hr_night_avg", recency_rank.alias("nights_back")
        )
        .where(F.col("nights_back") <= len(HR_FIELDS))
        .groupBy("subject_id", "today.date", "today.steps", "today.kcal")
        .agg(*alias_columns(heart_rates))
        .dropna(subset=HR_FIELDS)
        .withColumn("dow", F.weekday("date"))
    )


def forecast_tonight(
    samples: DataFrame, current_bundles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict tonight's label from raw samples for each subject with enough history."""
    responses = add_response_columns(
        validate_requests(build_tonight_requests(samples, rules)), current_bundles
    )
    return responses.select(
        *DAY, "rolling7_hr", "status", "error_field", "prediction", "probability"
    )
