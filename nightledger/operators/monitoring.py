"""Scoring service monitoring: request volumes, outcomes, drift and the impact of model changes.

For outputs coarser than one row per request, requests are aggregated before the join to bundles.
This avoids skew: a subject with a third of all requests is one row (or one per day) in the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.functions.clock import local_date
from nightledger.operators.bundles import explode_by_feature, unpack_models
from nightledger.operators.features import label_above_median, night_features
from nightledger.operators.requests import (
    FIELDS,
    HR_FIELDS,
    IS_OK,
    check_requests,
    request_features,
)
from nightledger.operators.scoring import predict, join_models
from nightledger.operators.versions import join_as_of, with_validity_range
from nightledger.schemas import DAY, FEATURES, LAG_FEATURES

# The SQL predicate for each daily count column.
REQUEST_COUNTS = {
    "n_deliveries": "status IS NULL",
    "n_requests": "status IS NOT NULL",
    "n_invalid": "status = 'invalid_input'",
    "n_out_of_range": "status = 'out_of_range'",
    "n_no_model": "status = 'no_model'",
    "n_good": "prediction = 1",
    "n_bad": "prediction = 0",
}


def daily_request_counts(
    deliveries: DataFrame, responses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count deliveries and requests by outcome for each local date of ``sent_at``."""
    outcomes = responses.select("sent_at", "status", "prediction")
    combined = outcomes.unionByName(
        deliveries.select("sent_at"), allowMissingColumns=True
    )
    counts = (
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in REQUEST_COUNTS.items()
    )
    return combined.groupBy(local_date("sent_at", rules.time_zone).alias("date")).agg(
        *counts
    )


def request_outcomes(
    validated: DataFrame,
    current_bundles: DataFrame,
    daily: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join the latest prediction served for each subject and night to its actual label."""
    night_date = local_date("sent_at", rules.time_zone, rules.sleep_cutoff_hour)
    latest_requests = (
        validated.where(IS_OK)
        .groupBy("subject_id", night_date.alias("date"))
        .agg(
            F.count("*").alias("n_requests"),
            F.max(F.struct("sent_at", "request_id", *FIELDS)).alias("last"),
        )
        .select(*DAY, "n_requests", "last.*")
    )
    served = predict(request_features(join_models(latest_requests, current_bundles)))
    labels = (
        label_above_median(daily)
        .where("sleep_score IS NOT NULL")
        .select(*DAY, "good_night")
    )
    return served.join(labels, DAY, "left").selectExpr(
        *DAY,
        "n_requests",
        "request_id",
        "prediction",
        "good_night",
        "prediction = good_night AS correct",
    )


def serving_skew(
    validated: DataFrame,
    current_bundles: DataFrame,
    daily: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Measure training-serving skew between each served request and that night's device data.

    Models are trained on recorded values but score user-entered ones. Differences are entered minus
    recorded, and ``flipped`` indicates whether the recorded values change the prediction. All are
    null unless the night is ``matched`` by a complete feature row.
    """
    night_date = local_date("sent_at", rules.time_zone, rules.sleep_cutoff_hour)
    recorded = night_features(daily).select(
        *DAY, *FEATURES, F.lit(True).alias("matched")
    )
    joined = (
        validated.where(IS_OK)
        .withColumn("date", night_date)
        .join(recorded, DAY, "left")
    )
    hr_errors = [f"abs({field} - {lag})" for field, lag in zip(HR_FIELDS, LAG_FEATURES)]
    skew_columns = {
        "hr_mae": F.expr(f"({' + '.join(hr_errors)}) / {len(hr_errors)}"),
        "steps_diff": F.expr("nanvl(steps, NULL) - steps_today"),
        "kcal_diff": F.expr("nanvl(kcal, NULL) - kcal_today"),
        "dow_differs": F.expr("if(matched, dow != weekday(date), NULL)"),
        "recorded_probability": F.col("probability"),
    }
    recorded_predictions = predict(join_models(joined, current_bundles)).withColumns(
        {**skew_columns, "recorded_prediction": F.col("prediction")}
    )
    return predict(request_features(recorded_predictions)).selectExpr(
        "request_id",
        *DAY,
        "probability AS served_probability",
        "matched IS NOT NULL AS matched",
        *skew_columns,
        "prediction != recorded_prediction AS flipped",
    )


def feature_drift(validated: DataFrame, current_bundles: DataFrame) -> DataFrame:
    """Compute the standardized shift from training mean to request mean per subject and feature."""
    by_subject = request_features(validated.where(IS_OK)).groupBy("subject_id")
    summary = by_subject.agg(
        F.array(*map(F.count, FEATURES)).alias("counts"),
        F.array(*map(F.avg, FEATURES)).alias("averages"),
    )
    feature_stats = explode_by_feature(
        join_models(summary, current_bundles),
        ["subject_id"],
        n="counts",
        request_mean="averages",
    )
    shift = "(request_mean - mean) / scale AS shift"
    return feature_stats.selectExpr("subject_id", "feature", "n", "request_mean", shift)


def model_change_impact(deliveries: DataFrame, bundles: DataFrame) -> DataFrame:
    """Score each valid request with both the model active at ``sent_at`` and the current model."""
    result_columns = ("bundle_id", "probability", "prediction")
    valid = check_requests(deliveries).where(f"{IS_OK} AND subject_id IS NOT NULL")
    versions = with_validity_range(
        bundles, "subject_id", "saved_at", "bundle_id"
    ).select("subject_id", "bundle_id", "model", "threshold", "since", "until", "slots")
    current_models = unpack_models(versions.where("until IS NULL"))
    current_predictions = predict(
        request_features(valid.join(current_models, "subject_id", "left"))
    ).selectExpr(
        *valid.columns, "slots", *(f"{name} AS now_{name}" for name in result_columns)
    )
    as_of_joined = join_as_of(
        current_predictions, unpack_models(versions), "subject_id", "sent_at"
    )
    as_of_predictions = predict(request_features(as_of_joined))
    return as_of_predictions.selectExpr(
        "request_id",
        *(f"{name} AS then_{name}" for name in result_columns),
        *(f"now_{name}" for name in result_columns),
        "prediction != now_prediction AS flipped",
    )
