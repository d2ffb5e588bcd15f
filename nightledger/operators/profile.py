"""Data profiling of the daily history: timelines, correlations and drift between eras."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import stack_columns
from nightledger.functions.statistics import (
    correlation,
    bounds_differ,
    pearson,
    small_group_median,
)
from nightledger.operators.features import label_above_median, night_features
from nightledger.operators.impute import subject_median
from nightledger.operators.runs import subject_window
from nightledger.operators.splits import IS_TEST, holdout_split, validation_split
from nightledger.schemas import DAY, FEATURES

CORRELATED_COLUMNS = (
    "sleep_score",
    "sleep_total_min",
    "hr_night_avg",
    "steps_total",
    "active_kcal",
    "sleep_deep_min",
    "sleep_rem_min",
    "sleep_awakenings",
    "data_era",
)


def score_timeline(daily: DataFrame) -> DataFrame:
    """Return each subject's scored nights with their sequence number, era and holdout split."""
    scored = holdout_split(daily.where("sleep_score IS NOT NULL"))
    return scored.selectExpr(
        *DAY, "row_no AS night_no", "sleep_score", "data_era", "split"
    )


def correlation_matrix(
    daily: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute Pearson's ``r`` per subject and column pair over the ``n`` pairwise-complete rows.

    Rows are repartitioned by subject before being exploded into column pairs. Only one triangle of
    the matrix is computed, then mirrored.
    """
    index_pairs = ", ".join(
        f"named_struct('a', {a}, 'b', {b})"
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    values = ", ".join(f"double({column})" for column in columns)
    names = f"array({', '.join(map(repr, columns))})"
    return (
        daily.repartition("subject_id")
        .selectExpr("subject_id", f"array({values}) AS v")
        .selectExpr("*", f"inline(array({index_pairs}))")
        .selectExpr(
            "*",
            "if(v[b] IS NULL, NULL, v[a]) AS x",
            "if(v[a] IS NULL, NULL, v[b]) AS y",
        )
        .groupBy("subject_id", "a", "b")
        .agg(F.count("x").alias("n"), pearson("x", "y").alias("r"))
        .selectExpr(
            "*", "explode(array_distinct(array(array(a, b), array(b, a)))) AS cell"
        )
        .selectExpr(
            "subject_id",
            f"{names}[cell[0]] AS column_a",
            f"{names}[cell[1]] AS column_b",
            "n",
            "r",
        )
    )


def feature_label_correlation(features: DataFrame) -> DataFrame:
    """Compute each feature's pooled and mean per-subject correlation with ``good_night``.

    The pooled correlation is derived from per-subject moments, so the input is scanned once.
    """
    subject_stats = (
        features.select("subject_id", "good_night", stack_columns(FEATURES, "feature"))
        .groupBy("subject_id", "feature")
        .agg(
            F.count("*").alias("n"),
            F.sum("good_night").alias("n_good"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.covar_pop("value", "good_night").alias("covariance"),
            pearson("value", "good_night").alias("r"),
        )
    )
    mean = "try_divide(sum(n * mean), sum(n))"
    positive_rate = "try_divide(sum(n_good), sum(n))"
    pooled = correlation(
        F.expr(
            f"try_divide(sum(n * covariance + n_good * mean), sum(n)) - {mean} * {positive_rate}"
        ),
        F.expr(
            f"try_divide(sum(n * (variance + mean * mean)), sum(n)) - {mean} * {mean}"
        ),
        F.expr(f"{positive_rate} * (1 - {positive_rate})"),
    )
    placeholder_rows = features.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(FEATURES))).alias("feature"), F.lit(0).alias("n")
    )
    return (
        subject_stats.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.sum("n").alias("n"),
            F.when(bounds_differ(F.min("low"), F.max("high")), pooled).alias(
                "r_pooled"
            ),
            F.count("r").alias("n_subjects"),
            F.avg("r").alias("r_subject_mean"),
        )
    )


def era_drift(daily: DataFrame) -> DataFrame:
    """Summarize scores by subject and era. ``score_shift`` is device drift a model could learn."""
    era_stats = (
        label_above_median(daily)
        .groupBy("subject_id", "data_era")
        .agg(
            F.count("*").alias("n_nights"),
            F.avg("sleep_score").alias("mean_score"),
            small_group_median("sleep_score").alias("median_score"),
            F.avg("hr_night_avg").alias("mean_hr"),
            F.avg("good_night").alias("good_share"),
        )
    )
    baseline_mean = F.expr("max(if(data_era = 0, mean_score, NULL))").over(
        subject_window()
    )
    shift = F.when(F.col("data_era") == 1, F.col("mean_score") - baseline_mean)
    return era_stats.withColumn("score_shift", shift)


def boundary_leakage(daily: DataFrame) -> DataFrame:
    """Count each subject's test labels flipped by test data leaking into the label boundary.

    ``past_boundary`` is the leakage-free boundary: the median score before the first test night.
    """
    test_rows = (
        validation_split(night_features(daily)).where(IS_TEST).select(*DAY, "boundary")
    )
    first_test_date = F.expr("min(if(is_test, date, NULL))").over(subject_window())
    is_flipped = "(sleep_score > boundary) != (sleep_score > past_boundary)"
    return (
        daily.join(test_rows.withColumn("is_test", F.lit(True)), DAY, "left")
        .withColumn(
            "past_score", F.when(F.col("date") < first_test_date, F.col("sleep_score"))
        )
        .withColumn("past_boundary", subject_median("past_score"))
        .where("is_test")
        .groupBy("subject_id", "boundary", "past_boundary")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(F.expr(is_flipped)).alias("n_flipped"),
        )
    )
