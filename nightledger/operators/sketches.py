"""Approximate aggregations. Sketches are fixed-size and mergeable, so they scale to any group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, HEART_RATE, Rules
from nightledger.functions.clock import is_night
from nightledger.functions.numbers import coerce_numeric
from nightledger.operators.samples import localize_time

# An approximate quantile has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 registers give distinct counts a standard error of 0.8 percent.
HLL_BITS = 14

POPULATION_MEASURES = (
    "sleep_score",
    "sleep_total_min",
    "hr_night_avg",
    "steps_total",
    "active_kcal",
    "sleep_deep_min",
    "sleep_rem_min",
)


def _approx_percentiles_expr(column: str, percentiles: Sequence[int]) -> str:
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return f"percentile_approx({column}, array({probabilities}), {QUANTILE_ACCURACY})"


def _percentile_columns(percentiles: Sequence[int]) -> list[str]:
    return [
        f"estimates[{i}] AS p{percentile:02d}"
        for i, percentile in enumerate(percentiles)
    ]


def night_hr_quantiles(
    samples: DataFrame,
    rules: Rules = DEFAULT_RULES,
    percentiles: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Estimate each subject's nighttime heart rate percentiles from all raw readings."""
    valid_bpm = f"if(bpm <= {rules.max_bpm}, bpm, NULL)"
    return (
        localize_time(samples.where(F.col("record_type") == HEART_RATE), rules)
        .where(is_night(F.col("hour"), rules))
        .select("subject_id", coerce_numeric("value").alias("bpm"))
        .groupBy("subject_id")
        .agg(
            F.expr(f"count({valid_bpm}) AS n"),
            F.expr(f"{_approx_percentiles_expr(valid_bpm, percentiles)} AS estimates"),
        )
        .where("n > 0")
        .selectExpr("subject_id", "n", *_percentile_columns(percentiles))
    )


def population_quantiles(
    daily: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Estimate daily measure percentiles per era, as defaults for subjects with little history."""
    summaries = ", ".join(
        f"named_struct('measure', '{name}', 'n', count({name}),"
        f" 'estimates', {_approx_percentiles_expr(name, percentiles)})"
        for name in POPULATION_MEASURES
    )
    return (
        daily.groupBy("data_era")
        .agg(F.expr(f"array({summaries}) AS summaries"))
        .selectExpr("data_era", "inline(summaries)")
        .where("n > 0")
        .selectExpr("data_era", "measure", "n", *_percentile_columns(percentiles))
    )


def monthly_coverage(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count samples and estimate distinct subjects and subject-days per record type and month."""
    subject_day_hash = F.xxhash64("subject_id", "date")
    return (
        localize_time(samples, rules)
        .groupBy("record_type", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_samples"),
            F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", HLL_BITS)).alias(
                "n_subjects"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg(subject_day_hash, HLL_BITS)).alias(
                "n_subject_days"
            ),
        )
    )
