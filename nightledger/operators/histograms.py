"""Equal-width histograms of daily measures per subject."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.functions.columns import explode_rows
from nightledger.functions.numbers import TOLERANCE
from nightledger.operators.impute import subject_median
from nightledger.operators.runs import flag_constant_runs, subject_window

OVERVIEW_BINS = 40
ERA_BINS = 30

# Stage minutes are 0 by construction before devices reported stages, so only era 1 is included.
OVERVIEW_MEASURES = {
    "sleep_score": "sleep_score",
    "sleep_hours": "sleep_total_min / 60",
    "hr_night_avg": "hr_night_avg",
    "steps_total": "steps_total",
    "active_kcal": "active_kcal",
    "sleep_deep_min": "if(data_era = 1, sleep_deep_min, NULL)",
    "sleep_rem_min": "if(data_era = 1, sleep_rem_min, NULL)",
}


def _bin_position(value: str, bins: int) -> str:
    """Return SQL for the offset of ``value`` from the lowest edge, in bin widths."""
    return f"try_divide({value} - low, (high - low) / {bins})"


def histogram(
    days: DataFrame,
    measures: dict[str, str],
    bins: int,
    keys: Sequence[str] = ("subject_id",),
) -> DataFrame:
    """Return ``bins`` rows for each key and measure with non-null values, including empty bins.

    ``measures`` maps names to SQL expressions. The bins span ``low`` to ``high``: the group's
    minimum and maximum, padded by 0.5 on each side if they are equal. Each bin covers
    ``lo <= value < hi``; the last also includes its upper edge. ``keys`` must include the subject,
    which bounds the group size and lets all steps share one shuffle.
    """
    window = Window.partitionBy(*keys)
    bounds = {}
    for name, expr in measures.items():
        bounds[f"min_{name}"] = F.expr(f"min({expr})").over(window)
        bounds[f"max_{name}"] = F.expr(f"max({expr})").over(window)
    unpivoted_measures = explode_rows(
        {
            "measure": F.lit(name),
            "value": F.expr(f"double({expr})"),
            "low": F.expr(f"min_{name} - if(min_{name} = max_{name}, 0.5D, 0D)"),
            "high": F.expr(f"max_{name} + if(min_{name} = max_{name}, 0.5D, 0D)"),
        }
        for name, expr in measures.items()
    )
    group_keys = [*keys, "measure", "low", "high"]
    bin_index = f"int(least(floor({_bin_position('value', bins)} + {TOLERANCE}), {bins - 1})) AS bin"
    return (
        days.withColumns(bounds)
        .select(*keys, unpivoted_measures)
        .where("value IS NOT NULL")
        .groupBy(*group_keys, F.expr(bin_index))
        .count()
        .groupBy(*group_keys)
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            *group_keys,
            "bin",
            f"low + bin * ((high - low) / {bins}) AS lo",
            f"if(bin = {bins - 1}, high, low + (bin + 1) * ((high - low) / {bins})) AS hi",
            "coalesce(try_element_at(counts, bin), 0) AS n",
        )
    )


def overview_histograms(daily: DataFrame) -> DataFrame:
    """Return per-subject histograms of score, sleep duration, heart rate, stages and activity."""
    return histogram(daily, OVERVIEW_MEASURES, OVERVIEW_BINS).drop("low", "high")


def score_histogram_by_era(daily: DataFrame, bins: int = ERA_BINS) -> DataFrame:
    """Return a score histogram per subject and era, each binned over its own range."""
    counts = histogram(
        daily, {"score": "sleep_score"}, bins, keys=["subject_id", "data_era"]
    )
    return counts.drop("measure", "low", "high")


def imputation_histogram(
    daily: DataFrame, rules: Rules = DEFAULT_RULES, bins: int = OVERVIEW_BINS
) -> DataFrame:
    """Bin heart rates after imputation, splitting the median bin into observed and imputed counts.

    A subject with no nulls may have been imputed upstream; in that case, rows in constant runs
    are used as a proxy for the imputed rows.
    """
    n_missing = F.count_if(F.isnull("hr_night_avg")).over(subject_window())
    n_constant = F.count_if("in_constant_run").over(subject_window())
    subject_stats = {
        "median": subject_median("hr_night_avg"),
        "n_suspect": F.when(n_missing > 0, n_missing).otherwise(n_constant),
    }
    days = flag_constant_runs(daily, "hr_night_avg", rules.frozen_run).withColumns(
        subject_stats
    )
    measures = {"hr": "coalesce(hr_night_avg, median)"}
    # A median on the edge between two bins is assigned to the lower bin.
    median_bin = f"greatest(0, ceil({_bin_position('median', bins)} - {TOLERANCE}) - 1)"
    return (
        histogram(days, measures, bins, keys=["subject_id", *subject_stats])
        .withColumn(
            "n_imputed", F.expr(f"if(bin = {median_bin}, least(n_suspect, n), 0)")
        )
        .selectExpr(
            "subject_id", "bin", "lo", "hi", "n - n_imputed AS n_real", "n_imputed"
        )
    )
