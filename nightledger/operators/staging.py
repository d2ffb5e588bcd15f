"""Sleep stage analysis: when stage tracking began for each subject, and heart rate per stage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, HEART_RATE, Rules
from nightledger.functions.clock import DAY_SECONDS, is_night
from nightledger.functions.columns import evaluate_once
from nightledger.functions.numbers import coerce_numeric
from nightledger.operators.runs import date_order_window, subject_window
from nightledger.operators.samples import localize_time
from nightledger.operators.sleep import merged_sleep_intervals

_NIGHT_STAGE_KEY = ["subject_id", "sleep_date", "stage"]


def detect_stage_cutoffs(nights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find the date ``stages_from`` that best separates each subject's unstaged and staged nights.

    Staged nights before a cutoff and unstaged nights on or after it count as misclassified. The
    date with the fewest errors is selected, with ties going to the earliest, or null if no cutoff
    gives fewer still. The other counts compare it with the fixed ``rules.era_cutoff``.
    """
    is_staged = F.expr("sleep_deep_min + sleep_rem_min > 0")
    date = F.col("date")
    preceding_window = date_order_window().rowsBetween(Window.unboundedPreceding, -1)
    n_errors = (
        F.count_if(is_staged).over(preceding_window)
        + F.count_if(~is_staged).over(subject_window())
        - F.count_if(~is_staged).over(preceding_window)
    )
    cutoff = F.struct(
        n_errors.alias("n"), date, F.count("*").over(preceding_window).alias("n_before")
    )
    subject_stats = (
        nights.where("sleep_total_min > 0")
        .withColumn("cutoff", cutoff)
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("n_nights"),
            F.count_if(is_staged).alias("n_staged"),
            F.min("cutoff").alias("best"),
            F.count_if(is_staged != (date >= rules.era_cutoff)).alias(
                "n_misplaced_default"
            ),
            F.count_if(date < rules.era_cutoff).alias("n_before_default"),
        )
    )
    return subject_stats.withColumn(
        "best", F.expr("if(best.n <= n_staged, best, NULL)")
    ).selectExpr(
        "subject_id",
        "n_nights",
        "n_staged",
        "best.date AS stages_from",
        "nvl(best.n, n_staged) AS n_misplaced",
        "n_misplaced_default",
        "abs(nvl(best.n_before, n_nights) - n_before_default) AS n_era_changed",
    )


def stage_heart_rate(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute minutes and heart rate statistics per night and sleep stage.

    ``n_daytime`` counts readings outside the fixed night hours. Intervals are merged first and
    joined on subject and day, so each reading is compared only with the few intervals of that day.
    """

    def to_epoch_day(epoch_col: str) -> Column:
        return F.floor(F.col(epoch_col) / DAY_SECONDS)

    readings = (
        localize_time(samples.where(F.col("record_type") == HEART_RATE), rules)
        .withColumn("bpm", evaluate_once(coerce_numeric("value")))
        .where(F.col("bpm") <= rules.max_bpm)
        .select(
            F.col("subject_id").alias("wearer"),
            F.col("ts_start").alias("read_at"),
            "bpm",
            is_night(F.col("hour"), rules).alias("is_night"),
        )
    )
    days = F.explode(F.sequence(to_epoch_day("ts_start"), to_epoch_day("ts_end")))
    intervals = merged_sleep_intervals(samples, rules)
    intervals_by_day = intervals.withColumn("day", days)
    same_day = (F.col("subject_id") == F.col("wearer")) & (
        F.col("day") == to_epoch_day("read_at")
    )
    in_interval = F.expr("read_at >= ts_start AND read_at < ts_end")
    # AQE can split skewed partitions in an inner join, but not on the right side of a left join.
    matched_readings = intervals_by_day.join(readings, same_day & in_interval)
    durations = intervals.select(*_NIGHT_STAGE_KEY, "minutes")
    agg_exprs = (
        "sum(minutes) AS minutes",
        "count(bpm) AS n_readings",
        "count_if(NOT is_night) AS n_daytime",
        "avg(bpm) AS hr_avg",
        "min(bpm) AS hr_min",
        "max(bpm) AS hr_max",
    )
    return (
        matched_readings.select(*_NIGHT_STAGE_KEY, "bpm", "is_night")
        .unionByName(durations, allowMissingColumns=True)
        .groupBy(*_NIGHT_STAGE_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
