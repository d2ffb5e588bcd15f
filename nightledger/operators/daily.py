"""The daily table: one cleaned, scored row per subject and night.

The build scans the samples once and has three successively smaller shuffles: samples are aggregated
into tallies, tallies are grouped by subject and date, and days are repartitioned by subject.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.functions.columns import alias_columns
from nightledger.functions.score import COMPONENTS, score_components, total_score
from nightledger.functions.stages import STAGES
from nightledger.operators.activity import activity_measures, flag_preferred_source
from nightledger.operators.heart_rate import (
    apply_night_key,
    heart_rate_measures,
    mask_frozen,
)
from nightledger.operators.impute import impute_median
from nightledger.operators.runs import flag_prunable, prune_missing_runs
from nightledger.operators.sleep import (
    covered_minutes,
    add_covered_seconds,
    reported_minutes,
    segment_counts,
)
from nightledger.operators.tallies import is_kind, merge_tallies, tally_samples
from nightledger.schemas import DAILY, DAY

IS_KEPT = "status = 'kept'"


def tally_signals(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate samples into merged tallies for all four signals.

    Sleep is measured from reported durations if ``samples`` has no end column, or for subjects
    whose sleep samples have the boolean column ``has_end`` set to false.
    """
    if not {"ts_end", "timestamp_end"} & set(samples.columns):
        samples = samples.withColumn("has_end", F.lit(False))
    passthrough_columns = ["has_end"] if "has_end" in samples.columns else []
    return merge_tallies(tally_samples(samples, rules, carry=passthrough_columns))


def _sleep_minutes(tallies: DataFrame) -> dict[str, Column]:
    covered = covered_minutes()
    if "has_end" not in tallies.columns:
        return covered
    has_end_times = F.expr(f"bool_or(has_end AND {is_kind(*STAGES)})")
    reported = reported_minutes()
    return {
        name: F.when(has_end_times, covered[name]).otherwise(reported[name])
        for name in covered
    }


def measure_days(
    tallies: DataFrame, rules: Rules = DEFAULT_RULES, **more: Column
) -> DataFrame:
    """Aggregate all four signals into one row for each subject and date with any signal.

    Grouping the signals together avoids joining four daily series. Additional daily aggregates
    passed in ``more`` are computed in the same pass.
    """
    measures = {
        **_sleep_minutes(tallies),
        **segment_counts(),
        **heart_rate_measures(rules),
        **activity_measures(),
        **more,
    }
    flagged = flag_preferred_source(
        add_covered_seconds(apply_night_key(tallies, rules))
    )
    return flagged.groupBy(DAY).agg(*alias_columns(measures))


def add_calendar_features(days: DataFrame) -> DataFrame:
    """Add ``day_of_week`` (Monday is 0) and ``month``."""
    return days.withColumns(
        {"day_of_week": F.weekday("date"), "month": F.month("date")}
    )


def assign_era(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``data_era`` and zero out the unreliable awakenings from before sleep staging (era 0)."""
    era = F.expr(f"int(date >= DATE '{rules.era_cutoff}')")
    return days.withColumns(
        {"data_era": era, "sleep_awakenings": F.col("sleep_awakenings") * era}
    )


def assemble_daily(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter ``measure_days`` output to days with sleep data; add calendar fields and ``status``.

    The status is ``kept`` or the first matching exclusion reason: ``short_sleep``, ``long_sleep``,
    or ``no_energy`` if the device was not worn that day. The result is partitioned by subject,
    so downstream steps need no shuffle.
    """
    status = F.expr(
        f"""CASE WHEN sleep_total_min < {rules.min_sleep_min} THEN 'short_sleep'
                 WHEN sleep_total_min > {rules.max_sleep_min} THEN 'long_sleep'
                 WHEN active_kcal > 0 THEN 'kept'
                 ELSE 'no_energy' END"""
    )
    masked = mask_frozen(days.repartition("subject_id"), rules)
    nights = masked.where("n_segments > 0").withColumn("status", status)
    return add_calendar_features(assign_era(nights, rules))


def score_nights(days: DataFrame, name: str = "sleep_score") -> DataFrame:
    """Add the score components and store their total in the column ``name``."""
    return days.withColumns(score_components()).withColumn(name, total_score())


def clean_days(nights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter ``assemble_daily`` output to valid nights, impute missing values and add scores.

    Order matters: the step median includes days that are later pruned.
    """
    return (
        nights.where(IS_KEPT)
        .transform(impute_median, "steps_total")
        .transform(prune_missing_runs, "hr_night_avg", rules.min_days)
        .transform(impute_median, "hr_night_avg")
        .transform(score_nights)
        .drop(*COMPONENTS)
    )


def daily_of_days(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the daily table from ``measure_days`` output. Requires each subject's full history."""
    return clean_days(assemble_daily(days, rules), rules).select(*DAILY.names)


def build_daily(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the daily table from raw samples.

    Each subject's rows are independent of input order and of other subjects' data.
    """
    return daily_of_days(measure_days(tally_signals(samples, rules), rules), rules)


def assemble_days(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all nights before cleaning, each marked as kept or with its exclusion reason."""
    nights = assemble_daily(measure_days(tally_signals(samples, rules), rules), rules)
    return nights.select(
        *DAY, "status", *DAILY.names[DAILY.names.index("sleep_total_min") :]
    )


def build_summary(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the segments, nights and days remaining after each build stage, per subject."""
    count_exprs = {
        "n_segments": "sum(n_segments)",
        "n_nights": "count(*)",
        "n_valid_days": f"count_if({IS_KEPT})",
        "n_missing_hr": f"count_if({IS_KEPT} AND hr_night_avg IS NULL)",
        "n_removed": "count_if(pruned)",
        "n_days": "count_if(final)",
        "n_era0": "count_if(final AND data_era = 0)",
        "n_era1": "count_if(final AND data_era = 1)",
        "n_hr_imputed": "count_if(final AND hr_night_avg IS NULL)",
    }
    stage_counts = (
        assemble_daily(measure_days(tally_signals(samples, rules), rules), rules)
        .transform(flag_prunable, "hr_night_avg", rules.min_days, among=IS_KEPT)
        .withColumn("final", F.expr(f"{IS_KEPT} AND NOT pruned"))
        .groupBy("subject_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    subjects = samples.select("subject_id").distinct()
    summary = subjects.join(stage_counts, "subject_id", "left").fillna(
        0, list(count_exprs)
    )
    return summary.withColumn(
        "hr_imputed_pct", F.expr("try_divide(100D * n_hr_imputed, n_days)")
    )
