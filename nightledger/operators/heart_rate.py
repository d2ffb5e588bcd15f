"""Mean nighttime heart rate per day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, HEART_RATE, Rules
from nightledger.functions.columns import alias_columns
from nightledger.operators.runs import date_order_window, is_frozen
from nightledger.operators.tallies import (
    HR_DAY,
    HR_EARLY,
    HR_LATE,
    count_of,
    is_kind,
    mean_of,
    tally_samples,
)
from nightledger.schemas import DAY


def apply_night_key(
    tallies: DataFrame, rules: Rules, early: str = HR_EARLY
) -> DataFrame:
    """Shift after-midnight tallies (kind ``early``) back a day unless keyed by calendar date."""
    if rules.night_key == "calendar":
        return tallies
    return tallies.withColumn(
        "date", F.expr(f"if({is_kind(early)}, date_sub(date, 1), date)")
    )


def heart_rate_measures(rules: Rules, early: str = HR_EARLY) -> dict[str, Column]:
    """Return the daily aggregates ``has_hr``, ``n_night`` and ``raw_avg`` (the nighttime mean).

    After-midnight readings are taken from the tallies of kind ``early``.
    """
    n_night = count_of(early, HR_LATE)
    return {
        "has_hr": count_of(early, HR_DAY, HR_LATE) > 0,
        "n_night": n_night,
        "raw_avg": F.when(n_night >= rules.min_night_samples, mean_of(early, HR_LATE)),
    }


def mask_frozen(days: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``frozen`` flag and ``hr_night_avg``: ``raw_avg``, or null if the sensor is stuck.

    Days without any heart rate are skipped, while a day with too few night readings breaks a run.
    """
    frozen = is_frozen("raw_avg", rules.frozen_run, date_order_window("has_hr"))
    flagged = days.withColumn("frozen", frozen)
    return flagged.withColumn("hr_night_avg", F.expr("if(frozen, NULL, raw_avg)"))


def heart_rate_days(tallies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute ``heart_rate_measures`` for each day with a valid heart-rate reading."""
    days = (
        apply_night_key(tallies, rules)
        .groupBy(DAY)
        .agg(*alias_columns(heart_rate_measures(rules)))
    )
    return days.where("has_hr")


def night_hr_of_days(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute ``night_hr_daily`` from ``heart_rate_days``. Requires each subject's full history."""
    return mask_frozen(days, rules).drop("has_hr")


def night_hr_daily(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per subject and date with a valid heart rate, including daytime-only dates."""
    days = heart_rate_days(tally_samples(samples, rules, [HEART_RATE]), rules)
    return night_hr_of_days(days, rules)
