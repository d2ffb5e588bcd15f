"""Daily steps and active energy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, ENERGY, STEPS, Rules
from nightledger.functions.columns import alias_columns
from nightledger.operators.intervals import start_order_window
from nightledger.operators.runs import unbounded_frame
from nightledger.operators.tallies import (
    ENERGY_KIND,
    STEP_KIND,
    count_of,
    merge_tallies,
    tally_samples,
    total_of,
)
from nightledger.schemas import DAY


def flag_preferred_source(tallies: DataFrame) -> DataFrame:
    """Add each day's ``watch_source`` and a ``preferred`` flag to merged tallies.

    A phone and a watch record the same steps, so only the day's first watch is preferred. On days
    without a watch, all sources are preferred.
    """
    first_watch = F.expr("min(if(watch IS NULL, NULL, struct(first_id, watch)))")
    # Use the same ordering as the sleep windows so both are evaluated in one pass over each day.
    with_source = tallies.withColumn(
        "watch_source",
        first_watch.over(unbounded_frame(start_order_window(DAY)))["watch"],
    )
    return with_source.withColumn("preferred", F.expr("watch <=> watch_source"))


def activity_measures() -> dict[str, Column]:
    """Return daily step and energy aggregates for the output of ``flag_preferred_source``.

    Each aggregate is null if it has no samples.
    """
    return {
        "steps_total": total_of(STEP_KIND, only="preferred"),
        "active_kcal": total_of(ENERGY_KIND),
    }


def activity_from_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate merged step and energy tallies into each day's watch source, steps and energy."""
    return (
        flag_preferred_source(tallies)
        .groupBy(*DAY, "watch_source")
        .agg(*alias_columns(activity_measures()))
    )


def steps_daily(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return daily step totals and their watch source, without double counting."""
    tallies = merge_tallies(tally_samples(samples, rules, [STEPS]))
    preferred_tallies = flag_preferred_source(tallies).where("preferred")
    return preferred_tallies.groupBy(*DAY, "watch_source").agg(
        total_of(STEP_KIND).alias("steps_total"), count_of(STEP_KIND).alias("n_samples")
    )


def energy_daily(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return daily active energy summed across all sources."""
    measures = {
        "active_kcal": total_of(ENERGY_KIND),
        "n_samples": count_of(ENERGY_KIND),
    }
    days = (
        tally_samples(samples, rules, [ENERGY])
        .groupBy(DAY)
        .agg(*alias_columns(measures))
    )
    return days.where("n_samples > 0")
