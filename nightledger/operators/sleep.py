"""Aggregate sleep segments into nightly metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, SLEEP, Rules
from nightledger.functions.clock import wall_date
from nightledger.functions.columns import alias_columns
from nightledger.functions.numbers import finite_or_null
from nightledger.functions.stages import (
    STAGE_PATTERNS,
    STAGES,
    classify_stage,
    normalize_stage_label,
)
from nightledger.operators.intervals import (
    start_order_window,
    merge_intervals,
    newly_covered_seconds,
)
from nightledger.operators.samples import localize_time
from nightledger.operators.tallies import (
    count_of,
    is_kind,
    merge_tallies,
    tally_samples,
    total_of,
)
from nightledger.schemas import DAY

# Stage sets whose duration is measured as the union of their intervals.
_NIGHT_STAGE_SETS = {
    "staged": ("deep", "rem", "core"),
    "deep": ("deep",),
    "rem": ("rem",),
    "legacy": ("legacy",),
}
_DETAIL_STAGE_SETS = {
    **_NIGHT_STAGE_SETS,
    "core": ("core",),
    "awake": ("awake",),
    "inbed": ("inbed",),
}

# In-bed time above this multiple of total sleep indicates a phone left on the nightstand.
MAX_INBED_RATIO = 3


def sleep_segments(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign a stage and sleep date to each sleep sample. Segments are never split."""
    segments = localize_time(samples.where(F.col("record_type") == SLEEP), rules)
    return segments.withColumn("label", normalize_stage_label("value")).select(
        "sample_id",
        "subject_id",
        wall_date(F.col("wall_sec"), rules.sleep_cutoff_hour).alias("sleep_date"),
        classify_stage("label").alias("stage"),
        "ts_start",
        "ts_end",
        (finite_or_null("duration_sec") / 60).alias("duration_min"),
    )


def merged_sleep_intervals(
    samples: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge segments from all devices into contiguous intervals per subject, night and stage."""
    return merge_intervals(
        sleep_segments(samples, rules), ["subject_id", "sleep_date", "stage"]
    )


def add_covered_seconds(
    tallies: DataFrame, stage_sets: dict[str, tuple[str, ...]] = _NIGHT_STAGE_SETS
) -> DataFrame:
    """Add the non-overlapping seconds each merged tally contributes to its night, per stage set."""
    night_window = start_order_window(DAY)
    return tallies.withColumns(
        {
            f"{name}_sec": newly_covered_seconds(F.expr(is_kind(*stages)), night_window)
            for name, stages in stage_sets.items()
        }
    )


def segment_counts() -> dict[str, Column]:
    """Return aggregates that count total and awake segments in a night's tallies."""
    return {
        "n_segments": count_of(*STAGES),
        "sleep_awakenings": count_of("awake").cast("int"),
    }


def _as_minutes(seconds: dict[str, Column]) -> dict[str, Column]:
    return {
        f"sleep_{name}_min": seconds[name] / 60 for name in ("total", "deep", "rem")
    }


def _covered_seconds() -> dict[str, Column]:
    # Fall back to legacy segments, which have no stage, only when no staged interval exists.
    return {
        "total": F.expr("coalesce(sum(staged_sec), sum(legacy_sec), 0)"),
        "core": F.expr("coalesce(sum(core_sec), sum(legacy_sec), 0)"),
        **{
            s: F.expr(f"coalesce(sum({s}_sec), 0)")
            for s in ("deep", "rem", "awake", "inbed")
        },
    }


def covered_minutes() -> dict[str, Column]:
    """Return aggregates for nightly minutes from ``add_covered_seconds``, counting overlaps once."""
    return _as_minutes(_covered_seconds())


def _reported_seconds() -> dict[str, Column]:
    seconds = {
        stage: F.coalesce(total_of(stage), F.lit(0.0)) for stage in STAGE_PATTERNS
    }
    deep, rem, core, legacy = (
        seconds[stage] for stage in ("deep", "rem", "core", "legacy")
    )
    total = (
        F.when(deep + rem > 0, deep + rem + core)
        .when(legacy != 0, legacy)
        .otherwise(core)
    )
    return {**seconds, "total": total}


def reported_minutes() -> dict[str, Column]:
    """Return aggregates for the reported minutes in a night's tallies, without removing overlaps."""
    return _as_minutes(_reported_seconds())


def nights_from_tallies(tallies: DataFrame) -> DataFrame:
    """Compute the ``sleep_daily`` output from merged sleep tallies."""
    nights = add_covered_seconds(tallies).groupBy(DAY)
    return nights.agg(*alias_columns(covered_minutes() | segment_counts())).drop(
        "n_segments"
    )


def sleep_daily(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute sleep duration per subject and night, counting overlapping time once."""
    return nights_from_tallies(merge_tallies(tally_samples(samples, rules, [SLEEP])))


def sleep_daily_by_duration(
    samples: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``sleep_daily`` columns from durations when end times are missing or unreliable."""
    nights = tally_samples(samples, rules, [SLEEP]).groupBy(DAY)
    return nights.agg(*alias_columns(reported_minutes() | segment_counts())).drop(
        "n_segments"
    )


def sleep_detail(
    samples: DataFrame, rules: Rules = DEFAULT_RULES, by_duration: bool = False
) -> DataFrame:
    """Compute nightly minutes asleep, in core sleep, awake, reported in bed, and in bed overall."""
    tallies = tally_samples(samples, rules, [SLEEP])
    if by_duration:
        seconds_df = tallies.groupBy(DAY).agg(*alias_columns(_reported_seconds()))
    else:
        coverage_df = add_covered_seconds(merge_tallies(tallies), _DETAIL_STAGE_SETS)
        seconds_df = coverage_df.groupBy(DAY).agg(*alias_columns(_covered_seconds()))
    valid_inbed = f"if(total > 0 AND inbed > {MAX_INBED_RATIO} * total, 0, inbed)"
    return seconds_df.selectExpr(
        *DAY,
        "total / 60 AS sleep_total_min",
        "if(deep + rem > 0, greatest(0, total - deep - rem), core) / 60 AS core_min",
        "awake / 60 AS awake_min",
        "inbed / 60 AS inbed_min",
        f"(total + awake + {valid_inbed}) / 60 AS time_in_bed_min",
    )
