"""Tallies: mergeable partial aggregates of samples, from which all daily measures are derived.

A tally summarizes any number of samples for one subject, day and ``kind``. Merging uses only sum,
min and max, so it is associative and commutative. This has two benefits. Samples are aggregated
before the shuffle, which removes skew even if one subject accounts for a third of them. And
incremental jobs store tallies as their state, so late-arriving samples never require rescanning
the raw history.

Columns:
    kind: The index in ``KINDS`` of a sleep stage, steps, energy, or a heart rate's time of day.
    anchor, ts_start, ts_end: For sleep, the union of segments that contain the instant ``anchor``.
    watch, first_id: For steps, the source if it is a preferred one, and its lowest sample id
        (or, for samples without ids, its earliest start time).
    n: The number of valid samples.
    millionths, residue: The sum of their values (for sleep, of their reported seconds).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.config import (
    DEFAULT_RULES,
    HEART_RATE,
    SIGNAL_TYPES,
    SLEEP,
    STEPS,
    Rules,
)
from nightledger.functions.clock import wall_date
from nightledger.functions.columns import alias_columns
from nightledger.functions.numbers import (
    MILLION,
    coerce_numeric,
    finite_or_null,
    split_millionths,
)
from nightledger.functions.stages import STAGES, classify_stage, normalize_stage_label
from nightledger.operators.intervals import interval_anchor
from nightledger.operators.samples import localize_time
from nightledger.schemas import BIGINT, DATE, DOUBLE, INT, STRING, struct

STEP_KIND = "steps"
ENERGY_KIND = "energy"
HR_EARLY = "hr_early"
HR_DAY = "hr_day"
HR_LATE = "hr_late"
# A copy of an after-midnight tally, counted only by measures that use a second night key.
HR_EARLY_COPY = "hr_early_copy"
# These indices are persisted in stored tallies, so new kinds must be appended.
KINDS = (*STAGES, STEP_KIND, ENERGY_KIND, HR_EARLY, HR_DAY, HR_LATE, HR_EARLY_COPY)

TALLIES = struct(
    subject_id=BIGINT,
    date=DATE,
    kind=INT,
    anchor=DOUBLE,
    watch=STRING,
    n=BIGINT,
    millionths=DOUBLE,
    residue=DOUBLE,
    first_id=BIGINT,
    ts_start=DOUBLE,
    ts_end=DOUBLE,
)
_MERGE_AGGREGATES = {
    "n": F.sum,
    "millionths": F.sum,
    "residue": F.sum,
    "first_id": F.min,
    "ts_start": F.min,
    "ts_end": F.max,
}


def tally_samples(
    samples: DataFrame,
    rules: Rules = DEFAULT_RULES,
    record_types: Sequence[str] = SIGNAL_TYPES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert each sample of ``record_types`` to a tally, passing through the ``carry`` columns.

    A sample with an invalid value yields an empty tally instead of being filtered out, because
    the filter would parse every value a second time.
    """
    # A constant flag for unrequested types lets Spark prune the columns they need.
    flags = {
        flag: F.expr(
            f"record_type = '{record_type}'" if record_type in record_types else "false"
        )
        for flag, record_type in (
            ("is_sleep", SLEEP),
            ("is_hr", HEART_RATE),
            ("is_steps", STEPS),
        )
    }
    is_sleep = F.col("is_sleep")
    is_preferred = F.lower("source").contains(rules.preferred_source.lower())
    parsed_cols = {
        "label": F.when(is_sleep, normalize_stage_label("value")),
        "amount": F.when(is_sleep, finite_or_null("duration_sec")).otherwise(
            coerce_numeric("value")
        ),
        "watch": F.when(F.col("is_steps") & is_preferred, F.col("source")),
        # Keep segments that end before they start, but clamp them to zero length.
        "ts_end": F.when(is_sleep, F.expr("if(ts_end < ts_start, ts_start, ts_end)")),
    }
    valid_amount = F.expr(f"if(is_hr AND amount > {rules.max_bpm}, NULL, amount)")

    non_sleep_kind = F.expr(f"""CASE WHEN is_steps THEN {KINDS.index(STEP_KIND)}
                 WHEN NOT is_hr THEN {KINDS.index(ENERGY_KIND)}
                 WHEN hour < {rules.night_end_hour} THEN {KINDS.index(HR_EARLY)}
                 WHEN hour >= {rules.night_start_hour} THEN {KINDS.index(HR_LATE)}
                 ELSE {KINDS.index(HR_DAY)} END""")
    sleep_date = wall_date(F.col("wall_sec"), rules.sleep_cutoff_hour)
    millionths, residue = split_millionths(F.col("amount"))
    order_col = "sample_id" if "sample_id" in samples.columns else "ts_start"
    tally_cols = {
        "date": F.when(is_sleep, sleep_date).otherwise(F.col("date")),
        "kind": F.when(is_sleep, classify_stage("label", numbered=True)).otherwise(
            non_sleep_kind
        ),
        "anchor": interval_anchor(),
        "watch": "watch",
        "n": F.expr("bigint(is_sleep OR amount IS NOT NULL)"),
        "millionths": millionths,
        "residue": residue,
        "first_id": F.expr(
            f"if(watch IS NULL OR amount IS NULL, NULL, bigint({order_col}))"
        ),
        "ts_start": F.expr("if(ts_end IS NULL, NULL, ts_start)"),
        "ts_end": "ts_end",
    }
    return (
        localize_time(samples.where(F.col("record_type").isin(*record_types)), rules)
        .withColumns(flags)
        .withColumns(parsed_cols)
        .withColumn("amount", valid_amount)
        .select("subject_id", *alias_columns(tally_cols), *carry)
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge tallies that share the same keys and drop empty ones."""
    keys = [name for name in tallies.columns if name not in _MERGE_AGGREGATES]
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items())
    return tallies.groupBy(*keys).agg(*agg_exprs).where("n > 0")


def is_kind(*kinds: str) -> str:
    """Return a SQL predicate that matches tallies of the given kinds."""
    return f"kind IN ({', '.join(str(KINDS.index(kind)) for kind in kinds)})"


def _sum_for_kinds(column: str, kinds: Sequence[str]) -> str:
    return f"sum(if({is_kind(*kinds)}, {column}, NULL))"


def count_of(*kinds: str) -> Column:
    """Return an aggregate that counts samples of the given kinds."""
    return F.expr(f"coalesce({_sum_for_kinds('n', kinds)}, 0)")


def total_of(*kinds: str, only: str = "true") -> Column:
    """Return an aggregate that sums values of ``kinds`` filtered by ``only``; null if none match."""
    millionths, residue = (
        f"if({only}, {column}, NULL)" for column in ("millionths", "residue")
    )
    return F.expr(
        f"{_sum_for_kinds(millionths, kinds)} / {MILLION}D + {_sum_for_kinds(residue, kinds)}"
    )


def mean_of(*kinds: str) -> Column:
    """Return an aggregate that averages values of the given kinds; null if none match."""
    n, millionths, residue = (
        _sum_for_kinds(column, kinds) for column in ("n", "millionths", "residue")
    )
    return F.expr(
        f"try_divide({millionths}, {n} * {MILLION}D) + try_divide({residue}, {n})"
    )
