"""Reports on raw sample quality and the impact of the cleaning rules."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, SLEEP, STEPS, Rules
from nightledger.functions.clock import DAY_SECONDS, valid_epoch_or_null
from nightledger.functions.columns import alias_columns
from nightledger.functions.numbers import coerce_numeric
from nightledger.operators.activity import activity_measures, flag_preferred_source
from nightledger.operators.daily import daily_of_days, measure_days, tally_signals
from nightledger.operators.heart_rate import apply_night_key, heart_rate_measures
from nightledger.operators.sleep import (
    covered_minutes,
    add_covered_seconds,
    reported_minutes,
    segment_counts,
)
from nightledger.operators.tallies import (
    HR_EARLY,
    HR_EARLY_COPY,
    KINDS,
    STEP_KIND,
    is_kind,
    merge_tallies,
    tally_samples,
    total_of,
)
from nightledger.schemas import DAY

LATE_AFTER_SEC = 2 * DAY_SECONDS
# Differences between nightly totals above this many minutes are not just rounding error.
MINUTE_TOLERANCE = 0.001

# Sorting this many samples takes about 100 MB.
SAMPLES_PER_TASK = 500_000
# Samples are assigned to tasks by hash bucket. An oversized bucket would cause task skew.
AUDIT_BUCKETS = 1 << 20
CROWDED_BUCKET = SAMPLES_PER_TASK // 5

# Samples that match on these columns are duplicates of the same reading.
_READING_KEY = (
    "subject_id",
    "timestamp_start",
    "timestamp_end",
    "record_type",
    "value",
    "source",
)


def _count_duplicates(samples: DataFrame, is_late: Column) -> DataFrame:
    """Return partial ``copies``, ``repeats`` and ``late`` counts that sum to each reading's totals.

    Most readings are unique, so map-side aggregation would buffer a whole input split and barely
    reduce it. Instead, they are shuffled into partitions of a target size and numbered there.
    Only skewed buckets, which are too large for a single task, are pre-aggregated.
    """
    # Co-locating rows by subject and day improves shuffle compression.
    day = F.floor(valid_epoch_or_null("timestamp_start") / DAY_SECONDS)
    bucket = F.pmod(F.xxhash64("subject_id", day), AUDIT_BUCKETS)
    readings = samples.select(
        bucket.alias("bucket"), *_READING_KEY, is_late.alias("is_late")
    )
    bucket_stats = (
        "coalesce(sum(count), 0)",
        f"collect_list(if(count > {CROWDED_BUCKET}, bucket, NULL))",
    )
    n_samples, skewed_buckets = (
        readings.groupBy("bucket").count().selectExpr(*bucket_stats).first()
    )
    is_skewed = F.col("bucket").isin(skewed_buckets)
    shuffle_partitions = int(
        samples.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(shuffle_partitions, n_samples // SAMPLES_PER_TASK + 1)

    row_number = F.row_number().over(
        Window.partitionBy("bucket", *_READING_KEY).orderBy("is_late")
    )
    row_counts = {
        "copies": F.lit(1),
        "repeats": (row_number > 1).cast("int"),
        "late": F.expr("if(is_late, 1, 0)"),
    }
    group_counts = {
        "copies": F.count("*"),
        "repeats": F.count("*") - 1,
        "late": F.count_if("is_late"),
    }
    repartitioned = readings.where(~is_skewed).repartition(n_partitions, "bucket")
    preaggregated = (
        readings.where(is_skewed)
        .groupBy(*_READING_KEY)
        .agg(*alias_columns(group_counts))
    )
    return repartitioned.select(*_READING_KEY, *alias_columns(row_counts)).union(
        preaggregated
    )


def sample_quality(samples: DataFrame) -> DataFrame:
    """Count invalid, duplicate and late-arriving samples per subject and record type.

    Eagerly scans the subject ids and start timestamps once to size the partitions.
    """
    start = valid_epoch_or_null("timestamp_start")
    end = valid_epoch_or_null("timestamp_end")
    readings = _count_duplicates(
        samples, F.unix_micros("received_at") / 1e6 - start > LATE_AFTER_SEC
    )
    error_conditions = {
        "n_bad_start": start.isNull(),
        "n_bad_end": end.isNull(),
        "n_reversed": end < start,
        "n_non_numeric": coerce_numeric("value").isNull(),
    }
    copies = F.col("copies")
    return readings.groupBy("subject_id", "record_type").agg(
        F.sum(copies).alias("n_rows"),
        *(
            F.sum(F.when(condition, copies).otherwise(0)).alias(name)
            for name, condition in error_conditions.items()
        ),
        F.sum("repeats").alias("n_repeats"),
        F.sum("late").alias("n_late"),
    )


def audit_double_counting(
    samples: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare steps and sleep per subject with and without source preference and interval merging."""
    tallies = merge_tallies(tally_samples(samples, rules, [STEPS, SLEEP]))
    daily_aggs = {
        "n_watches": F.count("watch"),
        "steps_all": total_of(STEP_KIND),
        "steps_counted": activity_measures()["steps_total"],
        "n_segments": segment_counts()["n_segments"],
        "summed": reported_minutes()["sleep_total_min"],
        "merged": covered_minutes()["sleep_total_min"],
    }
    subject_aggs = (
        "count(steps_all) AS n_step_days",
        "count_if(n_watches > 1) AS n_multi_watch_days",
        "coalesce(sum(steps_all), 0) AS steps_all",
        "coalesce(sum(steps_counted), 0) AS steps_counted",
        "count_if(n_segments > 0) AS n_nights",
        f"count_if(abs(summed - merged) > {MINUTE_TOLERANCE}) AS n_nights_differing",
        "sum(summed) AS summed_min",
        "sum(merged) AS merged_min",
    )
    days = (
        flag_preferred_source(add_covered_seconds(tallies))
        .groupBy(DAY)
        .agg(*alias_columns(daily_aggs))
    )
    return days.groupBy("subject_id").agg(*map(F.expr, subject_aggs))


def _measure_both_night_keys(tallies: DataFrame, rules: Rules) -> DataFrame:
    """Run ``measure_days``, returning each heart-rate measure as a map from night key to value.

    The keys differ only in the date of after-midnight tallies, so only those are duplicated.
    """
    calendar_rules = replace(rules, night_key="calendar")
    shifted_rules = replace(rules, night_key="sleep_date")
    kinds_expr = f"if({is_kind(HR_EARLY)}, array(kind, {KINDS.index(HR_EARLY_COPY)}), array(kind))"
    exploded = tallies.withColumn("kind", F.explode(F.expr(kinds_expr)))
    shifted = apply_night_key(exploded, shifted_rules, early=HR_EARLY_COPY)
    # Duplication at most doubles the row count, so double the partitions to keep tasks no larger.
    n_partitions = 2 * int(
        tallies.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shifted_measures = heart_rate_measures(shifted_rules, early=HR_EARLY_COPY)
    measure_maps = {
        name: F.create_map(
            F.lit("calendar"), measure, F.lit("sleep_date"), shifted_measures[name]
        )
        for name, measure in heart_rate_measures(calendar_rules).items()
    }
    return measure_days(
        shifted.repartition(n_partitions, *DAY), calendar_rules, **measure_maps
    )


def night_key_impact(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the daily table under both night keys, with one row per subject and night.

    The two builds share one scan and one daily aggregation; only the cleaning runs separately.
    """
    days = _measure_both_night_keys(tally_signals(samples, rules), rules)
    days_by_subject = days.repartition("subject_id")

    def build_for_night_key(night_key: str, prefix: str) -> DataFrame:
        hr_columns = {
            name: F.col(name)[night_key] for name in heart_rate_measures(rules)
        }
        return daily_of_days(days_by_subject.withColumns(hr_columns), rules).selectExpr(
            *DAY,
            f"true AS in_{prefix}",
            f"hr_night_avg AS {prefix}_hr",
            f"sleep_score AS {prefix}_score",
        )

    joined = build_for_night_key("calendar", "calendar").join(
        build_for_night_key("sleep_date", "shifted"), DAY, "full"
    )
    return joined.selectExpr(
        *DAY,
        """CASE WHEN in_calendar AND in_shifted THEN 'both'
                WHEN in_calendar THEN 'calendar'
                ELSE 'sleep_date' END AS kept_in""",
        "calendar_hr",
        "shifted_hr",
        "calendar_score",
        "shifted_score",
        "shifted_score - calendar_score AS score_change",
    )
