"""Row-level preprocessing of raw samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.functions import clock
from nightledger.functions.numbers import coerce_numeric

OPTIONAL_COLUMNS = {"ts_end": "double", "duration_sec": "double", "source": "string"}


def localize_time(
    samples: DataFrame, rules: Rules = DEFAULT_RULES, unless: Column | bool = False
) -> DataFrame:
    """Add the local ``wall_sec``, ``date`` and ``hour`` of each sample's start.

    The epoch columns are renamed to ``ts_start`` and ``ts_end``. Samples with an invalid start are
    dropped, except where the ``unless`` condition is true. An invalid end becomes null, and missing
    ``OPTIONAL_COLUMNS`` are added as nulls.
    """
    samples = samples.withColumnsRenamed(
        {"timestamp_start": "ts_start", "timestamp_end": "ts_end"}
    )
    for name in OPTIONAL_COLUMNS.keys() - samples.columns:
        samples = samples.withColumn(name, F.lit(None).cast(OPTIONAL_COLUMNS[name]))
    start = F.timestamp_seconds(F.floor(clock.valid_epoch_or_null("ts_start")))
    end = clock.valid_epoch_or_null("ts_end")
    wall_sec = F.col("wall_sec")
    return (
        samples.where(clock.is_valid_epoch("ts_start") | unless)
        .withColumns(
            {"ts_end": end, "wall_sec": clock.wall_seconds(start, rules.time_zone)}
        )
        .withColumns(
            {"date": clock.wall_date(wall_sec), "hour": clock.wall_hour(wall_sec)}
        )
    )


def localize_samples(samples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each sample that has a valid start, with its local time, night flag and numeric value."""
    return localize_time(samples, rules).select(
        "sample_id",
        "subject_id",
        "record_type",
        clock.wall_time(F.col("wall_sec")).alias("local_time"),
        "date",
        "hour",
        clock.is_night(F.col("hour"), rules).alias("is_night"),
        "ts_end",
        coerce_numeric("value").alias("value_num"),
    )
