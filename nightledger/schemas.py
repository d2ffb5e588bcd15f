"""Schemas and column lists for the tables shared between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + struct(**fields).fields)


# Key columns of every day-level table.
DAY = ["subject_id", "date"]

# Classifier features, in the same order as a model's parameter arrays.
N_LAGS = 7
LAG_FEATURES = tuple(f"prev{lag}_hr" for lag in range(1, N_LAGS + 1))
HR_FEATURES = (*LAG_FEATURES, "rolling7_hr", "rolling3_hr")
WEEKDAY_FEATURES = ("dow_sin", "dow_cos", "is_weekend")
ACTIVITY_FEATURES = ("steps_today", "kcal_today")
FEATURES = (*HR_FEATURES, *WEEKDAY_FEATURES, *ACTIVITY_FEATURES)

EXPORTS = struct(
    export_id=BIGINT, subject_id=BIGINT, received_at=TIMESTAMP, export_xml=STRING
)

SAMPLE_FILES = struct(
    file_id=BIGINT,
    subject_id=BIGINT,
    record_type=STRING,
    received_at=TIMESTAMP,
    file_text=STRING,
)

# Tables where each row holds an entire uploaded file, which can be arbitrarily large.
UPLOAD_TABLES = (EXPORTS, SAMPLE_FILES)

SAMPLES = struct(
    sample_id=BIGINT,
    subject_id=BIGINT,
    record_type=STRING,
    timestamp_start=DOUBLE,
    timestamp_end=DOUBLE,
    duration_sec=DOUBLE,
    value=STRING,
    unit=STRING,
    source=STRING,
    device=STRING,
    received_at=TIMESTAMP,
)

DAILY = struct(
    subject_id=BIGINT,
    date=DATE,
    sleep_score=DOUBLE,
    sleep_total_min=DOUBLE,
    hr_night_avg=DOUBLE,
    steps_total=DOUBLE,
    active_kcal=DOUBLE,
    sleep_deep_min=DOUBLE,
    sleep_rem_min=DOUBLE,
    sleep_awakenings=INT,
    data_era=INT,
    day_of_week=INT,
    month=INT,
)

REQUESTS = struct(request_id=BIGINT, subject_id=BIGINT, sent_at=TIMESTAMP, body=STRING)

MODEL = struct(
    medians=ArrayType(DOUBLE),
    means=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
    coefficients=ArrayType(DOUBLE),
    intercept=DOUBLE,
)

BUNDLES = struct(
    bundle_id=BIGINT,
    subject_id=BIGINT,
    saved_at=TIMESTAMP,
    model=MODEL,
    threshold=DOUBLE,
    boundary=DOUBLE,
    features=ArrayType(STRING),
    accuracy=DOUBLE,
    n_train=BIGINT,
    n_test=BIGINT,
)
