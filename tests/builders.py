"""Builders for small test input tables. All subjects, devices and readings are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger import schemas
from nightledger.config import ENERGY, HEART_RATE, SLEEP, STEPS
from nightledger.queries.data_folder import TABLES, get_table_path

FIRST_DAY = date(2024, 1, 1)
ARRIVAL_TIME = datetime(2024, 6, 1, tzinfo=UTC)


def day(day_offset: int) -> date:
    return FIRST_DAY + timedelta(days=day_offset)


def at(day_offset: int, hour: float) -> float:
    """Return the epoch seconds for ``hour`` hours after midnight in Prague on the given day."""
    midnight = datetime.combine(
        day(day_offset), datetime.min.time(), ZoneInfo("Europe/Prague")
    )
    return midnight.timestamp() + hour * 3600


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return make_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def write_tables(folder: str, **tables: Iterable[dict]) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, TABLES[name]), get_table_path(folder, name))
    return folder


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def append_table_file(data_dir: str, table: str, rows: Iterable[dict]) -> str:
    """Append a part file to a table directory and return the table's path."""
    table_dir = Path(get_table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table(rows, TABLES[table]), table_dir / ".arriving")
    (table_dir / ".arriving").rename(part_file)
    return str(table_dir)


def sample(record_type: str, start: float | None, value: object, **fields) -> dict:
    return {
        "subject_id": 1,
        "record_type": record_type,
        "timestamp_start": start,
        "timestamp_end": start,
        "value": None if value is None else str(value),
        "received_at": ARRIVAL_TIME,
        **fields,
    }


def make_sleep_segment(
    stage: str, start_min: float, end_min: float | None, night: int = 0, **fields
) -> dict:
    """Build a sleep segment from start and end offsets in minutes after 22:00."""
    start = at(night, 22) + start_min * 60
    end = None if end_min is None else at(night, 22) + end_min * 60
    interval = {
        "timestamp_end": end,
        "duration_sec": None if end is None else end - start,
    }
    return sample(SLEEP, start, stage, **(interval | fields))


def make_day_samples(
    day_offset: int,
    bpm: float | None = 55,
    minutes: float = 450,
    steps: float | None = 8000,
    kcal: float | None = 400,
    **fields,
) -> list[dict]:
    """Build one day of samples, omitting any signal set to None."""
    readings = [(HEART_RATE, 23, bpm)] * 3 + [(STEPS, 12, steps), (ENERGY, 12, kcal)]
    return [make_sleep_segment("AsleepCore", 0, minutes, day_offset, **fields)] + [
        sample(record_type, at(day_offset, hour), value, **fields)
        for record_type, hour, value in readings
        if value is not None
    ]


def with_sample_ids(samples: Iterable[dict], start: int = 0) -> list[dict]:
    return [{"sample_id": i, **row} for i, row in enumerate(samples, start)]


def make_samples_df(spark: SparkSession, samples: Iterable[dict]) -> DataFrame:
    return make_df(spark, with_sample_ids(samples), schemas.SAMPLES)


def make_daily_row(day_offset: int, **fields) -> dict:
    """Build a row of the daily table."""
    row_date = day(day_offset)
    return {
        "subject_id": 1,
        "date": row_date,
        "sleep_score": 70.0,
        "sleep_total_min": 420.0,
        "hr_night_avg": 60.0,
        "steps_total": 8000.0,
        "active_kcal": 400.0,
        "sleep_deep_min": 60.0,
        "sleep_rem_min": 80.0,
        "sleep_awakenings": 2,
        "data_era": int(row_date >= date(2022, 12, 1)),
        "day_of_week": row_date.weekday(),
        "month": row_date.month,
        **fields,
    }


def make_learnable_history(
    subject_id: int, n_nights: int, first: int = 0
) -> list[dict]:
    """Build daily rows whose sleep score decreases as the previous night's heart rate rises."""
    rng = random.Random(subject_id)
    rows = []
    bpm = 60.0
    for day_offset in range(first, first + n_nights):
        score = round(70 - 2 * (bpm - 60) + rng.gauss(0, 4), 2)
        bpm = round(rng.gauss(60, 4), 1)
        activity = {
            "steps_total": rng.randrange(20_000),
            "active_kcal": rng.randrange(1, 900),
        }
        rows.append(
            make_daily_row(
                day_offset,
                subject_id=subject_id,
                sleep_score=score,
                hr_night_avg=bpm,
                **activity,
            )
        )
    return rows


def make_daily_series(
    spark: SparkSession, column: str, values: Sequence, every: int = 1
) -> DataFrame:
    """Build one subject's daily table with the given values spaced ``every`` days apart."""
    rows = (
        make_daily_row(i * every, **{column: value}) for i, value in enumerate(values)
    )
    return make_df(spark, rows, schemas.DAILY)


def make_request_body(without: Sequence[str] = (), **fields) -> str:
    """Build a JSON request body from valid defaults, optionally overriding or omitting fields."""
    payload = (
        {f"hr{i}": 58 for i in range(1, 8)}
        | {"steps": 8000, "kcal": 400, "dow": 0}
        | fields
    )
    return json.dumps(
        {key: value for key, value in payload.items() if key not in without}
    )


def make_request(request_id: int, text: str | None, **fields) -> dict:
    return {
        "request_id": request_id,
        "subject_id": 1,
        "sent_at": ARRIVAL_TIME,
        "body": text,
        **fields,
    }


def make_model(intercept: float = 0.0, **coefficients: float) -> dict:
    """Build a model in which every feature has mean 0, scale 1 and median 2."""
    n_features = len(schemas.FEATURES)
    return {
        "medians": [2.0] * n_features,
        "means": [0.0] * n_features,
        "scales": [1.0] * n_features,
        "coefficients": [coefficients.get(name, 0.0) for name in schemas.FEATURES],
        "intercept": intercept,
    }


def make_bundle(bundle_id: int, **fields) -> dict:
    return {
        "bundle_id": bundle_id,
        "subject_id": 1,
        "saved_at": ARRIVAL_TIME,
        "model": make_model(),
        "threshold": 0.5,
        "boundary": 75.0,
        "features": list(schemas.FEATURES),
        **fields,
    }
