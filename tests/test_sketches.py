"""Approximate quantiles and distinct counts checked against exact values."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from nightledger.config import HEART_RATE
from nightledger.operators.sketches import POPULATION_MEASURES, monthly_coverage
from nightledger.queries import profiles, signals
from tests.builders import at, read_rows
from tests.compare import run_reference_sql


def assert_close_in_rank(
    estimates: list, groups: dict, n_keys: int, probabilities: tuple
) -> None:
    assert {row[:n_keys] for row in estimates} == set(groups)
    for row in estimates:
        values, (n, *quantiles) = np.array(groups[row[:n_keys]]), row[n_keys:]
        assert n == len(values)
        assert (
            values.min() <= quantiles[0] <= quantiles[1] <= quantiles[2] <= values.max()
        )
        for probability, quantile in zip(probabilities, quantiles):
            assert (values < quantile).sum() <= (probability + 0.01) * n + 1
            assert (values <= quantile).sum() >= (probability - 0.01) * n - 1


def test_night_heart_rate_quantiles(spark, small_data):
    samples = run_reference_sql("localize_samples", small_data).to_pandas()
    readings = samples.query(
        f"record_type == '{HEART_RATE}' and is_night and value_num <= 220"
    )
    groups = dict(list(readings.groupby(["subject_id"]).value_num))
    estimates = signals.approx_night_hr_quantiles(spark, small_data).collect()
    assert_close_in_rank(estimates, groups, 1, (0.05, 0.5, 0.95))


def test_population_quartiles(spark, small_data):
    history = pd.DataFrame(read_rows(small_data, "daily_history"))
    values = history.melt("data_era", POPULATION_MEASURES).dropna()
    groups = dict(list(values.groupby(["data_era", "variable"]).value))
    estimates = profiles.approx_population_quantiles(spark, small_data).collect()
    assert_close_in_rank(estimates, groups, 2, (0.25, 0.5, 0.75))


def is_close_count(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_monthly_coverage(spark, small_data):
    samples = run_reference_sql("localize_samples", small_data).to_pandas()
    monthly_groups = samples.groupby(
        ["record_type", samples.date.map(lambda day: day.replace(day=1))]
    )
    coverage = signals.approx_monthly_coverage(spark, small_data)
    estimates = {row[:2]: row for row in coverage.collect()}
    assert len(estimates) == len(monthly_groups)
    for key, rows in monthly_groups:
        assert estimates[key].n_samples == len(rows)
        assert is_close_count(estimates[key].n_subjects, rows.subject_id.nunique())
        subject_days = rows.groupby(["subject_id", "date"])
        assert is_close_count(estimates[key].n_subject_days, len(subject_days))


def test_monthly_coverage_for_large_population(spark):
    samples = spark.range(600_000).select(
        F.expr("id div 6 AS subject_id"),
        F.lit(HEART_RATE).alias("record_type"),
        F.expr(f"{at(0, 12)}D + id % 3 * 86400 AS timestamp_start"),
    )
    (month,) = monthly_coverage(samples).collect()
    assert is_close_count(month.n_subjects, 100_000)
    assert is_close_count(month.n_subject_days, 300_000)
