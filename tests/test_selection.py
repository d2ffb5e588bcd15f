"""Exact quantiles checked against NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from nightledger.operators import selection
from nightledger.operators.selection import exact_medians, exact_quantiles


@pytest.mark.parametrize(
    ("size", "bins"), [(1, 4096), (2, 4096), (2001, 16), (200_000, 4096)]
)
def test_medians_match_numpy_exactly(spark, monkeypatch, size, bins):
    monkeypatch.setattr(selection, "BINS", bins)
    rng = np.random.default_rng(size)
    columns = {
        "smooth": rng.normal(size=size),
        "whole": rng.integers(-3, 4, size),
        "constant": np.full(size, 60.1),
        "two halves": np.arange(size) % 2 * 1e300,
        "a third alike": np.where(rng.random(size) < 1 / 3, 0.25, rng.random(size)),
        "many magnitudes": rng.normal(size=size) * 10.0 ** rng.integers(-3, 3, size),
        "neighbours": 1 + rng.integers(0, 9, size) * 2.0**-52,
    }
    df = spark.createDataFrame(pa.table(columns)).cache()
    assert exact_medians(df, list(columns)) == [
        np.median(values) for values in columns.values()
    ]
    (actual,) = exact_quantiles(df, ["smooth"], probabilities := [0, 0.013, 0.9, 1])
    assert actual == pytest.approx(
        np.quantile(columns["smooth"], probabilities), rel=1e-13
    )
    df.unpersist()


def test_medians_handle_missing_and_extreme_values(spark):
    columns = {
        "holes": [None, math.nan, 1.0, 2.0, None],
        "unknown": pa.array([None, math.nan, None, None, None], pa.float64()),
        "infinite": [-math.inf, 1.0, 3.0, 1.7e308, math.inf],
        "widest": [-1.7e308, 1e308, 1.2e308, 1.5e308, 1.7e308],
        "tiniest": [-0.0, 0.0, 5e-324, 1e-323, 1.5e-323],
    }
    df = spark.createDataFrame(pa.table(columns))
    assert exact_medians(df, list(columns)) == [1.5, None, 3.0, 1.2e308, 5e-324]
    assert exact_medians(df.limit(0), ["holes"]) == [None]


@pytest.mark.parametrize("share", [-0.5, 50, math.nan])
def test_rejects_invalid_quantile_probability(spark, share):
    with pytest.raises(ValueError, match="from 0 to 1"):
        exact_quantiles(spark.range(9), ["id"], [0.5, share])
