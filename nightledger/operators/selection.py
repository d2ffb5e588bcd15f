"""Exact column quantiles using histogram-based selection instead of sorting.

Spark's exact ``median`` gathers all distinct values of a column in one task. Here, each pass builds
an equal-width histogram between two bounds, and the bin containing the target rank provides the
next bounds. Only bin counts are shuffled and collected, and all columns share the same passes. Each
pass narrows the range by a factor of a few thousand, so billions of rows take four or five passes.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


class _RankSearch(NamedTuple):
    """Search state for the zero-based ``rank`` among ``column`` values in ``[low, high]``."""

    column: int
    low: float
    high: float
    rank: int


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Return each column's linearly interpolated quantiles at ``probabilities`` in [0, 1].

    Nulls and NaN are ignored; a column with no other values yields None. ``df`` is scanned once
    per pass, so it should be cached or materialized.
    """
    if not all(0 <= prob <= 1 for prob in probabilities):
        raise ValueError(f"Shares run from 0 to 1, unlike {list(probabilities)}.")
    numeric_cols = (
        F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in columns
    )
    values_df = df.select(*numeric_cols).toDF(
        *(f"v{col_idx}" for col_idx in range(len(columns)))
    )
    stats_df = values_df.selectExpr(
        *(f"(count({v}), min({v}), max({v}))" for v in values_df.columns)
    )
    positions, searches = {}, {}
    for col_idx, (n, low, high) in enumerate(stats_df.first()):
        positions[col_idx] = [prob * (n - 1) for prob in probabilities] if n else []
        for rank in {
            round_fn(pos)
            for pos in positions[col_idx]
            for round_fn in (math.floor, math.ceil)
        }:
            searches[col_idx, rank] = _RankSearch(col_idx, low, high, rank)
    while pending := {
        key: search for key, search in searches.items() if search.low < search.high
    }:
        searches |= zip(pending, _narrow_searches(values_df, list(pending.values())))

    def interpolate(col_idx: int, pos: float) -> float:
        lower, upper = (
            searches[col_idx, round_fn(pos)].low for round_fn in (math.floor, math.ceil)
        )
        return lower if lower == upper else lower * (1 - pos % 1) + upper * (pos % 1)

    return [
        [interpolate(col_idx, pos) for pos in col_positions]
        or [None] * len(probabilities)
        for col_idx, col_positions in positions.items()
    ]


def exact_medians(df: DataFrame, columns: Sequence[str]) -> list[float | None]:
    """Return the exact median of each column; see ``exact_quantiles``."""
    return [median for (median,) in exact_quantiles(df, columns, [0.5])]


def _narrow_searches(
    values_df: DataFrame, searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """Narrow all searches in one pass. Searches over the same range share a histogram."""
    spans = sorted({search[:3] for search in searches})
    col_indices, lows, highs = zip(*spans)
    origins, widths = zip(*map(_finite_range, lows, highs))
    span_params = {"low": lows, "high": highs, "origin": origins, "width": widths}
    span_cols = {
        name: F.expr(
            f"get(array({', '.join(f'double({str(x)!r})' for x in values)}), span)"
        )
        for name, values in span_params.items()
    }
    # Each bound gets its own bin, so every pass makes progress regardless of the distribution.
    bin_expr = f"""CASE WHEN value = low THEN -1 WHEN value = high THEN {BINS + 1}
                      ELSE floor(least((value - origin) / width, 1D) * {BINS}) END AS bin"""
    histogram = (
        values_df.select(
            F.posexplode(F.array(*(f"v{c}" for c in col_indices))).alias(
                "span", "value"
            )
        )
        .withColumns(span_cols)
        .where("value >= low AND value <= high")
        .groupBy("span", F.expr(bin_expr))
        .agg(F.count("*"), F.min("value"), F.max("value"))
        .toArrow()
        .sort_by("bin")
    )
    span_ids, _, counts, bin_mins, bin_maxes = (
        column.to_numpy() for column in histogram.columns
    )
    narrowed = []
    for search in searches:
        mask = span_ids == spans.index(search[:3])
        bin_idx = counts[mask].cumsum().searchsorted(search.rank, "right")
        bounds = float(bin_mins[mask][bin_idx]), float(bin_maxes[mask][bin_idx])
        narrowed.append(
            _RankSearch(
                search.column, *bounds, search.rank - counts[mask][:bin_idx].sum()
            )
        )
    return narrowed


def _finite_range(low: float, high: float) -> tuple[float, float]:
    """Return a finite histogram origin and total width, even if a bound is infinite."""
    origin = max(low, -sys.float_info.max)
    return origin, min(high - origin, sys.float_info.max) or 1.0
