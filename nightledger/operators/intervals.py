"""Time interval unions that scale to large numbers of overlapping intervals.

Intervals that contain a common timestamp merge into one interval, from their earliest start to
their latest end. Grouping by a shared timestamp (an *anchor*) therefore merges them in an ordinary
map-side aggregation, leaving only a few partially merged intervals to sort.

All functions expect epoch seconds in ``ts_start`` and ``ts_end``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ANCHOR_GRIDS_SEC = (3600, 300, 30, 1)


def interval_anchor(start: str = "ts_start", end: str = "ts_end") -> Column:
    """Return a timestamp in the interval, on the coarsest possible grid so many intervals share it."""
    grid_points = [
        f"double(ceil({start} / {grid}) * {grid})" for grid in ANCHOR_GRIDS_SEC
    ]
    when_clauses = " ".join(
        f"WHEN {point} <= {end} THEN {point}" for point in grid_points
    )
    return F.expr(f"CASE WHEN {end} IS NULL THEN NULL {when_clauses} ELSE {start} END")


def start_order_window(keys: Sequence[str]) -> WindowSpec:
    """Return the window for ``newly_covered_seconds``: partitioned by ``keys``, ordered by start."""
    return Window.partitionBy(*keys).orderBy("ts_start")


def _previous_max_end(end: Column, window: WindowSpec) -> Column:
    return F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))


def newly_covered_seconds(condition: Column, window: WindowSpec) -> Column:
    """Return the seconds an interval adds to the union of earlier ones matching ``condition``.

    The result is null for rows that do not match or have no end, so its sum is the length of the
    union, or null if there are no intervals.
    """
    end = F.when(condition, F.col("ts_end"))
    added_seconds = end - F.greatest("ts_start", _previous_max_end(end, window))
    return F.when(added_seconds < 0, 0.0).otherwise(added_seconds)


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent intervals per key, counting them in ``n_segments``.

    Intervals that do not end after their start are dropped.
    """
    bounds = F.min("ts_start").alias("ts_start"), F.max("ts_end").alias("ts_end")
    partially_merged = (
        intervals.where("ts_end > ts_start")
        .groupBy(*keys, interval_anchor().alias("anchor"))
        .agg(*bounds, F.count("*").alias("n_segments"))
    )
    window = start_order_window(keys)
    is_after_gap = F.col("ts_start") > _previous_max_end(F.col("ts_end"), window)
    return (
        partially_merged.withColumn("after_gap", is_after_gap)
        .withColumn("island", F.count_if("after_gap").over(window))
        .groupBy(*keys, "island")
        .agg(*bounds, F.sum("n_segments").alias("n_segments"))
        .withColumn("minutes", F.expr("(ts_end - ts_start) / 60"))
        .select(*keys, "ts_start", "ts_end", "minutes", "n_segments")
    )


def interval_union(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the total ``minutes`` covered by the union of each key's intervals."""
    return (
        merge_intervals(intervals, keys)
        .groupBy(*keys)
        .agg(F.sum("minutes").alias("minutes"))
    )
