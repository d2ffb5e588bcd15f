"""Aggregates that safely handle constant and empty groups."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Relative tolerance within which differences are treated as floating-point error.
CONSTANT_SPREAD = 1e-14

# Machine epsilon: bounds the relative error of one double-precision addition.
ROUNDING = 2.0**-52


def bounds_differ(low: Column, high: Column) -> Column:
    """Check whether a minimum and a maximum differ by more than the relative tolerance."""
    return high - low > F.abs(high) * CONSTANT_SPREAD


def has_variation(column: Column | str) -> Column:
    """Aggregate: check whether the group has at least two distinct values."""
    return bounds_differ(F.min(column), F.max(column))


def feature_scale(column: str, over: WindowSpec | None = None) -> Column:
    """Aggregate or window: return the population standard deviation, or 1 for a constant column.

    A column is constant if its deviation is within the rounding error accumulated over its rows.
    """
    aggregates = F.count(column), F.avg(column), F.stddev_pop(column)
    n, mean, stddev = (
        aggregates if over is None else (agg.over(over) for agg in aggregates)
    )
    return F.when(stddev > n * ROUNDING * F.abs(mean), stddev).otherwise(1.0)


def small_group_median(column: Column | str) -> Column:
    """Aggregate: compute the exact median of a group of bounded size, such as one subject's days.

    Sorting a plain list is several times faster than the hash table of the built-in ``median``.
    """
    values = F.sort_array(F.collect_list(column))
    n = F.count(column)
    lower, upper = (
        F.get(values, F.shiftright(n - offset, 1).cast("int")) for offset in (1, 0)
    )
    return lower / 2 + upper / 2


def correlation(covariance: Column, variance_x: Column, variance_y: Column) -> Column:
    """Compute Pearson's r from second moments, clamped to [-1, 1]."""
    r = F.try_divide(covariance, F.sqrt(variance_x * variance_y))
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)


def pearson(x: str, y: str) -> Column:
    """Aggregate: compute the correlation of two columns; null if either is constant.

    Both columns must be null in the same rows. The built-in ``corr`` is avoided because it raises
    on a constant column in ANSI mode.
    """
    r = correlation(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y))
    return F.when(has_variation(x) & has_variation(y), r)
