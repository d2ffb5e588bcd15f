"""Lenient number parsing, rounding, and sums that do not depend on row order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.columns import as_column

BLANKS = " \t\r\n"

_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_INTEGER = r"[+-]?+\d++"

# Values this close below a rounding midpoint or bin edge count as on it, to absorb float error.
TOLERANCE = 1e-9

MILLION = 1e6


def strip(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks from ``text``."""
    return F.btrim(text, F.lit(BLANKS))


def finite_or_null(number: Column | str) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < math.inf, as_column(number))


def _parse(text: Column | str, pattern: str) -> Column:
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z"), text.try_cast("double")
    )


def parse_decimal_or_nan(text: Column | str) -> Column:
    """Parse a decimal such as ``" +7.1e1"`` or a case-insensitive ``nan``; null if invalid."""
    return _parse(text, f"(?:{_DECIMAL}|(?i:nan))")


def parse_integer(text: Column | str) -> Column:
    """Parse an integer such as ``"-3"`` to a double; null if invalid."""
    return _parse(text, _INTEGER)


def coerce_numeric(text: Column | str) -> Column:
    """Parse ``text`` as a finite decimal number; null if invalid.

    A plain cast would also accept ``nan``, ``inf``, ``1d`` and ``0x1p3``.
    """
    return finite_or_null(_parse(text, _DECIMAL))


def round_half_up(number: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` places; midpoints, and values within ``TOLERANCE`` of one, round up."""
    factor = 10.0**decimals
    return F.floor(as_column(number) * factor + (0.5 + TOLERANCE * factor)) / factor


def split_millionths(number: Column) -> tuple[Column, Column]:
    """Split ``number`` into integer millionths and a remainder, which is 0 for up to six decimals.

    Integer addition is exact, so the sums of both parts are independent of row order and batching.
    Stuck-sensor detection relies on this because it compares means for equality.
    """
    millionths = F.when(F.abs(number) >= 1e9, 0.0).otherwise(F.rint(number * MILLION))
    return millionths, number - millionths / MILLION
