"""Small helpers for building select lists."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column in a mapping to its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column | str]]) -> Column:
    """Build a generator expression that explodes each input row into one row per mapping.

    Unlike ``DataFrame.unpivot``, it preserves partitioning, so a subsequent group by subject
    needs no extra shuffle.
    """
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def stack_columns(names: Iterable[str], label: str) -> Column:
    """Unpivot numeric columns into one ``(label, value)`` row per column."""
    return explode_rows(
        {label: F.lit(name), "value": F.expr(f"double({name})")} for name in names
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to avoid re-evaluating it.

    Predicate pushdown inlines a column's expression into every filter pushed past it. A generator
    blocks the pushdown, so a parse runs once per row no matter how many filters use its result.
    """
    return F.explode(F.array(expression))
