"""Per-subject median imputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.numbers import round_half_up
from nightledger.operators.runs import subject_window


def subject_median(column: str) -> Column:
    """Return the exact per-subject median, averaging the two middle values for an even count."""
    return F.median(column).over(subject_window())


def impute_median(days: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls in each column with the subject's median and flag them in ``<column>_imputed``.

    If all of a subject's values are null, they remain null and are not flagged.
    """
    medians = {f"{column}_median": subject_median(column) for column in columns}
    imputed_columns = {}
    for column in columns:
        imputed_columns[column] = F.coalesce(column, f"{column}_median")
        imputed_columns[f"{column}_imputed"] = F.expr(
            f"{column} IS NULL AND {column}_median IS NOT NULL"
        )
    return days.withColumns(medians).withColumns(imputed_columns).drop(*medians)


def looks_imputed(column: str) -> Column:
    """Return whether a value is null or equals the subject's median to two decimal places.

    This detects unflagged upstream imputation, but also matches observed values at the median.
    """
    equals_median = round_half_up(column, 2) == round_half_up(subject_median(column), 2)
    return F.isnull(column) | equals_median
