"""Column expressions for scoring with a saved logistic regression model.

The fields of ``schemas.MODEL`` are columns here, so every row can be scored by a different model.
"""

from itertools import starmap

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.columns import as_column
from nightledger.schemas import ACTIVITY_FEATURES, FEATURES


def log_odds() -> Column:
    """Compute the log-odds of a good night, imputing null activity features with their medians."""

    def build_term_sql(index: int, feature: str) -> str:
        # Unlike a subscript, get has no error path, so generated code stays small enough to JIT.
        median, mean, scale, coefficient = (
            f"get({field}, {index})"
            for field in ("medians", "means", "scales", "coefficients")
        )
        value = (
            f"coalesce({feature}, {median})"
            if feature in ACTIVITY_FEATURES
            else feature
        )
        return f"{coefficient} * ({value} - {mean}) / {scale}"

    return F.expr(
        " + ".join(["intercept", *starmap(build_term_sql, enumerate(FEATURES))])
    )


def sigmoid(logit: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(F.negative(logit)))


def predict_label(probability: Column | str, threshold: Column | str) -> Column:
    """Return 1 (a good night) if ``probability >= threshold``, else 0; null for NaN."""
    valid_probability = F.nanvl(as_column(probability), F.lit(None))
    return (valid_probability >= as_column(threshold)).cast("int")


def log_loss(logit: Column | str, label: Column | str) -> Column:
    """Compute the negative log-likelihood of ``label``; numerically stable for any log-odds."""
    negative_margin = as_column(logit) * (1 - 2 * as_column(label))
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
