"""Labels and features for the good-night classifier.

Training and serving share ``derive_features``, so the same history gives the same values in both.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.impute import subject_median
from nightledger.operators.runs import date_order_window
from nightledger.schemas import DAY, FEATURES, LAG_FEATURES

DAYS_PER_WEEK = 7
FIRST_WEEKEND_DAY = 5


def label_above_median(daily: DataFrame, boundary: float | None = None) -> DataFrame:
    """Add ``good_night``: 1 if the score is strictly above ``boundary``, else 0.

    The boundary defaults to the median of the subject's full history, including the test period.
    """
    boundary_expr = (
        subject_median("sleep_score") if boundary is None else F.lit(float(boundary))
    )
    with_boundary = daily.withColumn("boundary", boundary_expr)
    return with_boundary.withColumn(
        "good_night", F.expr("if(sleep_score > boundary, 1, 0)")
    )


def add_lag_features(daily: DataFrame) -> DataFrame:
    """Add lagged heart rates per subject. Lags are row-based and ignore gaps between dates."""
    window = date_order_window()
    lags = enumerate(LAG_FEATURES, 1)
    return daily.withColumns(
        {name: F.lag("hr_night_avg", n).over(window) for n, name in lags}
    )


def trailing_mean(n_nights: int) -> Column:
    """Return the mean of the latest ``n_nights`` lag features, or null if any is missing."""
    return F.expr(f"({' + '.join(LAG_FEATURES[:n_nights])}) / {n_nights}")


def cyclic_encode(position: Column, period: int) -> tuple[Column, Column]:
    """Encode a cyclic position as sine and cosine, so the cycle's start and end are adjacent."""
    angle = F.pmod(position, F.lit(period)) * (2 * math.pi) / period
    return F.sin(angle), F.cos(angle)


def derive_features(
    df: DataFrame, weekday: Column, steps: Column, kcal: Column
) -> DataFrame:
    """Add the remaining seven features to a DataFrame that already has the lag features."""
    dow_sin, dow_cos = cyclic_encode(weekday, DAYS_PER_WEEK)
    return df.withColumns(
        {
            "rolling7_hr": trailing_mean(7),
            "rolling3_hr": trailing_mean(3),
            "dow_sin": dow_sin,
            "dow_cos": dow_cos,
            "is_weekend": (weekday >= FIRST_WEEKEND_DAY).cast("int"),
            "steps_today": steps,
            "kcal_today": kcal,
        }
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def night_features(daily: DataFrame) -> DataFrame:
    """Return labelled nights with all 14 features non-null, plus the subject's ``boundary``."""
    labelled = label_above_median(add_lag_features(daily))
    same_day_columns = map(F.col, ("day_of_week", "steps_total", "active_kcal"))
    features = derive_features(labelled, *same_day_columns).select(
        *DAY, "boundary", "good_night", *FEATURES
    )
    return drop_incomplete(features, FEATURES)
