"""Per-subject training statistics for imputation, feature scaling and class weighting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.statistics import feature_scale, small_group_median
from nightledger.operators.runs import subject_window
from nightledger.schemas import DAY, FEATURES


def scaling_stats(training: DataFrame) -> DataFrame:
    """Compute the imputation median and standardization mean and scale per subject and feature."""
    feature_stats = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_train"),
            small_group_median(name).alias("median"),
            F.avg(name).alias("mean"),
            feature_scale(name).alias("scale"),
        )
        for name in FEATURES
    )
    stats = training.groupBy("subject_id").agg(F.array(*feature_stats).alias("stats"))
    return stats.select("subject_id", F.inline("stats"))


def balanced_class_weight() -> Column:
    """Return the class weight that balances good and bad nights within each subject."""
    n = F.count("*").over(subject_window())
    n_good = F.sum("good_night").over(subject_window())
    return n / (2 * F.when(F.col("good_night") == 1, n_good).otherwise(n - n_good))


def weighted_scaled_rows(training: DataFrame) -> DataFrame:
    """Build the solver input: training rows with a class ``weight`` and ``scaled`` features."""
    window = subject_window()
    scaled = (
        (F.col(name) - F.avg(name).over(window)) / feature_scale(name, over=window)
        for name in FEATURES
    )
    weight = balanced_class_weight().alias("weight")
    return training.select(*DAY, "good_night", weight, F.array(*scaled).alias("scaled"))
