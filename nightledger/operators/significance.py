"""Significance tests of each subject's model against a majority-class baseline."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.numbers import TOLERANCE
from nightledger.session import checkpoint

FALSE_DISCOVERY_RATE = 0.05

# p-values are ranked within log-scale buckets. The range of a double allows at most 48,000 buckets.
_P_VALUE_BUCKET = "floor(64 * coalesce(ln(p_value), -750D))"

# Sum the binomial coefficients from the mode upward, normalized by the coefficient at the mode.
# The terms only decrease, so nothing overflows. The lower half follows by symmetry.
_BINOMIAL_UPPER_HALF_SQL = """
    aggregate(
        sequence(n - n div 2, n),
        named_struct('ways', 1D, 'total', 0D, 'tail', 0D),
        (so_far, heads) -> named_struct(
            'ways', so_far.ways * (n - heads) / (heads + 1),
            'total', so_far.total + so_far.ways * if(2 * heads = n, 1, 2),
            'tail', so_far.tail + if(heads >= greatest(n_wins, n_losses + 1), so_far.ways, 0)),
        sums -> sums.tail / sums.total)"""


def model_skill(predictions: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Run a per-subject sign test on nights with a ``good_night`` label and a ``prediction``.

    A win is a night where the model is correct and the baseline is wrong; a loss is the reverse.
    The baseline predicts the subject's majority class, or 1 on a tie. To correct for multiple
    testing, ``significant`` requires a ``q_value`` within the false discovery rate ``fdr``.
    """
    majority_is_good = "2 * sum(good_night) >= count(*)"

    def count_disagreements(condition: str) -> Column:
        counts_by_label = (
            f"count_if(prediction = {label} AND {condition})" for label in (0, 1)
        )
        return F.expr(f"if({majority_is_good}, {', '.join(counts_by_label)})")

    win_loss_df = predictions.groupBy("subject_id").agg(
        F.count("*").alias("n_test"),
        count_disagreements("prediction = good_night").alias("n_wins"),
        count_disagreements("prediction != good_night").alias("n_losses"),
    )
    adjusted_df = with_q_values(checkpoint(with_sign_test(win_loss_df)))
    return adjusted_df.withColumn("significant", F.col("q_value") <= fdr + TOLERANCE)


def with_sign_test(win_loss_df: DataFrame) -> DataFrame:
    """Add the one-sided ``p_value``: the probability of at least ``n_wins`` under Binomial(n, 0.5)."""
    tail = F.expr(_BINOMIAL_UPPER_HALF_SQL)
    p_value = F.when(F.col("n_wins") > F.col("n_losses"), tail).otherwise(1 - tail)
    trials_df = win_loss_df.withColumn("n", F.expr("n_wins + n_losses"))
    return trials_df.select(*win_loss_df.columns, p_value.alias("p_value"))


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add a ``q_value`` for each ``p_value`` using the Benjamini-Hochberg (1995) procedure.

    This needs a global rank and running minimum over ``tests``, which should be materialized.
    Equal p-values are grouped first, then both are computed within buckets. Only one value per
    bucket is collected to the driver.
    """
    bucket_window = Window.partitionBy("slice")
    bucketed_df = (
        tests.groupBy("p_value").count().withColumn("slice", F.expr(_P_VALUE_BUCKET))
    )
    offsets = _scan_buckets(
        bucketed_df,
        F.sum("count"),
        before=lambda sizes: sizes.cumsum() - sizes,
        n_tests=lambda sizes: np.full_like(sizes, sizes.sum()),
    )
    rank = F.col("before") + F.sum("count").over(bucket_window.orderBy("p_value"))
    scaled_df = bucketed_df.join(offsets, "slice").withColumn(
        "scaled", F.expr("n_tests * p_value") / rank
    )

    upper_bounds = _scan_buckets(
        scaled_df,
        F.min("scaled"),
        ceiling=lambda minima: np.minimum.accumulate(np.append(minima, 1.0)[:0:-1])[
            ::-1
        ],
    )
    q_value = F.least(
        "ceiling", F.min("scaled").over(bucket_window.orderBy(F.desc("p_value")))
    )
    # Clamp so that rounding error cannot push a q-value below its p-value.
    adjusted_df = scaled_df.join(upper_bounds, "slice").withColumn(
        "q_value", F.greatest(q_value, "p_value")
    )
    return tests.join(adjusted_df, "p_value").select(*tests.columns, "q_value")


def _scan_buckets(
    df: DataFrame, agg_expr: Column, **scans: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Aggregate by bucket and apply each scan in ascending bucket order, one column per scan."""
    buckets = df.groupBy("slice").agg(agg_expr).toArrow().sort_by("slice")
    scan_results = {name: scan(buckets[1].to_numpy()) for name, scan in scans.items()}
    return df.sparkSession.createDataFrame(
        pa.table({"slice": buckets["slice"], **scan_results})
    )
