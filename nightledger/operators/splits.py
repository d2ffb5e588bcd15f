"""Chronological splits per subject. Row order is never randomized, to avoid temporal leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.runs import date_order_window, unbounded_frame

TRAIN_SHARE = 0.8
VALIDATION_SHARE = 0.2
MIN_VALIDATION_ROWS = 60

# Predicates on the ``split`` column added by ``validation_split``.
IS_SUB = "split = 'sub'"
IS_VALIDATION = "split = 'validation'"
IS_TRAINING = "split IN ('sub', 'validation')"
IS_TEST = "split = 'test'"
IS_USABLE = "split != 'insufficient'"


def add_chronological_index(df: DataFrame) -> DataFrame:
    """Add each subject's one-based ``row_no`` in date order and row count ``n_rows``."""
    row_no = F.row_number().over(date_order_window())
    n_rows = F.count("*").over(unbounded_frame(date_order_window()))
    return df.withColumns({"row_no": row_no, "n_rows": n_rows})


def holdout_split(df: DataFrame, train_fraction: float = TRAIN_SHARE) -> DataFrame:
    """Add ``row_no`` and ``split``: ``train`` for a subject's earlier rows, ``test`` for the rest."""
    split = F.expr(f"if(row_no <= floor({train_fraction} * n_rows), 'train', 'test')")
    return add_chronological_index(df).withColumn("split", split).drop("n_rows")


def validation_split(
    df: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    validation_fraction: float = VALIDATION_SHARE,
    min_validation_rows: int = MIN_VALIDATION_ROWS,
) -> DataFrame:
    """Add ``row_no`` and ``split``: ``sub``, ``validation`` and ``test``, in date order.

    The first two make up the training set. If a subject has too few rows to leave any for ``sub``,
    all of their rows are labeled ``insufficient``.
    """
    n_train = f"floor({train_fraction} * n_rows)"
    n_sub = f"{n_train} - greatest({min_validation_rows}, floor({validation_fraction} * {n_train}))"
    split = F.expr("""CASE WHEN n_sub < 1 THEN 'insufficient'
                WHEN row_no <= n_sub THEN 'sub'
                WHEN row_no <= n_train THEN 'validation'
                ELSE 'test' END""")
    return (
        add_chronological_index(df)
        .withColumns(
            {
                "n_train": F.expr(f"bigint({n_train})"),
                "n_sub": F.expr(f"bigint({n_sub})"),
            }
        )
        .withColumn("split", split)
        .drop("n_rows", "n_train", "n_sub")
    )
