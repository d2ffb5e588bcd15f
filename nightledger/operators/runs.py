"""Run and gap detection (gaps and islands) in each subject's daily time series.

A run consists of consecutive *rows*, so it can span calendar gaps. Window partitions hold one row
per subject and date, so their size is bounded by the date range regardless of sample volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def subject_window() -> WindowSpec:
    """Return a window partitioned by subject."""
    return Window.partitionBy("subject_id")


def date_order_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by subject and ``keys``, ordered by date."""
    return Window.partitionBy("subject_id", *keys).orderBy("date")


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return an ordered window's unbounded frame, evaluated in the same pass as its other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _run_date_bounds() -> list[Column]:
    return [F.min("date").alias("start_date"), F.max("date").alias("end_date")]


def is_frozen(column: str, run_length: int, window: WindowSpec) -> Column:
    """Check whether a value equals the previous ``run_length - 1`` values. A null breaks the run."""
    value = F.col(column)
    is_constant = value.isNotNull()
    for offset in range(1, run_length):
        is_constant &= value.eqNullSafe(F.lag(column, offset).over(window))
    return is_constant


def _number_missing_runs(days: DataFrame, column: str) -> DataFrame:
    # The running count of non-null values is constant within a run of nulls, so it identifies it.
    return days.withColumn(
        "run_no", F.count(column).over(_cumulative_frame(date_order_window()))
    )


def missing_runs(days: DataFrame, column: str) -> DataFrame:
    """Return the maximal runs of rows in which ``column`` is null."""
    null_rows = _number_missing_runs(days, column).where(F.isnull(column))
    runs = null_rows.groupBy("subject_id", "run_no").agg(
        *_run_date_bounds(), F.count("*").alias("n_rows")
    )
    return runs.drop("run_no")


def flag_prunable(
    days: DataFrame, column: str, min_days: int, among: str = "true"
) -> DataFrame:
    """Flag rows with a null ``column`` as ``pruned`` while retaining ``min_days`` rows per subject.

    Runs are pruned longest first, with ties broken by earliest date. If the budget covers only part
    of a run, its middle is pruned, keeping the rows adjacent to non-null values. Only rows matching
    the SQL predicate ``among`` are considered.
    """
    is_missing = F.expr(f"{among} AND {column} IS NULL")
    n_missing = F.count_if(is_missing)
    run_window = date_order_window("run_no")
    longest_first = subject_window().orderBy(F.desc("run_length"), "date")
    budget = (
        F.expr(f"count_if({among})").over(unbounded_frame(date_order_window()))
        - min_days
    )
    run_no = F.expr(f"count_if({among} AND {column} IS NOT NULL)").over(
        _cumulative_frame(date_order_window())
    )
    n_missing_in_prior_runs = n_missing.over(_cumulative_frame(longest_first)) - F.col(
        "run_position"
    )
    is_in_middle = F.expr(
        "run_position - (run_length - run_loss) div 2 BETWEEN 1 AND run_loss"
    )
    return (
        days.withColumns({"run_no": run_no, "budget": budget})
        .withColumns(
            {
                "run_length": n_missing.over(unbounded_frame(run_window)),
                "run_position": n_missing.over(_cumulative_frame(run_window)),
            }
        )
        .withColumn(
            "run_loss", F.least("run_length", F.col("budget") - n_missing_in_prior_runs)
        )
        .withColumn("pruned", is_missing & is_in_middle)
        .drop("run_no", "budget", "run_length", "run_position", "run_loss")
    )


def prune_missing_runs(days: DataFrame, column: str, min_days: int) -> DataFrame:
    """Drop the rows flagged by ``flag_prunable``."""
    return flag_prunable(days, column, min_days).where("NOT pruned").drop("pruned")


def _number_constant_runs(days: DataFrame, column: str) -> DataFrame:
    has_changed = ~F.col(column).eqNullSafe(F.lag(column).over(date_order_window()))
    run_no = F.count_if("changed").over(_cumulative_frame(date_order_window()))
    return (
        days.withColumn("changed", has_changed)
        .withColumn("run_no", run_no)
        .drop("changed")
    )


def constant_runs(days: DataFrame, column: str, min_length: int) -> DataFrame:
    """Return the maximal runs of at least ``min_length`` rows with the same non-null value."""
    return (
        _number_constant_runs(days, column)
        .groupBy("subject_id", "run_no")
        .agg(
            *_run_date_bounds(),
            F.max(column).alias(column),
            F.count(column).alias("n_rows"),
        )
        .where(F.col("n_rows") >= min_length)
        .drop("run_no")
    )


def flag_constant_runs(days: DataFrame, column: str, min_length: int) -> DataFrame:
    """Add ``in_constant_run``: whether a row belongs to one of the ``constant_runs``."""
    meets_min_length = (
        F.count(column).over(unbounded_frame(date_order_window("run_no"))) >= min_length
    )
    numbered = _number_constant_runs(days, column)
    return numbered.withColumn("in_constant_run", meets_min_length).drop("run_no")


def recording_gaps(days: DataFrame) -> DataFrame:
    """Return the missing date ranges between each subject's first and last row."""
    return (
        days.withColumn("previous", F.lag("date").over(date_order_window()))
        .selectExpr(
            "subject_id",
            "date_add(previous, 1) AS gap_start",
            "date_sub(date, 1) AS gap_end",
            "datediff(date, previous) - 1 AS n_days",
        )
        .where("n_days > 0")
    )
