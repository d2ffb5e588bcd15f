"""Operators for versioned records: deduplication, as-of joins and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ranked by ``order_cols`` in descending order.

    Spark keeps only each task's top row per key before the shuffle, so hot keys cause no skew.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn("age", F.row_number().over(latest_first))
        .where("age = 1")
        .drop("age")
    )


def with_validity_range(
    versions: DataFrame, key: str, valid_from: str, version_id: str
) -> DataFrame:
    """Add each version's validity range ``[since, until)`` in epoch microseconds.

    Timestamp ties go to the highest version id. A key's current version has a null ``until``.
    ``slots`` divides the key's history into as many equal-width time buckets as it has versions;
    see ``join_as_of``.
    """
    key_window = Window.partitionBy(key)
    min_since = F.min("since").over(key_window)
    n_versions = F.count("*").over(key_window)
    width = (F.max("since").over(key_window) - min_since + 1) / n_versions
    return versions.withColumn("since", F.unix_micros(valid_from)).withColumns(
        {
            "until": F.lead("since").over(key_window.orderBy("since", version_id)),
            "slots": F.struct(
                min_since.alias("first"), width.alias("width"), n_versions.alias("last")
            ),
        }
    )


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, event_time_col: str
) -> DataFrame:
    """Left join each event to the version of its key that was valid at the event time.

    ``versions`` comes from ``with_validity_range``, and events must include their key's ``slots``.
    Joining on key and time bucket compares each event only with nearby versions, however many the
    key has. Each version is replicated to about two buckets on average. Adaptive query execution
    handles skewed keys.
    """

    def to_bucket(time: Column) -> Column:
        return F.least(
            F.floor((time - F.col("slots.first")) / F.col("slots.width")), "slots.last"
        )

    buckets = F.explode(
        F.sequence(to_bucket(F.col("since")), to_bucket(F.col("until")))
    )
    bucketed_df = versions.where("until IS NULL OR since < until").withColumn(
        "version_slot", buckets
    )
    bucketed_df = bucketed_df.withColumnRenamed(key, "version_key").drop("slots")
    event_time = F.unix_micros(event_time_col)
    same_bucket = (F.col(key) == F.col("version_key")) & (
        to_bucket(event_time) == F.col("version_slot")
    )
    in_range = (event_time >= F.col("since")) & (
        F.isnull("until") | (event_time < F.col("until"))
    )
    joined_df = events.join(bucketed_df, same_bucket & in_range, "left")
    return joined_df.drop("version_key", "version_slot", "since", "until", "slots")


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed keys with their rows as ``old`` and ``new`` structs; a missing side is null."""
    row = F.struct(*new_df.drop(*keys).columns)
    return (
        old_df.select(*keys, row.alias("old"))
        .join(new_df.select(*keys, row.alias("new")), list(keys), "full")
        .where("old IS DISTINCT FROM new")
    )


def classify_changes(diff_df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add a ``change`` of ``insert``, ``update`` or ``delete`` to the output of ``diff_rows``.

    Rows that differ only in double columns, and by at most ``tolerance``, are dropped.
    """
    match_conditions = ["isnull(old) = isnull(new)"]
    for field in diff_df.schema["new"].dataType:
        old_col = f"old.{field.name}"
        new_col = f"new.{field.name}"
        condition = f"{old_col} <=> {new_col}"
        if tolerance and isinstance(field.dataType, DoubleType):
            condition += f" OR (abs({old_col} - {new_col}) <= {tolerance}) IS TRUE"
        match_conditions.append(f"({condition})")
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return diff_df.where(f"NOT ({' AND '.join(match_conditions)})").withColumn(
        "change", F.expr(change_type)
    )
