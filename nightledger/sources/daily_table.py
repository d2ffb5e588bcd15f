"""Read and write the daily table, which the daily build produces and training consumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.schemas import DAILY, DAY
from nightledger.sources.location import Location
from nightledger.sources.partitioned import Table, TableFolder
from nightledger.sources.tables import stage_output_path

STORED_DAILY = Table("daily", DAILY)


def daily_path(output_dir: str, file_format: str) -> str:
    """Return the path of the daily table within a job's output folder."""
    return stage_output_path(output_dir, "daily", file_format)


def write_daily(
    daily_df: DataFrame, output_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Write the daily table as CSV with a header, or as Parquet, and read it back.

    Rerunning overwrites the existing table.
    """
    path = daily_path(output_dir, file_format)
    sorted_df = daily_df.select(*DAILY.names).sortWithinPartitions(*DAY)
    with Location(daily_df.sparkSession, path).replacing() as staging_path:
        sorted_df.write.save(staging_path, file_format, header=True)
    return read_daily(daily_df.sparkSession, path)


def read_daily(
    spark: SparkSession, path: str, subject_id: int | None = None
) -> DataFrame:
    """Read a daily table from CSV, a table store, or Parquet if the path ends in ``.parquet``.

    Pass ``subject_id`` to populate that column for a CSV file that lacks it. Mismatched headers and
    malformed values fail the job instead of producing nulls.
    """
    path = Location(spark, path).require("daily table", "Run the daily build first.")
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(DAILY).parquet(path)
    if (store := TableFolder(spark, path)).has(STORED_DAILY):
        return store.read(STORED_DAILY)
    reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST")
    if subject_id is None:
        return reader.schema(DAILY).csv(path)
    subject_id_col = F.lit(subject_id).cast("bigint").alias("subject_id")
    return reader.schema(DAILY[1:]).csv(path).select(subject_id_col, "*")
