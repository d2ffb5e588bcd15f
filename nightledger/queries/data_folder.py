"""Schemas, paths and readers for the tables in a data folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger import schemas
from nightledger.sources.tables import read_table, read_texts

TABLES = {
    "health_exports": schemas.EXPORTS,
    "sample_files": schemas.SAMPLE_FILES,
    "health_samples": schemas.SAMPLES,
    "daily_history": schemas.DAILY,
    "prediction_requests": schemas.REQUESTS,
    "model_bundles": schemas.BUNDLES,
}

# Incremental queries load rows received before this timestamp first, then the rest.
INITIAL_LOAD_CUTOFF = datetime(2023, 1, 1, tzinfo=UTC)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in the data folder."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return read_table(spark, get_table_path(data_dir, table), TABLES[table])


def load_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` for a query that parses its text payloads."""
    return read_texts(spark, get_table_path(data_dir, table), TABLES[table])
