"""Publish results as catalog tables with no downtime for readers.

Each run writes to a new folder, then switches the table location in a single catalog update. No
files are renamed or deleted, which also suits object stores. An interrupted job leaves the table
unchanged, and in-flight queries continue reading the version they started with.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from nightledger.session import temporary_settings
from nightledger.sources.location import Location, generate_sortable_id

_LAYOUT_PROPERTY = "nightledger.layout"

# Catalog-managed partitions each have their own location, so they cannot be switched atomically.
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


@contextmanager
def publishing(
    spark: SparkSession,
    table: str,
    versions: str,
    schema: StructType,
    file_format: str,
    partition_by: Sequence[str],
    options: Mapping[str, str],
) -> Iterator[str]:
    """Yield a new output path under ``versions``, then point ``table`` at it on success.

    Raise ``ValueError`` before yielding if the table exists but was not published by this function
    or has a different layout. Previous versions are retained; cleanup is up to the caller.
    """
    options_sql = ", ".join(f"{name} :{name}" for name in options)
    table_ddl = (
        f"({schema.toDDL()}) USING {file_format} "
        f"OPTIONS ({options_sql}) PARTITIONED BY ({', '.join(partition_by)})"
    )
    version_dir = Location(spark, versions) / generate_sortable_id()
    sql_params = {
        "table": table,
        "layout": hashlib.sha256(table_ddl.encode()).hexdigest(),
        "location": version_dir.qualified(),
    }
    if table_exists := spark.catalog.tableExists(table):
        properties = dict(
            spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:table)", sql_params).collect()
        )
        if properties.get(_LAYOUT_PROPERTY) != sql_params["layout"]:
            raise ValueError(
                f"The table {table} exists, but has another origin or layout."
            )
    yield version_dir.path
    if table_exists:
        spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :location", sql_params)
        spark.catalog.refreshTable(table)
        return
    with temporary_settings(spark, _PARTITION_DISCOVERY_SETTINGS):
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) {table_ddl} LOCATION :location "
            f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = :layout)",
            {**options, **sql_params},
        )
