"""Read and write extracted records, partitioned by status and record type."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.schemas import BIGINT, DOUBLE, STRING, extend, struct
from nightledger.sources.catalog import publishing
from nightledger.sources.location import Location, MissingInputError
from nightledger.sources.tables import stage_output_path

PARTITION_COLUMNS = ("status", "record_type")
_MAX_NAME_LENGTH = 200
_SAFE_NAME_PATTERN = rf"\A[A-Za-z][\w.-]{{0,{_MAX_NAME_LENGTH - 1}}}\z"

_RECORD_COLUMNS = struct(
    timestamp_start=DOUBLE,
    timestamp_end=DOUBLE,
    duration_sec=DOUBLE,
    value=STRING,
    unit=STRING,
    source=STRING,
    device=STRING,
    value_num=DOUBLE,
    subject_id=BIGINT,
    export_id=BIGINT,
    record_no=BIGINT,
)

# Use standard CSV quoting and preserve string values exactly.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Values may contain line breaks, which makes files unsplittable, so keep files small.
    "multiLine": "true",
    "maxRecordsPerFile": "500000",
}


class Layout(NamedTuple):
    """Storage layout of a table partitioned by status and record type.

    Attributes:
        name: The table's folder name within the job output.
        schema: The table schema, ending with ``other_type`` and ``PARTITION_COLUMNS``.
        origin: The lineage columns that identify the source of a row.
    """

    name: str
    schema: StructType
    origin: Sequence[str]

    @classmethod
    def of(cls, name: str, columns: StructType, origin: Sequence[str]) -> "Layout":
        """Build a layout from ``columns``, with ``other_type`` and the partition columns last."""
        data_schema = StructType(
            [field for field in columns if field.name not in PARTITION_COLUMNS]
        )
        trailing_columns = dict.fromkeys(["other_type", *PARTITION_COLUMNS], STRING)
        return cls(name, extend(data_schema, **trailing_columns), origin)


RECORDS = Layout.of(
    "records", _RECORD_COLUMNS, ("subject_id", "export_id", "record_no")
)


class InvalidInputError(ValueError):
    """Raised when a strict job encounters input that would otherwise be quarantined."""


def records_path(output: str, file_format: str, layout: Layout = RECORDS) -> str:
    """Return the path of the extracted records within a job's output folder."""
    return stage_output_path(output, layout.name, file_format)


def _encode_record_type(record_type: Column) -> Column:
    """Encode a record type as a unique partition value that is safe on any file system.

    Record types come from user uploads, so they are percent-encoded. ``~`` replaces the percent
    sign, which Spark would encode again. Long values are truncated and suffixed with a hash of the
    full record type.
    """
    encoded = F.translate(
        F.replace(F.url_encode(record_type), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    truncated = F.concat(
        F.left(encoded, F.lit(_MAX_NAME_LENGTH - 34)), F.lit("~~"), F.md5(record_type)
    )
    return F.when(F.length(encoded) > _MAX_NAME_LENGTH, truncated).otherwise(encoded)


def prepare_partitioned_records(
    records: DataFrame, layout: Layout = RECORDS
) -> DataFrame:
    """Records as they are written to ``status=…/record_type=…`` folders.

    A type that is no plain name is also spelled out in the column ``other_type``. Rows are
    gathered by folder, so that the number of files follows the data and not the number of tasks.
    """
    other_type = F.when(
        ~F.col("record_type").rlike(_SAFE_NAME_PATTERN), F.col("record_type")
    )
    partition_value = F.coalesce(
        _encode_record_type(F.col("other_type")), "record_type"
    )
    encoded_df = records.withColumn("other_type", other_type).withColumn(
        "record_type", partition_value
    )
    return encoded_df.select(*layout.schema.names).hint("rebalance", *PARTITION_COLUMNS)


def write_records(
    records: DataFrame,
    output: str,
    file_format: str = "csv",
    table_name: str | None = None,
    refuse: Sequence[str] = (),
    layout: Layout = RECORDS,
) -> DataFrame:
    """Write records as UTF-8 CSV with a header, or as Parquet, and read them back.

    A rerun overwrites the previous output. If ``table_name`` is given, the records are written to
    a new folder under ``versions`` and published in the catalog under that name.

    Rows whose status is in ``refuse`` are counted during the write. If there are any, the previous
    output is left in place and ``InvalidInputError`` is raised, identifying the first such row.
    """
    spark = records.sparkSession
    output_df = prepare_partitioned_records(records, layout)
    observation = Observation()
    if refuse:
        is_invalid = F.col("status").isin(*refuse)
        first_invalid = F.min(F.when(is_invalid, F.struct(*layout.origin, "status")))
        output_df = output_df.observe(
            observation,
            F.count_if(is_invalid).alias("n"),
            F.to_json(first_invalid).alias("at"),
        )
    if table_name:
        versions_path = records_path(f"{output}/versions", file_format, layout)
        table_spec = (
            layout.schema,
            file_format,
            PARTITION_COLUMNS,
            _LOSSLESS_CSV_OPTIONS,
        )
        target = publishing(spark, table_name, versions_path, *table_spec)
    else:
        target = Location(spark, records_path(output, file_format, layout)).replacing()
    with target as staging_path:
        output_df.write.options(**_LOSSLESS_CSV_OPTIONS).partitionBy(
            *PARTITION_COLUMNS
        ).save(staging_path, file_format)
        if refuse and observation.get.get("n"):
            raise InvalidInputError(
                "{n} faults in the input; the first is {at}.".format(**observation.get)
            )
    if table_name:
        return read_published(spark, table_name)
    return read_records(spark, output, file_format, layout=layout)


def read_records(
    spark: SparkSession,
    output: str,
    file_format: str = "csv",
    record_types: Sequence[str] = (),
    layout: Layout = RECORDS,
) -> DataFrame:
    """Read records from a job's output folder, optionally filtered to ``record_types``."""
    location = Location(spark, records_path(output, file_format, layout))
    path = location.require("extracted records", "Run the extraction first.")
    return _restore_record_type(
        spark.read.load(path, file_format, layout.schema, **_LOSSLESS_CSV_OPTIONS),
        record_types,
    )


def read_published(
    spark: SparkSession, table_name: str, record_types: Sequence[str] = ()
) -> DataFrame:
    """Read records from a catalog table, optionally filtered to ``record_types``."""
    if not spark.catalog.tableExists(table_name):
        raise MissingInputError(
            f"No table {table_name} in the catalog. Run the extraction first."
        )
    return _restore_record_type(spark.table(table_name), record_types)


def _restore_record_type(records: DataFrame, record_types: Sequence[str]) -> DataFrame:
    if record_types:
        partition_values = (
            _encode_record_type(F.lit(record_type)) for record_type in record_types
        )
        records = records.where(F.col("record_type").isin(*partition_values))
    record_type = F.coalesce("other_type", "record_type")
    return records.withColumn("record_type", record_type).drop("other_type")
