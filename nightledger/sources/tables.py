"""Read Parquet tables with explicit schemas, and write tables and reports."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.schemas import UPLOAD_TABLES
from nightledger.session import read_with_settings
from nightledger.sources.location import Location, without_globs

FILE_FORMATS = ("csv", "parquet")

# At this limit, the broadcast hash table is about 200 MB.
MAX_BROADCAST_IDS = 4_000_000

# Spark decodes 4,096 rows into one buffer capped at 2 GB, which overflows if rows are full uploads.
_SINGLE_ROW_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "1"}

# Parquet writes a checksum for every page but does not verify it on read by default.
PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def stage_output_path(output: str, name: str, file_format: str) -> str:
    """Return the path of the stage output ``name``, with a ``.parquet`` suffix for Parquet."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    return (
        f"{output}/{name}.parquet" if file_format == "parquet" else f"{output}/{name}"
    )


def _scan_settings(schema: StructType) -> dict[str, str]:
    return _SINGLE_ROW_BATCH_SETTINGS if schema in UPLOAD_TABLES else {}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder."""
    path = Location(spark, path).require("table")
    return read_with_settings(
        spark,
        _scan_settings(schema),
        lambda session: session.read.schema(schema).parquet(path),
    )


def read_files(
    spark: SparkSession,
    paths: Collection[str],
    schema: StructType,
    **options: str | bool,
) -> DataFrame:
    """Read the given Parquet files or folders, if any, failing on a page checksum mismatch."""
    if not paths:
        return no_rows(spark, schema)
    reader = spark.read.options(**PAGE_CHECKSUM_OPTIONS, **options)
    return reader.load([*map(without_globs, paths)], "parquet", schema)


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that ingest every file, regardless of modification time."""
    # By default, Spark skips files modified more than a week before the newest file.
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    location = Location(spark, path)
    location.require("table")
    if location.is_file():
        # File streams only accept folders and globs, so express the file path as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    options = file_stream_options(files_per_batch)
    return read_with_settings(
        spark,
        _scan_settings(schema),
        lambda session: session.readStream.load(path, "parquet", schema, **options),
    )


def repartition_for_parsing(
    raw_df: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Repartition raw text across all cores if the file scan would leave some idle.

    Even a few files can take minutes to parse. A scan with at least one file per core, or more
    splits than cores, is returned unchanged to avoid shuffling large inputs. For a stream, pass a
    batch read of the same folder as ``files``.
    """
    files = raw_df if files is None else files
    num_cores = raw_df.sparkSession.sparkContext.defaultParallelism
    if len(files.inputFiles()) >= num_cores or files.rdd.getNumPartitions() > num_cores:
        return raw_df
    return raw_df.repartition(num_cores)


def read_texts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table of raw text for parsing; see ``repartition_for_parsing``."""
    return repartition_for_parsing(read_table(spark, path, schema))


def read_text_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw text like ``read_texts``, repartitioning based on the files present at startup."""
    raw_df = read_table_stream(spark, path, schema, files_per_batch)
    return repartition_for_parsing(raw_df, read_table(spark, path, schema))


def select_uploads(
    uploads: DataFrame, lookup_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Filter uploads with a semi or anti join on ``key`` against the stored table ``lookup_df``.

    Shuffling full documents is expensive, so the ids are counted and broadcast even well above
    Spark's auto-broadcast threshold. Above ``MAX_BROADCAST_IDS``, a regular shuffle join is used.
    """
    ids = lookup_df.select(key)
    return uploads.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, key, how
    )


def write_table(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the table ``name`` in a job's output folder, and read it back.

    A rerun overwrites only that table, leaving the rest of ``output`` unchanged.
    """
    location = Location(df.sparkSession, output) / name
    with location.replacing() as staging_path:
        df.write.parquet(staging_path, partitionBy=partition_by or None)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


def write_report(df: DataFrame, output: str, name: str) -> None:
    """Write ``df`` as a human-readable JSON Lines report to ``output/reports/name``."""
    with Location(
        df.sparkSession, f"{output}/reports/{name}"
    ).replacing() as staging_path:
        df.write.json(staging_path, ignoreNullFields=False)
