"""Streaming jobs that ingest uploads and maintain sample rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.operators.tallies import tally_samples
from nightledger.plans.incremental import Rollup, check_rules_metadata
from nightledger.plans.ingest import parse_localized_samples
from nightledger.schemas import EXPORTS, SAMPLE_FILES, SAMPLES
from nightledger.sources.delimited import DelimitedSource
from nightledger.sources.health_xml import (
    HealthXmlSource,
    normalize_records,
    parse_exports,
    valid_records,
)
from nightledger.sources.location import Location
from nightledger.sources.partitioned import TableFolder
from nightledger.sources.record_folders import (
    PARTITION_COLUMNS,
    prepare_partitioned_records,
    read_records,
    records_path,
)
from nightledger.sources.tables import (
    no_rows,
    read_table,
    read_table_stream,
    read_text_stream,
)
from nightledger.streaming.folders import Watch, start_folder_stream
from nightledger.streaming.runner import (
    AVAILABLE_NOW,
    CHECKPOINT,
    Pace,
    checkpointed_writer,
    stream_to_tables,
)


def ingest_exports(
    spark: SparkSession, exports: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest XML exports as they are uploaded, processing each exactly once.

    The output has the same partition layout as the batch extraction but is always Parquet; see
    ``read_ingested_records``.
    """
    records = parse_exports(
        read_text_stream(spark, exports, EXPORTS, pace.files_per_batch)
    )
    return _append_records(records, output, pace)


def ingest_export_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    subject_id: int | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery | Watch:
    """Ingest XML exports as they arrive under ``folder``, as ``ingest_exports`` does for a table.

    After a restart, only new files are read. See ``stream_uploads`` for file delivery requirements.
    """

    def start_query(elements_df: DataFrame) -> StreamingQuery:
        return _append_records(normalize_records(elements_df), output, pace)

    checkpoint = Location(spark, output) / CHECKPOINT
    return start_folder_stream(
        HealthXmlSource, folder, checkpoint, pace, start_query, subject_id=subject_id
    )


def _append_records(records: DataFrame, output: str, pace: Pace) -> StreamingQuery:
    writer = checkpointed_writer(
        prepare_partitioned_records(records), output, pace
    ).partitionBy(*PARTITION_COLUMNS)
    return writer.start(records_path(output, "parquet"), "parquet")


def read_ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid records committed so far by ``ingest_exports``."""
    return valid_records(read_records(spark, output, "parquet"))


def ingest_sample_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    subject_id: int | None = None,
    rules: Rules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery | Watch:
    """Ingest delimited files of any dialect as they arrive under ``folder``, each exactly once.

    Valid samples are appended to ``samples/status=ok``, and rejected files are quarantined in the
    partition for their status. The query can share ``output`` with an export ingestion query. See
    ``read_ingested_samples``.
    """
    checkpoint_name = "samples_checkpoint"

    def start_query(blocks_df: DataFrame) -> StreamingQuery:
        writer = checkpointed_writer(
            parse_localized_samples(blocks_df, rules), output, pace, checkpoint_name
        )
        return writer.start(f"{output}/samples", "parquet", partitionBy="status")

    checkpoint = Location(spark, output) / checkpoint_name
    return start_folder_stream(
        DelimitedSource, folder, checkpoint, pace, start_query, subject_id=subject_id
    )


def read_ingested_samples(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid samples committed so far by ``ingest_sample_folder``."""
    schema = parse_localized_samples(no_rows(spark, SAMPLE_FILES)).schema
    samples_df = read_table(spark, f"{output}/samples", schema)
    return samples_df.where("status = 'ok'").drop("status", "headers")


def maintain_rollup(
    spark: SparkSession,
    rollup: Rollup,
    samples: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update a daily rollup to match the batch result over all samples seen so far.

    Samples can arrive more than a year late, so there is no watermark and state is stored in
    Parquet tables instead of executor memory. Use ``rollup.read`` to read the result.
    """

    def process_batch(store: TableFolder, batch_df: DataFrame, batch_id: int) -> None:
        rollup.take_in(store, batch_df, rules, batch_id)

    stream = read_table_stream(spark, samples, SAMPLES, pace.files_per_batch)
    tallies_df = tally_samples(stream, rules, rollup.record_types)
    return stream_to_tables(
        tallies_df,
        output,
        process_batch,
        pace,
        **check_rules_metadata(spark, output, rules),
    )
