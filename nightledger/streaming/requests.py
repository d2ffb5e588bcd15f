"""Streaming jobs that score and monitor requests.

A request may be redelivered at any time, so seen ids are kept in Spark's RocksDB state store
without a watermark. Models are loaded as a snapshot when the stream starts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightledger.config import DEFAULT_RULES, Rules
from nightledger.operators.monitoring import REQUEST_COUNTS, daily_request_counts
from nightledger.operators.requests import parse_requests, validate_requests
from nightledger.operators.scoring import add_response_columns, score_requests
from nightledger.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    REQUESTS,
    STRING,
    struct,
)
from nightledger.session import cached
from nightledger.sources.model_store import load_bundles
from nightledger.sources.partitioned import Table, TableFolder
from nightledger.sources.tables import read_table, read_table_stream, read_text_stream
from nightledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    ChainedQuery,
    append_table,
    stream_to_tables,
)

_RESPONSE_SCHEMA = struct(
    request_id=BIGINT,
    subject_id=BIGINT,
    status=STRING,
    error_field=STRING,
    prediction=INT,
    label=STRING,
    probability=DOUBLE,
    threshold=DOUBLE,
    boundary=DOUBLE,
)
_DAILY_COUNTS_TABLE = Table(
    "daily_counts",
    struct(date=DATE, **dict.fromkeys(REQUEST_COUNTS, BIGINT)),
    key="date",
)


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    return pc.equal(pc.index_in(ids, ids), pa.array(np.arange(len(ids))))


def _parse_and_deduplicate_requests(raw_df: DataFrame) -> DataFrame:
    # Streaming deduplication has no map-side step, so a retry storm would all go to one task.
    # Deduplicate within each Arrow batch first, passing only the ids through Python.
    is_first_udf = F.arrow_udf(_is_first_in_batch, BOOLEAN).asNondeterministic()
    prefiltered_df = raw_df.where(is_first_udf("request_id"))
    return validate_requests(parse_requests(prefiltered_df)).dropDuplicates(
        ["request_id"]
    )


def score_request_stream(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> ChainedQuery:
    """Score each incoming request once and append the response to the ``answers`` table.

    One query deduplicates requests and appends them to the ``requests`` table. A second joins them
    to the models. The queries are separate because only stateless streams support adaptive query
    execution, which splits skewed partitions whenever one sender dominates a batch.
    """
    model_snapshot = load_bundles(spark, models, output)
    deduplicated_df = _parse_and_deduplicate_requests(
        read_text_stream(spark, requests, REQUESTS, pace.files_per_batch)
    )
    ingest_query = append_table(deduplicated_df, output, "requests", pace)
    try:
        if not pace.interval:
            ingest_query.awaitTermination()
        pending_df = read_table_stream(
            spark, f"{output}/requests", deduplicated_df.schema
        )
        responses_df = score_requests(pending_df, model_snapshot)
        return ChainedQuery(
            ingest_query, append_table(responses_df, output, "answers", pace)
        )
    except BaseException:
        ingest_query.stop()
        raise


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses committed so far by ``score_request_stream``."""
    return read_table(spark, f"{output}/answers", _RESPONSE_SCHEMA)


def monitor_requests(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count scored, rejected and unserved requests per day in the ``daily_counts`` table."""
    model_snapshot = load_bundles(spark, models, output)
    sum_exprs = [F.sum(column).alias(column) for column in REQUEST_COUNTS]

    def update_daily_counts(
        store: TableFolder, batch_df: DataFrame, batch_id: int
    ) -> None:
        with cached(batch_df):
            responses_df = add_response_columns(
                batch_df.where("is_new"), model_snapshot
            )
            counts_df = daily_request_counts(
                batch_df.where("NOT is_new"), responses_df, rules
            )
            store.rewrite(
                _DAILY_COUNTS_TABLE,
                counts_df,
                lambda existing_df: existing_df.union(counts_df)
                .groupBy("date")
                .agg(*sum_exprs),
            )

    # Each batch contains previously unseen requests, plus a timestamp-only row for every delivery.
    raw_df = read_text_stream(spark, requests, REQUESTS, pace.files_per_batch)
    new_requests_df = _parse_and_deduplicate_requests(raw_df).withColumn(
        "is_new", F.lit(True)
    )
    delivery_events_df = raw_df.select("sent_at", F.lit(False).alias("is_new"))
    stream = new_requests_df.unionByName(delivery_events_df, allowMissingColumns=True)
    return stream_to_tables(stream, output, update_daily_counts, pace)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily counts committed so far by ``monitor_requests``."""
    return TableFolder(spark, output).read(_DAILY_COUNTS_TABLE)
