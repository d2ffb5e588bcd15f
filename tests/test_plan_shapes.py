"""Tests for the physical plan properties that determine how jobs scale."""

import io
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.config import HEART_RATE, SLEEP
from nightledger.models import boosting
from nightledger.operators import audits
from nightledger.operators.bundles import current_bundles
from nightledger.operators.daily import build_daily, tally_signals
from nightledger.operators.monitoring import model_change_impact
from nightledger.operators.requests import check_requests
from nightledger.operators.scoring import explain_predictions, score_requests
from nightledger.operators.staging import stage_heart_rate
from nightledger.plans.history import refresh_with_load
from nightledger.plans.incremental import DAILY_TABLE
from nightledger.queries import evaluation, profiles, serving, signals
from nightledger.queries.catalog import QUERIES
from nightledger.queries.data_folder import load, get_table_path
from nightledger.schemas import BUNDLES, EXPORTS, REQUESTS
from nightledger.sources import partitioned, tables
from nightledger.streaming.requests import score_request_stream
from nightledger.streaming.runner import AVAILABLE_NOW, Pace, stream_to_tables
from tests.builders import (
    ARRIVAL_TIME,
    at,
    make_request_body,
    make_bundle,
    append_table_file,
    make_df,
    make_request,
    make_samples_df,
    make_sleep_segment,
    make_day_samples,
)
from tests.compare import assert_same_rows
from tests.stops import list_data_files

ANALYTICAL_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__
    in {module.__name__ for module in (signals, profiles, evaluation, serving)}
]

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return explain_plan(df).count("Exchange hashpartitioning")


@contextmanager
def settings(spark, values: dict[str, str]):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.mark.parametrize("name", ANALYTICAL_QUERIES)
def test_plan_has_no_single_partition_cross_join_python_udf_or_forced_broadcast(
    spark, tiny_data, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(QUERIES[name](spark, tiny_data))
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python|InArrow", plan)


def test_daily_build_uses_one_scan_and_three_shuffles(spark, tiny_data):
    daily_df = build_daily(load(spark, tiny_data, "health_samples"))
    assert (explain_plan(daily_df).count("FileScan"), count_shuffles(daily_df)) == (
        1,
        3,
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_energy",
        "prune_missing_days",
        "overview_histograms",
        "hr_imputation_histogram",
        "correlation_matrix",
        "weighted_scaled_rows",
        "night_classifier_coefficients",
    ],
)
def test_query_uses_one_shuffle(spark, tiny_data, name):
    assert count_shuffles(QUERIES[name](spark, tiny_data)) == 1


def test_single_signal_query_pushes_down_filter_and_prunes_columns(spark, tiny_data):
    plan = explain_plan(signals.daily_energy(spark, tiny_data), "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(record_type", plan)
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert columns == ["subject_id", "record_type", "timestamp_start", "value"]


def test_night_key_impact_uses_one_scan(spark, tiny_data):
    impact_df = QUERIES["night_key_impact"](spark, tiny_data)
    impact_df.collect()
    assert explain_plan(impact_df).partition("Initial Plan")[0].count("FileScan") == 1


def test_night_key_impact_aggregates_each_day_once(spark, tiny_data):
    impact_df = QUERIES["night_key_impact"](spark, tiny_data)
    impact_df.collect()
    plan = explain_plan(impact_df).partition("Initial Plan")[0]
    assert len(re.findall(r"Sort \[.*ts_start", plan)) == 1
    assert plan.count("- Exchange hashpartitioning") == 5


def test_skewed_night_is_preaggregated_before_sorting(spark):
    start = at(0, 22) + F.rand(1) * 7000
    samples_df = spark.range(1_000_000).select(
        F.col("id").alias("sample_id"),
        F.lit(1).alias("subject_id"),
        F.when(F.col("id") % 2 == 0, SLEEP).otherwise(HEART_RATE).alias("record_type"),
        start.alias("timestamp_start"),
        (30 + F.rand(2) * 600).alias("duration_sec"),
        F.lit("3").alias("value"),
    )
    samples_df = samples_df.withColumn(
        "timestamp_end", F.expr("timestamp_start + duration_sec")
    )
    assert tally_signals(samples_df).count() < 300


def test_quality_audit_does_not_aggregate_or_sort_before_shuffle(spark, tiny_data):
    plan = explain_plan(signals.sample_quality_audit(spark, tiny_data))
    assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])


def test_quality_audit_bounds_task_size_and_preaggregates_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(audits, "SAMPLES_PER_TASK", 1000)
    monkeypatch.setattr(audits, "CROWDED_BUCKET", 200)
    samples_df = spark.range(50_000).selectExpr(
        "1L AS subject_id",
        "'steps' AS record_type",
        "double(if(id % 5 = 0, 0, id * 3600)) AS timestamp_start",
        "double(NULL) AS timestamp_end",
        "'1' AS value",
        "string(NULL) AS source",
    )
    counts_df = audits._count_duplicates(samples_df, F.lit(False))
    task_stats = (
        counts_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("repeats"))
        .collect()
    )
    assert (
        max(row[1] for row in task_stats) < 2000
        and sum(row[2] for row in task_stats) == 9999
    )


def make_skewed_requests(spark) -> tuple[DataFrame, DataFrame]:
    """Return requests, a third of them from one subject, and a model bundle for every subject."""
    # Skew is measured in compressed bytes, so the request bodies need realistic variation.
    heart_rate_cols = (
        F.expr(f"60 + 10 * sin(id * {night}) AS hr{night}") for night in range(1, 8)
    )
    requests_df = spark.range(0, 9000, numPartitions=8).select(
        F.col("id").alias("request_id"),
        F.expr("if(id % 3 = 0, 1, id) AS subject_id"),
        F.lit(ARRIVAL_TIME).alias("sent_at"),
        F.to_json(F.struct(*heart_rate_cols, F.lit(0).alias("dow"))).alias("body"),
    )
    return requests_df, make_df(
        spark, (make_bundle(i, subject_id=i) for i in range(9000)), BUNDLES
    )


@pytest.mark.parametrize(
    ("job", "n_joins"),
    [
        (
            lambda requests_df, bundles_df: score_requests(
                check_requests(requests_df), current_bundles(bundles_df)
            ),
            1,
        ),
        (
            lambda requests_df, bundles_df: explain_predictions(
                check_requests(requests_df), current_bundles(bundles_df)
            ),
            1,
        ),
        (model_change_impact, 2),
    ],
)
def test_skewed_subject_is_split_across_tasks(spark, job, n_joins):
    with settings(spark, LARGE_TABLE_CONF):
        result_df = job(*make_skewed_requests(spark)).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = Counter(row.task for row in result_df.collect())
        assert max(rows_per_task.values()) < rows_per_task.total() / 10
        assert explain_plan(result_df).count("Join(skew=true)") >= n_joins


def test_skewed_subject_in_running_stream_is_split_across_tasks(spark, folder):
    requests_df, bundles_df = make_skewed_requests(spark)
    bundles_df.write.parquet(f"{folder}/models")
    source_path = append_table_file(
        folder,
        "prediction_requests",
        [make_request(-1, make_request_body(), subject_id=2)],
    )
    with settings(spark, LARGE_TABLE_CONF):
        query = score_request_stream(
            spark, source_path, f"{folder}/models", folder, Pace("1 second")
        )
        try:
            append_table_file(
                folder, "prediction_requests", requests_df.toArrow().to_pylist()
            )
            query.processAllAvailable()
        finally:
            query.stop()
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in list_data_files(folder, "answers")
    ]
    assert sum(rows_per_task) == 9001 and max(rows_per_task) < 900


def test_stage_heart_rate_uses_skew_join_for_skewed_night(spark):
    readings_df = spark.range(0, 1_000_000, numPartitions=16).select(
        F.lit(1).alias("subject_id"),
        F.lit(HEART_RATE).alias("record_type"),
        (at(0, 22) + F.rand(1) * 3600).alias("timestamp_start"),
        F.lit("60").alias("value"),
    )
    samples_df = make_samples_df(
        spark, [make_sleep_segment("deep", 0, 60), make_sleep_segment("rem", 60, 90)]
    )
    with settings(spark, LARGE_TABLE_CONF):
        stages_df = stage_heart_rate(
            samples_df.unionByName(readings_df, allowMissingColumns=True)
        )
        assert {row.stage: row.n_readings for row in stages_df.collect()} == {
            "deep": 10**6,
            "rem": 0,
        }
        assert "Join(skew=true)" in explain_plan(stages_df)


@pytest.mark.parametrize("n_ids", [3, 4])
def test_upload_ids_are_broadcast_only_within_limit(spark, monkeypatch, n_ids):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        selected_df = tables.select_uploads(spark.range(10), spark.range(n_ids), "id")
        assert (selected_df.count(), "Broadcast" in explain_plan(selected_df)) == (
            n_ids,
            n_ids <= 3,
        )


def test_stateful_stream_batches_use_adaptive_execution(spark, folder):
    source_path = append_table_file(
        folder, "prediction_requests", [make_request(1, make_request_body())]
    )
    plans = []
    stream_df = tables.read_table_stream(spark, source_path, REQUESTS).dropDuplicates(
        ["request_id"]
    )

    def capture_plan(folder, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("subject_id").count()
        counts_df.collect()
        plans.append(explain_plan(counts_df))

    stream_to_tables(
        stream_df, f"{folder}/out", capture_plan, AVAILABLE_NOW
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]


def test_model_change_impact_scans_requests_once(spark, tiny_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        impact_df = QUERIES["model_change_impact"](spark, tiny_data)
        assert (
            explain_plan(impact_df).count("FileScan") == 3
            and count_shuffles(impact_df) <= 7
        )


def get_scan_metrics(execution) -> tuple[int, int]:
    """Return the row count and columnar batch count of an executed query's only scan."""
    node = execution.executedPlan()
    while node.nodeName() != "ColumnarToRow":
        node = node.children().head()
    get_metric = node.metrics().apply
    return get_metric("numOutputRows").value(), get_metric("numInputBatches").value()


@pytest.mark.parametrize("table", ["health_exports", "sample_files", "health_samples"])
def test_only_upload_tables_are_read_in_single_row_batches(spark, tiny_data, table):
    df = load(spark, tiny_data, table).select(F.hash("*"))
    df.collect()
    n_rows, n_batches = get_scan_metrics(df._jdf.queryExecution())
    assert df.sparkSession is spark and n_rows > 1
    assert n_batches == (-(-n_rows // 4096) if table == "health_samples" else n_rows)


def test_upload_stream_is_read_in_single_row_batches(spark, tiny_data):
    stream_df = tables.read_table_stream(
        spark, get_table_path(tiny_data, "health_exports"), EXPORTS
    )
    query = stream_df.writeStream.trigger(availableNow=True).start(format="noop")
    query.awaitTermination()
    n_rows, n_batches = get_scan_metrics(query._jsq.streamingQuery().lastExecution())
    assert n_batches == n_rows > 1


def test_update_overwrites_only_affected_year_and_subject_partitions(
    spark, folder, monkeypatch
):
    def make_load_df(n_subjects: int, *days: int) -> DataFrame:
        template_df = make_samples_df(
            spark, (row for n in days for row in make_day_samples(n, bpm=50 + n % 9))
        )
        return template_df.withColumn(
            "subject_id", F.explode(F.expr(f"sequence(1L, {n_subjects}L)"))
        )

    def refresh_and_list_overwritten(samples_df: DataFrame, load_id: int) -> list[str]:
        files_before = list_data_files(folder, "tallies") | list_data_files(
            folder, "daily"
        )
        refresh_with_load(samples_df, folder, load_id)
        return sorted(
            str(file.parent.relative_to(folder))
            for file in files_before - list_data_files(folder)
        )

    loads = (
        make_load_df(1500, -400, -40, 40),
        make_load_df(1500, 40, 41),
        make_load_df(1, -39),
    )
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "BUCKET_BYTES", 8000)
        refresh_with_load(loads[0], folder, 0)
    tallies = [
        name
        for name in refresh_and_list_overwritten(loads[1], 1)
        if name.startswith("tallies")
    ]
    assert tallies and all(name.startswith("tallies/part=2024-") for name in tallies)
    daily, tallies = refresh_and_list_overwritten(loads[2], 2)
    assert re.fullmatch(r"daily/part=\d+-of-\d+", daily) and "part=2023-" in tallies
    assert_same_rows(
        DAILY_TABLE.read(spark, folder), build_daily(reduce(DataFrame.union, loads))
    )


def test_update_does_not_reread_staged_tallies(spark, folder, monkeypatch):
    original_upsert = partitioned.TableFolder.upsert
    input_files = {}

    def spy_upsert(store, table, keys: DataFrame, rows: DataFrame):
        input_files[table.name] = rows.inputFiles()
        return original_upsert(store, table, keys, rows)

    refresh_with_load(make_samples_df(spark, make_day_samples(0)), folder, 0)
    monkeypatch.setattr(partitioned.TableFolder, "upsert", spy_upsert)
    refresh_with_load(
        make_samples_df(spark, make_day_samples(0) + make_day_samples(1)), folder, 1
    )
    assert input_files["measures"] and not any(
        "_drafts" in file for file in input_files["measures"]
    )


def make_multi_subject_df(spark, n_subjects: int, *days: int) -> DataFrame:
    template_df = make_samples_df(
        spark, (row for n in days for row in make_day_samples(n, bpm=50 + n % 9))
    )
    return template_df.withColumn(
        "subject_id", F.explode(F.expr(f"sequence(1L, {n_subjects}L)"))
    )


def test_load_that_triggers_rebucketing_writes_tallies_once(spark, folder, monkeypatch):
    original_write = partitioned.TableFolder._write
    bucket_counts = []
    reread_files = []

    def spy_write(store, table, rows: DataFrame, replaced, n_buckets: int):
        bucket_counts.extend([n_buckets] if table.name == "tallies" else [])
        reread_files.extend(
            file for file in rows.inputFiles() if re.search("_drafts.*/tallies", file)
        )
        return original_write(store, table, rows, replaced, n_buckets)

    monkeypatch.setattr(partitioned.TableFolder, "_write", spy_write)
    monkeypatch.setattr(partitioned, "BUCKET_BYTES", 50_000)
    # The second load has no rows for the first year, but that year must be rebucketed too.
    loads = (
        make_multi_subject_df(spark, 1500, -400, 0),
        make_multi_subject_df(spark, 1500, *range(12)),
        make_multi_subject_df(spark, 9, -400),
    )
    for load_id, samples_df in enumerate(loads):
        refresh_with_load(samples_df, folder, load_id)
    assert (
        len(bucket_counts) == 3
        and 0 < bucket_counts[0] < bucket_counts[1] == bucket_counts[2]
        and not reread_files
    )
    assert_same_rows(
        DAILY_TABLE.read(spark, folder), build_daily(reduce(DataFrame.union, loads))
    )


def test_tree_partitioning_is_independent_of_input_partitioning(
    spark, tiny_data, monkeypatch
):
    monkeypatch.setattr(boosting, "ROWS_PER_TREE_TASK", 500)
    history_df = load(spark, tiny_data, "daily_history")

    def collect_partition_layout(n_input_partitions: int) -> list:
        repartitioned_df = boosting.repartition_for_trees(
            history_df.repartition(n_input_partitions)
        )
        return repartitioned_df.select(
            F.spark_partition_id(), "subject_id", "date"
        ).collect()

    rows = collect_partition_layout(2)
    assert rows == collect_partition_layout(200) and len(rows) == history_df.count()
    assert len({row[0] for row in rows}) == len(rows) // 500 + 1
