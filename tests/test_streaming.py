"""Streaming results match batch results regardless of batch boundaries or restarts."""

import random
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from nightledger import Rules
from nightledger.config import HEART_RATE, STEPS
from nightledger.plans import incremental
from nightledger.queries import streams
from nightledger.queries.data_folder import get_table_path
from nightledger.session import ROCKSDB_STATE_SETTINGS
from nightledger.sources import partitioned
from nightledger.sources.journal import CommitLog
from nightledger.streaming import requests, samples
from nightledger.streaming.runner import Pace
from tests import brute_force
from tests.builders import (
    at,
    day,
    append_table_file,
    with_sample_ids,
    read_rows,
    sample,
    make_sleep_segment,
    make_day_samples,
)
from tests.compare import assert_same_rows, run_reference_sql
from tests.stops import list_data_files


def split_into_random_batches(rows: list[dict]) -> list[list[dict]]:
    rows = random.Random(11).sample(rows, len(rows))
    return [rows[i::3] for i in range(3)]


def crash_and_restart_stream(start_query, monkeypatch, after_commit: bool) -> None:
    """Inject a failure just before or just after a stream's commit, then restart the stream."""
    original_commit = CommitLog.commit

    def failing_commit(commit_log: CommitLog, **kwargs) -> None:
        if after_commit:
            original_commit(commit_log, **kwargs)
        raise RuntimeError("crashed on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(CommitLog, "commit", failing_commit)
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("rollup", "equivalent"),
    [
        (incremental.ACTIVITY, "stream_daily_activity"),
        (incremental.SLEEP_NIGHTS, "sleep_nights"),
        (incremental.NIGHT_HEART_RATE, "night_heart_rate"),
        (incremental.DAILY_TABLE, "build_daily_table"),
    ],
)
def test_rollup_matches_reference_after_each_batch(
    spark, tiny_data, folder, monkeypatch, rollup, equivalent
):
    monkeypatch.setattr(partitioned, "BUCKET_BYTES", 20_000)
    input_path = get_table_path(folder, "health_samples")
    output_path = f"{folder}/out"
    for i, rows in enumerate(
        split_into_random_batches(read_rows(tiny_data, "health_samples"))
    ):
        append_table_file(folder, "health_samples", rows)
        crash_and_restart_stream(
            lambda: samples.maintain_rollup(spark, rollup, input_path, output_path),
            monkeypatch,
            i == 1,
        )
        assert_same_rows(
            rollup.read(spark, output_path), run_reference_sql(equivalent, folder)
        )


def run_rollup_batches(
    spark, folder: str, rollup, *batches: list[dict], rules: Rules = Rules()
):
    for i, rows in enumerate(batches):
        input_path = append_table_file(
            folder, "health_samples", with_sample_ids(rows, start=-1000 * i)
        )
        samples.maintain_rollup(
            spark, rollup, input_path, f"{folder}/out", rules
        ).awaitTermination()
    return rollup.read(spark, f"{folder}/out")


def test_late_watch_data_replaces_previously_counted_steps(spark, folder):
    sources = ("Ring", "Watch", "Old watch")
    batches = ([sample(STEPS, at(0, 9), len(name), source=name)] for name in sources)
    daily_df = run_rollup_batches(spark, folder, incremental.ACTIVITY, *batches)
    assert_same_rows(daily_df, [(1, day(0), "Old watch", 9.0, None)])


def test_late_data_splitting_constant_heart_rate_run_clears_frozen_flags(spark, folder):
    constant_samples = [sample(HEART_RATE, at(2 * n, 23), 60) for n in range(6)] * 3
    late_samples = [sample(HEART_RATE, at(5, 12), 80)]
    daily_df = run_rollup_batches(
        spark, folder, incremental.NIGHT_HEART_RATE, constant_samples, late_samples
    )
    assert [row.frozen for row in daily_df.collect()] == [False] * 7


def test_removes_nights_that_become_invalid_or_unneeded(spark, folder):
    first_batch = make_day_samples(0) + make_day_samples(1, bpm=None)
    second_batch = [
        make_sleep_segment("core", 0, 900),
        *make_day_samples(2),
        *make_day_samples(3),
    ]
    unrelated_batch = [sample("SomethingElse", at(0, 9), 1)]
    batches = (first_batch, second_batch, unrelated_batch)
    rules = Rules(min_days=2)
    daily_df = run_rollup_batches(
        spark, folder, incremental.DAILY_TABLE, *batches, rules=rules
    )
    assert_same_rows(daily_df.select("date"), [(day(2),), (day(3),)])


def iter_request_deliveries(
    data_dir: str, folder: str
) -> Iterator[tuple[str, str, str]]:
    """Append every request twice across three batches, yielding the job's paths after each batch."""
    models_path = append_table_file(
        folder, "model_bundles", read_rows(data_dir, "model_bundles")
    )
    for rows in split_into_random_batches(
        read_rows(data_dir, "prediction_requests") * 2
    ):
        yield append_table_file(
            folder, "prediction_requests", rows
        ), models_path, f"{folder}/out"


def test_requests_are_counted_exactly_once(spark, tiny_data, folder, monkeypatch):
    for i, paths in enumerate(iter_request_deliveries(tiny_data, folder)):
        crash_and_restart_stream(
            lambda: requests.monitor_requests(spark, *paths), monkeypatch, i == 1
        )
        counts_df = requests.read_daily_counts(spark, paths[-1])
        assert_same_rows(counts_df, run_reference_sql("stream_request_monitor", folder))


def test_requests_are_scored_exactly_once(spark, tiny_data, folder):
    # Simulate a crash after a batch is written but before it is recorded in these logs.
    log_dirs_by_batch = [
        ["checkpoint/answers/commits", "answers/_spark_metadata"],
        ["checkpoint/answers/commits"],
        ["checkpoint/requests/commits"],
    ]
    for i, (*input_paths, output_path) in enumerate(
        iter_request_deliveries(tiny_data, folder)
    ):
        requests.score_request_stream(
            spark, *input_paths, output_path
        ).awaitTermination()
        log_files = [
            path
            for log_dir in log_dirs_by_batch[i]
            for path in Path(output_path, log_dir).glob(f"*{i}*")
        ]
        assert log_files
        for log_file in log_files:
            log_file.unlink()
        requests.score_request_stream(
            spark, *input_paths, output_path
        ).awaitTermination()
        assert_same_rows(
            spark.read.parquet(f"{output_path}/answers"),
            run_reference_sql("score_requests", folder),
        )


def test_ingestion_failure_stops_scoring_query(spark, tiny_data, folder):
    paths = next(iter_request_deliveries(tiny_data, folder))
    query = requests.score_request_stream(spark, *paths, Pace("1 second"))
    Path(paths[0], "part-9.parquet").write_text("damaged on purpose for this test")
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        query.awaitTermination()
    assert not query.second.isActive


def test_running_stream_uses_models_loaded_at_startup(spark, tiny_data, folder):
    bundles = read_rows(tiny_data, "model_bundles")
    models_path = append_table_file(folder, "model_bundles", bundles)
    first_batch, *later_batches = split_into_random_batches(
        read_rows(tiny_data, "prediction_requests")
    )
    input_path = append_table_file(folder, "prediction_requests", first_batch)
    trigger = Pace("1 second", files_per_batch=1)
    query = requests.score_request_stream(
        spark, input_path, models_path, f"{folder}/out", trigger
    )
    try:
        query.processAllAvailable()
        assert (
            query.awaitTermination(1) is False
            and query.first.isActive
            and query.second.isActive
        )
        next(Path(models_path).iterdir()).write_text(
            "overwritten on purpose for this test"
        )
        for rows in later_batches:
            append_table_file(folder, "prediction_requests", rows)
        query.processAllAvailable()
    finally:
        query.stop()
    responses_df = requests.read_responses(spark, f"{folder}/out")
    assert_same_rows(responses_df, run_reference_sql("score_requests", tiny_data))


def test_deduplication_uses_rocksdb_without_changing_session_config(
    spark, tiny_data, folder
):
    input_paths = get_table_path(tiny_data, "prediction_requests"), get_table_path(
        tiny_data, "model_bundles"
    )
    query = requests.score_request_stream(spark, *input_paths, folder)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.first.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_SETTINGS)


def test_stream_does_not_start_if_models_path_is_inaccessible(
    spark, tiny_data, tmp_path
):
    input_path = get_table_path(tiny_data, "prediction_requests")
    with pytest.raises(Exception, match="No FileSystem for scheme"):
        requests.score_request_stream(
            spark, input_path, "unknown://bucket/models", str(tmp_path)
        )
    assert not any(tmp_path.iterdir())


def test_stream_leaves_no_temporary_batch_files(spark, folder):
    for n in range(2):
        input_path = append_table_file(
            folder, "health_samples", with_sample_ids([sample(STEPS, at(0, 9), 5)], n)
        )
    rollup = incremental.ACTIVITY
    output_path = f"{folder}/out"
    trigger = Pace(files_per_batch=1)
    samples.maintain_rollup(
        spark, rollup, input_path, output_path, pace=trigger
    ).awaitTermination()
    assert list_data_files(output_path) == list_data_files(
        output_path, "tallies"
    ) | list_data_files(output_path, "activity")
    assert_same_rows(rollup.read(spark, output_path), [(1, day(0), None, 10.0, None)])


def test_exports_are_ingested_exactly_once(spark, small_data, folder):
    exports = read_rows(small_data, "health_exports")
    output_path = f"{folder}/out"
    for i, rows in enumerate(split_into_random_batches(exports)):
        input_path = append_table_file(folder, "health_exports", rows)
        samples.ingest_exports(spark, input_path, output_path).awaitTermination()
        # Simulate a crash between writing a batch and committing it to the checkpoint.
        for log_file in Path(output_path, "checkpoint/commits").glob(f"*{i}*"):
            log_file.unlink()
        samples.ingest_exports(spark, input_path, output_path).awaitTermination()
    expected = [row for export in exports for row in brute_force.valid_records(export)]
    ingested_df = samples.read_ingested_records(spark, output_path).select(*expected[0])
    assert_same_rows(ingested_df, [row.values() for row in expected])

    groups = {}
    for row in expected:
        groups.setdefault((row["subject_id"], row["record_type"]), []).append(row)
    expected_summary = []
    for key, rows in groups.items():
        start_times = [row["timestamp_start"] for row in rows]
        n_exports = len({row["export_id"] for row in rows})
        expected_summary.append(
            (*key, n_exports, len(rows), min(start_times), max(start_times))
        )
    assert_same_rows(streams.stream_export_ingest(spark, small_data), expected_summary)
