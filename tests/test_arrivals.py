"""Tests for executor-side file listing of streaming source folders. All uploads are synthetic."""

import time
from pathlib import Path

from nightledger.sources import upload_folders
from nightledger.sources.arrivals import record_new_files
from nightledger.sources.location import Location
from nightledger.streaming.runner import Pace
from nightledger.streaming.samples import (
    ingest_export_folder,
    ingest_sample_folder,
    read_ingested_records,
    read_ingested_samples,
)
from tests.compare import assert_same_rows
from tests.test_delimited import make_upload
from tests.test_exports import make_record_xml
from tests.test_upload_folders import make_export, save

SINGLE_SAMPLE_CSV = "start;end;value\n1704146400;1704146460;12\n"


def count_tracked_files(checkpoint: str) -> int:
    """Count the files that Spark's file stream source tracks in memory for its first batch."""
    return Path(checkpoint, "sources/0/0").read_text().count('"path"')


def read_loaded_file_ids(spark, output: str) -> list[int]:
    return sorted(row.file_id for row in read_ingested_samples(spark, output).collect())


def test_manifests_match_spark_file_listing_without_duplicates(spark, tmp_path):
    names = [
        "1/a.csv",
        "1/a.xml",
        "1/.b.csv",
        "1/_c.csv",
        "_old/2/d.csv",
        "_year=1/2/e.csv",
    ]
    names += ["x/y/3/100% [1].csv", "f.csv", "g.csv/4/h.csv"]
    (manifest_dir := Location(spark, f"{tmp_path}/lists")).make_folder()
    for batch in (names[::2], names[1::2], []):
        for name in batch:
            (file := tmp_path / "uploads" / name).parent.mkdir(
                parents=True, exist_ok=True
            )
            file.write_text(SINGLE_SAMPLE_CSV)
        record_new_files(manifest_dir, f"{tmp_path}/upl*", ".csv", None)
    reader = spark.read.option("recursiveFileLookup", True)
    actual = reader.parquet(manifest_dir.path)
    expected = reader.load(f"{tmp_path}/uploads", "binaryFile", pathGlobFilter="*.csv")
    assert_same_rows(actual, expected.drop("content"))
    assert actual.count() == 5 and len((manifest_dir / "*").names()) == 2


def test_stream_tracks_manifests_instead_of_individual_delimited_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    output = f"{tmp_path}/out"
    uploads = save(
        tmp_path, files=[make_upload(n, SINGLE_SAMPLE_CSV) for n in range(20 * cores)]
    )
    ingest_sample_folder(spark, uploads, output).awaitTermination()
    assert read_loaded_file_ids(spark, output) == list(range(20 * cores))
    assert count_tracked_files(f"{output}/samples_checkpoint") <= cores


def test_running_stream_discovers_new_files_and_respects_rate_limit(spark, tmp_path):
    uploads = save(tmp_path, files=[make_upload(0, SINGLE_SAMPLE_CSV)])
    output = f"{tmp_path}/out"
    stream = ingest_sample_folder(spark, uploads, output, pace=Pace("1 second", 2))
    try:
        new_uploads = save(
            tmp_path / "later",
            files=[make_upload(n, SINGLE_SAMPLE_CSV) for n in (1, 2, 3)],
        )
        Path(new_uploads).rename(f"{uploads}/later")
        deadline = time.monotonic() + 180
        while sum(batch.numInputRows for batch in stream.recentProgress) < 4:
            assert not stream.awaitTermination(1) and time.monotonic() < deadline
        stream.processAllAvailable()
        assert max(batch.numInputRows for batch in stream.recentProgress) <= 2
    finally:
        stream.stop()
    assert read_loaded_file_ids(spark, output) == [0, 1, 2, 3]


def test_stream_resumes_from_checkpoint_that_tracks_individual_files(
    spark, tmp_path, monkeypatch
):
    uploads = save(tmp_path, files=[make_upload(0, SINGLE_SAMPLE_CSV)])
    output = f"{tmp_path}/out"
    with monkeypatch.context() as patch:
        patch.setattr(upload_folders, "_is_within_reach", lambda path: False)
        ingest_sample_folder(spark, uploads, output).awaitTermination()
    save(tmp_path, files=[make_upload(1, SINGLE_SAMPLE_CSV)])
    ingest_sample_folder(spark, uploads, output).awaitTermination()
    assert read_loaded_file_ids(spark, output) == [0, 1]


def test_stream_tracks_manifests_instead_of_individual_exports(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    output = f"{tmp_path}/out"
    uploads = save(
        tmp_path,
        [
            make_export(n, make_record_xml(), subject_id=n % 7)
            for n in range(20 * cores)
        ],
    )
    ingest_export_folder(spark, uploads, output).awaitTermination()
    export_ids = sorted(
        row.export_id for row in read_ingested_records(spark, output).collect()
    )
    assert export_ids == list(range(20 * cores))
    assert count_tracked_files(f"{output}/checkpoint") <= cores
