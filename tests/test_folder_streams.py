"""Tests that streaming folder ingestion matches the batch jobs and processes each file exactly once.

All uploads are synthetic, and some are intentionally malformed.
"""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from nightledger.plans.ingest import load_sample_files
from nightledger.queries.data_folder import get_table_path
from nightledger.schemas import EXPORTS
from nightledger.sources import upload_folders
from nightledger.sources.health_xml import parse_exports, read_health_xml
from nightledger.sources.location import MissingInputError
from nightledger.sources.record_folders import read_records
from nightledger.streaming.runner import Pace
from nightledger.streaming.samples import (
    ingest_export_folder,
    ingest_sample_folder,
    read_ingested_records,
    read_ingested_samples,
)
from tests.builders import make_df, write_tables
from tests.compare import assert_same_rows
from tests.test_delimited import make_edge_case_uploads, make_upload
from tests.test_exports import EDGE_CASE_DOCUMENTS, make_record_xml
from tests.test_upload_folders import make_export, save


@pytest.fixture(params=["paths", "contents"])
def handed_on(request, monkeypatch) -> None:
    if request.param == "contents":
        monkeypatch.setattr(upload_folders, "_is_within_reach", lambda path: False)


def test_export_stream_matches_batch_and_restart_reads_only_new_files(
    spark, tmp_path, handed_on
):
    texts = [*filter(None, EDGE_CASE_DOCUMENTS), f"<a>{make_record_xml() * 25_000}</a>"]
    exports = [make_export(n, text, subject_id=n % 3) for n, text in enumerate(texts)]
    input_dir = save(tmp_path, exports[::2])
    output_dir = f"{tmp_path}/out"
    ingest_export_folder(
        spark, input_dir, output_dir, pace=Pace(files_per_batch=6)
    ).awaitTermination()
    ingested_files = set(Path(input_dir).rglob("*.xml"))
    for file in ingested_files:
        file.write_text(make_record_xml('type="read again"'))
    save(tmp_path, exports[1::2])
    for file in set(Path(input_dir).rglob("*.xml")) - ingested_files:
        os.utime(file, (10**9, 10**9))
    ingest_export_folder(spark, input_dir, output_dir).awaitTermination()

    actual_df = read_records(spark, output_dir, "parquet")
    assert_same_rows(
        actual_df,
        parse_exports(make_df(spark, exports, EXPORTS)).select(actual_df.columns),
    )


def test_delimited_stream_matches_batch_across_restarts(spark, tmp_path, handed_on):
    files = [file for file in make_edge_case_uploads(30) if file["file_text"]]
    output_dir = f"{tmp_path}/out"
    for new_files in (files[::2], files[1::2], []):
        ingest_sample_folder(
            spark, save(tmp_path, files=new_files), output_dir
        ).awaitTermination()

    table_path = get_table_path(
        write_tables(str(tmp_path), sample_files=files), "sample_files"
    )
    expected_df = load_sample_files(spark, table_path, f"{tmp_path}/batch")
    assert (
        read_ingested_samples(spark, output_dir).dtypes == expected_df.dtypes
        and not expected_df.isEmpty()
    )
    assert_same_rows(read_ingested_samples(spark, output_dir), expected_df)
    output_dfs = (
        spark.read.parquet(f"{tmp_path}/{job_dir}/samples")
        for job_dir in ("out", "batch")
    )
    assert_same_rows(*(df.select("file_id", "status") for df in output_dfs))


def test_failed_batch_commits_nothing_and_is_reprocessed_on_restart(spark, tmp_path):
    input_dir = save(tmp_path, [make_export(5, make_record_xml())])
    output_dir = f"{tmp_path}/out"
    Path(input_dir, "100% mine.xml").write_text(make_record_xml())
    Path(input_dir, ".still arriving.xml").write_text(make_record_xml())
    with pytest.raises(
        StreamingQueryException, match="not in a folder named by a subject id"
    ):
        ingest_export_folder(spark, input_dir, output_dir).awaitTermination()
    assert read_ingested_records(spark, output_dir).isEmpty()

    ingest_export_folder(spark, input_dir, output_dir, subject_id=4).awaitTermination()
    actual_df = read_ingested_records(spark, output_dir).select(
        "export_id", "subject_id"
    )
    assert actual_df.count() == 2
    assert_same_rows(
        actual_df, read_health_xml(spark, input_dir, 4).select(actual_df.columns)
    )


def test_export_and_delimited_streams_can_share_input_and_output_dirs(spark, tmp_path):
    files = [make_upload(7, "start;end;value\n1704146400;1704146460;12\n")]
    input_dir = save(tmp_path, [make_export(5, make_record_xml())], files)
    output_dir = f"{tmp_path}/out"
    queries = [
        job(spark, input_dir, output_dir)
        for job in (ingest_export_folder, ingest_sample_folder)
    ]
    for query in queries:
        query.awaitTermination()
    assert [
        row.export_id for row in read_ingested_records(spark, output_dir).collect()
    ] == [5]
    assert [
        row.file_id for row in read_ingested_samples(spark, output_dir).collect()
    ] == [7]


def test_missing_folder_raises_missing_input_error(spark, folder):
    with pytest.raises(MissingInputError, match="No uploads"):
        ingest_export_folder(spark, f"{folder}/nowhere", f"{folder}/out")
