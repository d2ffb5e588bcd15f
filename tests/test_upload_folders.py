"""Uploads give the same results from folders as from tables, and readings are deduplicated."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest

from nightledger.config import STEPS
from nightledger.operators.samples import localize_time
from nightledger.plans.ingest import ingest_upload_folders
from nightledger.schemas import EXPORTS
from nightledger.sources import delimited, upload_folders
from nightledger.sources.delimited import DelimitedSource
from nightledger.sources.health_xml import (
    HealthXmlSource,
    parse_exports,
    read_health_xml,
)
from nightledger.sources.record_folders import InvalidInputError
from tests import brute_force
from tests.builders import ARRIVAL_TIME, make_df, read_rows
from tests.compare import assert_same_rows
from tests.test_delimited import make_edge_case_uploads, make_upload
from tests.test_exports import EDGE_CASE_DOCUMENTS, make_record_xml

START, END = 1704146400, 1704142800


def make_export(export_id: int, text: str | None, **overrides) -> dict:
    defaults = {
        "export_id": export_id,
        "subject_id": 1,
        "received_at": ARRIVAL_TIME,
        "export_xml": text,
    }
    return defaults | overrides


def save(folder: Path, exports=(), files=()) -> str:
    uploads = [
        (row, "export", row["export_id"], "xml", row["export_xml"]) for row in exports
    ]
    uploads += [
        (row, row["record_type"], row["file_id"], "csv", row["file_text"])
        for row in files
    ]
    for row, name, upload_id, suffix, text in uploads:
        subject_dir = folder / "my uploads" / str(row["subject_id"])
        subject_dir.mkdir(parents=True, exist_ok=True)
        file_path = (
            subject_dir
            / f"{name}@{row['received_at']:%Y%m%dT%H%M%S.%f}@{upload_id}.{suffix}"
        )
        file_path.write_bytes((text or "").encode())
    return str(folder / "my uploads")


@pytest.fixture(params=["by Arrow", "by Spark"])
def opened(request, monkeypatch) -> None:
    if request.param == "by Spark":
        monkeypatch.setattr(upload_folders, "_is_within_reach", lambda path: False)


def test_files_and_tables_produce_same_records(spark, tmp_path, opened):
    large_xml = f"<a>{make_record_xml() * 12_000}</a>"
    documents = [
        *EDGE_CASE_DOCUMENTS,
        f"\N{BOM}{large_xml}\n",
        f"\N{BOM}{large_xml[:-1]}",
        f"{large_xml}>",
    ]
    exports = [
        make_export(n, text, subject_id=n % 2 - 1) for n, text in enumerate(documents)
    ]
    records = read_health_xml(spark, save(tmp_path, exports)).toArrow()
    assert_same_rows(
        records.drop_columns("path"), parse_exports(make_df(spark, exports, EXPORTS))
    )
    assert "outer" in records["record_type"].to_pylist()
    paths = [
        path.removeprefix("file:") for path in records["path"].drop_null().to_pylist()
    ]
    assert len(paths) == records["record_no"].null_count and all(
        Path(p).exists() for p in paths
    )


def test_data_source_supports_sql_queries(spark, tmp_path):
    folder = save(tmp_path, [make_export(5, f"<a>{make_record_xml()}</a>")])
    Path(folder, "1", "_hidden.xml").write_text(make_record_xml())
    spark.dataSource.register(HealthXmlSource)
    elements_df = (
        spark.read.format("health_xml").option("subject_id", 9).load(f"file:{folder}")
    )
    result_df = spark.sql(
        "SELECT export_id, subject_id, type FROM {elements}", elements=elements_df
    )
    assert result_df.collect() == [(5, 9, "T")]


def test_file_without_subject_id_fails_job(spark, tmp_path):
    (tmp_path / "export.xml").write_text(make_record_xml())
    with pytest.raises(Exception, match="not in a folder named by a subject id"):
        read_health_xml(spark, str(tmp_path)).collect()
    assert (
        read_health_xml(spark, f"{tmp_path}/*.xml", subject_id=4).first().subject_id
        == 4
    )


def test_block_splitting_preserves_lines_and_order(
    spark, tmp_path, opened, monkeypatch
):
    monkeypatch.setattr(delimited, "BLOCK_BYTES", 7)
    large_csv = "start;value;x\r\n" + "".join(
        f'{n};"a\r\n""{n}""";b,"\r\n' for n in range(5000)
    )
    files = [*make_edge_case_uploads(40), make_upload(999, large_csv)]
    lines_df = delimited.read_delimited(spark, folder := save(tmp_path, files=files))
    expected = [row for file in files for row in brute_force.file_samples(file)]
    actual = localize_time(lines_df).toArrow().sort_by("line_no").sort_by("file_id")
    actual = actual.drop_columns(
        ["line_no", "has_end", "received_at", "path", "wall_sec"]
    )
    assert [[*row.values()] for row in actual.to_pylist()] == [
        [*row.values()] for row in expected
    ]
    dialects_df = delimited.detect_dialects(delimited.read_headers(spark, folder))
    assert_same_rows(
        delimited.describe_dialects(dialects_df), map(brute_force.dialect, files)
    )


def read_blocks(
    text: str | None, block_bytes: int, chunk_bytes: int
) -> tuple[list[dict], int]:
    """Return the blocks that DelimitedSource emits for a file and the number of unread bytes."""
    content = (text or "").encode()
    metadata = upload_folders.describe_upload("/1/a.csv", ARRIVAL_TIME, None)
    chunks = (
        content[offset : offset + chunk_bytes]
        for offset in range(0, len(content), chunk_bytes)
    )
    batches = list(
        DelimitedSource({"block_bytes": block_bytes}).unpack(metadata, chunks)
    )
    return pa.concat_batches(batches).to_pylist(), sum(map(len, chunks))


@pytest.mark.parametrize("chunk_bytes", [1, 5, 1000])
def test_splits_on_line_boundaries_for_any_chunk_size(chunk_bytes):
    for file in make_edge_case_uploads(600)[14:]:
        delimiter_name, _, _, lines = brute_force.parse_delimited_file(
            file["file_text"]
        )
        blocks, _ = read_blocks(file["file_text"], 9, chunk_bytes)
        assert {block["delimiter"] for block in blocks} == {delimiter_name}
        if file["file_text"].startswith(("start,", "value;")):
            lines_per_block = (
                brute_force.parse_delimited_file(block["file_text"])[3]
                for block in blocks
            )
            assert [
                line for block_lines in lines_per_block for line in block_lines if line
            ] == list(filter(None, lines))


def test_reads_only_header_of_listed_or_rejected_files():
    body = "1,2,3\n" * 10_000
    (header,), listed_unread_bytes = read_blocks(f"a,b,c\n{body}", 0, 64)
    _, rejected_unread_bytes = read_blocks(f"a\n{body}", 9, 64)
    assert (
        header["file_text"] == "a,b,c"
        and min(listed_unread_bytes, rejected_unread_bytes) > len(body) - 64
    )


def expected_readings(exports: list[dict], files: list[dict]) -> list[tuple]:
    uploads = [(row["received_at"], "xml", row["export_id"], row) for row in exports]
    uploads += [(row["received_at"], "delimited", row["file_id"], row) for row in files]
    parsers = {"xml": brute_force.valid_records, "delimited": brute_force.file_samples}
    latest_by_key, counts_by_key = {}, Counter()
    for _, file_format, upload_id, file in sorted(
        uploads, key=lambda upload: upload[:3]
    ):
        for row in parsers[file_format](file):
            timestamps = row["timestamp_start"], row["timestamp_end"]
            start, end = (
                ts if ts is not None and 0 <= ts <= 4e9 else None for ts in timestamps
            )
            if start is not None:
                key = row["subject_id"], row["record_type"], start, end, row["source"]
                latest_by_key[key] = row["value"], file_format, upload_id
                counts_by_key[key] += 1
    return [
        (*key, *latest, counts_by_key[key]) for key, latest in latest_by_key.items()
    ]


def test_deduplicates_readings_across_both_formats(spark, small_data, tmp_path):
    def make_steps_xml(*values: object) -> str:
        return (
            "<a>"
            + "".join(make_record_xml(f'type="{STEPS}" value="{v}"') for v in values)
            + "</a>"
        )

    def make_csv(value: object, end: object = END) -> str:
        return f"start;end;value\n{START};{end};{value}"

    later_arrival = {"received_at": ARRIVAL_TIME + timedelta(microseconds=1)}
    exports = [
        *read_rows(small_data, "health_exports"),
        make_export(-1, make_steps_xml(1, ""), subject_id=-1),
        make_export(-2, make_steps_xml(2), subject_id=-1),
        make_export(-3, make_steps_xml(3), subject_id=-2),
        make_export(
            -4,
            make_steps_xml(4).replace('startDate="2024', 'startDate="1960'),
            subject_id=-3,
        ),
        make_export(
            -5,
            make_steps_xml(5).replace('endDate="2024', 'endDate="2999'),
            subject_id=-3,
        ),
    ]
    files = [
        *read_rows(small_data, "sample_files"),
        make_upload(10**9, make_csv(6), subject_id=-1),
        make_upload(-7, make_csv(7), subject_id=-2) | later_arrival,
        make_upload(-8, make_csv(8, end=""), subject_id=-3),
    ]
    folder = save(tmp_path, exports, files)
    output_path = f"{tmp_path}/out"
    readings_df = ingest_upload_folders(spark, folder, output_path)
    assert_same_rows(readings_df, expected_readings(exports, files))
    assert_same_rows(
        readings_df.where("subject_id < 0").select(
            "value", "format", "upload_id", "n_copies"
        ),
        [(None, "xml", -1, 4), ("7", "delimited", -7, 2), ("5", "xml", -5, 2)],
    )

    file_statuses = [("delimited", *brute_force.dialect(file)[:2]) for file in files]
    malformed_exports = (
        row for row in exports if brute_force.parse_record_elements(row) is None
    )
    file_statuses += [
        ("xml", row["export_id"], "ill_formed") for row in malformed_exports
    ]
    report_df = spark.read.json(f"{output_path}/reports/unreadable_files")
    expected_unreadable = [
        file_status for file_status in file_statuses if file_status[2] != "ok"
    ]
    assert_same_rows(
        report_df.select("format", "upload_id", "status"), expected_unreadable
    )


def test_rerun_overwrites_readings_unless_strict_validation_fails(spark, tmp_path):
    folder = save(tmp_path, [make_export(1, make_record_xml())])
    output_path = f"{tmp_path}/out"
    assert ingest_upload_folders(spark, folder, output_path, strict=True).count() == 1
    save(
        tmp_path,
        files=[
            make_upload(2, "no delimiter here"),
            make_upload(3, "start,end,value\n1,2,3"),
        ],
    )
    with pytest.raises(InvalidInputError, match="@2.csv.*no_delimiter"):
        ingest_upload_folders(spark, folder, output_path, strict=True)
    assert spark.read.parquet(f"{output_path}/readings.parquet").count() == 1
    assert ingest_upload_folders(spark, folder, output_path).count() == 2
    partition_dirs = {
        path.name
        for path in Path(output_path, "readings.parquet/status=valid").iterdir()
    }
    assert partition_dirs == {"record_type=T", f"record_type={STEPS}"}
