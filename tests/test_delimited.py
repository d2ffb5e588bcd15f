"""Tests for delimited file ingestion, using the standard library's CSV reader as the reference."""

import random
from pathlib import Path

import pytest

from nightledger.config import ENERGY, HEART_RATE, SIGNAL_TYPES, SLEEP, STEPS
from nightledger.operators.samples import localize_time
from nightledger.plans import daily as daily_jobs
from nightledger.plans.ingest import load_sample_files
from nightledger.queries import days, ingest, sql
from nightledger.queries.data_folder import get_table_path
from nightledger.sources.delimited import read_delimited
from tests import brute_force
from tests.builders import (
    ARRIVAL_TIME,
    at,
    day,
    with_sample_ids,
    read_rows,
    write_tables,
)
from tests.compare import assert_same_rows, connect

# Synthetic file contents, several of them intentionally malformed.
EDGE_CASE_TEXTS = [
    None,
    "",
    "\N{BOM}",
    "start,value\n1,2",
    "start|end|value\n1|2|3",
    "start,end,value",
    "\N{BOM}\r\n \n Start ;VALUE\t;Data Source\r\n5;  a ;b\r\n\r\n6\r\n7;;;surplus",
    'start,"a;b;c",value\n1,x,y',
    '"start,a,b";end;value\n1;2;"61,5"',
    '"my\nstart",value,"so""urce"\n1,"two\r\nlines ""quoted""",x\n2,"",',
    "weekend start,restart,end,end duration,vendor source,source,value\n1,2,3,4,5,6,7",
    'start\tvalue\tsource\n1\t5" tall\tb\n2\t"open"ed\tc\n3\t"never closed\n4\tx\ty',
    "start,end,duration,value\n-1,1,1,a\n4e9,4.1e9,1e999,b\n 0.9 ,nan, -5 ,c\n1e12,1,1,d",
    'start,value,remark\n1,2,"' + 'long, ""long""\n' * 5000 + '"\n3,4,' + "," * 5000,
]


def make_upload(
    file_id: int, text: str | None, record_type: str = STEPS, subject_id: int = 1
) -> dict:
    return {
        "file_id": file_id,
        "subject_id": subject_id,
        "record_type": record_type,
        "received_at": ARRIVAL_TIME,
        "file_text": text,
    }


def make_edge_case_uploads(n_fuzzed: int) -> list[dict]:
    rng = random.Random(3)
    tokens = [*'1,,;\t"\n\r é', "25", '""', "\r\n", "start", "value"]
    fuzzed_texts = [
        rng.choice(["", "start,value,source\n", "value;start;end\r\n1;"])
        + "".join(rng.choices(tokens, k=60))
        for _ in range(n_fuzzed)
    ]
    return [
        make_upload(i, text) for i, text in enumerate(EDGE_CASE_TEXTS + fuzzed_texts)
    ]


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory) -> str:
    return write_tables(
        str(tmp_path_factory.mktemp("files")), sample_files=make_edge_case_uploads(600)
    )


@pytest.fixture(params=["odd_data", "small_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_detected_dialects_match_reference(spark, data):
    expected = map(brute_force.dialect, read_rows(data, "sample_files"))
    assert_same_rows(ingest.sample_file_dialects(spark, data), expected)


def test_parsed_samples_match_reference(spark, data):
    files = read_rows(data, "sample_files")
    expected = [
        row.values() for file in files for row in brute_force.file_samples(file)
    ]
    assert_same_rows(ingest.load_sample_files(spark, data), expected)


def test_rejected_files_are_reported(spark, odd_data, folder):
    load_sample_files(spark, get_table_path(odd_data, "sample_files"), folder)
    report_df = spark.read.json(f"{folder}/reports/rejected_files").select(
        "file_id", "status"
    )
    status_rows = [
        brute_force.dialect(file)[:2] for file in read_rows(odd_data, "sample_files")
    ]
    assert_same_rows(report_df, [row for row in status_rows if row[1] != "ok"])


def test_daily_table_uses_latest_file_per_record_type(spark, small_data, tmp_path):
    accepted_files = filter(
        brute_force.is_accepted, read_rows(small_data, "sample_files")
    )
    sorted_files = sorted(
        accepted_files, key=lambda file: (file["received_at"], file["file_id"])
    )
    latest_files = {
        (file["subject_id"], file["record_type"]): file for file in sorted_files
    }
    samples_by_query = {"sleep_nights": [], "sleep_nights_by_duration": []}
    for subject_id in {subject_id for subject_id, _ in latest_files}:
        if all(
            (subject_id, record_type) in latest_files for record_type in SIGNAL_TYPES
        ):
            has_end = (
                "end"
                in brute_force.parse_delimited_file(
                    latest_files[subject_id, SLEEP]["file_text"]
                )[2]
            )
            for record_type in SIGNAL_TYPES:
                query_name = "sleep_nights" if has_end else "sleep_nights_by_duration"
                samples_by_query[query_name] += brute_force.file_samples(
                    latest_files[subject_id, record_type]
                )

    expected = []
    for query_name, rows in samples_by_query.items():
        (tmp_path / query_name).mkdir()
        conn = connect(
            write_tables(
                f"{tmp_path}/{query_name}", health_samples=with_sample_ids(rows)
            )
        )
        conn.execute(f"CREATE TABLE nights AS {sql.build_statement(query_name)}")
        daily_sql = sql.build_statement("build_daily_table").replace(
            "FROM sleep_nights\n", "FROM nights\n"
        )
        assert (daily_rows := conn.execute(daily_sql).fetchall())
        expected += daily_rows
    assert_same_rows(days.daily_table_from_files(spark, small_data), expected)


FILES_BY_RECORD_TYPE = {
    SLEEP: f"start;duration;value\n{at(0, 22)};9000;Asleep\n{at(0, 22)};9000;Asleep",
    HEART_RATE: "start\tend\tvalue\n" + f"{at(0, 23)}\t\t55\n" * 3,
    STEPS: f"start,value,source\n{at(0, 18)},7,B watch\n{at(0, 9)},5,A watch",
    ENERGY: f"start,unit,value\n{at(0, 9)},kcal,300",
}
EXPECTED_DAILY_ROW = (day(0), 40.0, 300.0, 55.0, 7.0, 300.0, 0.0, 0.0, 0, 1, 0, 1)


def test_subjects_with_incomplete_file_sets_are_reported(spark, folder):
    uploads_by_subject = {
        1: [*FILES_BY_RECORD_TYPE.items(), (STEPS, "a newer file that is rejected")],
        2: [*FILES_BY_RECORD_TYPE.items(), (ENERGY, "start,unit,value")],
        3: [
            (SLEEP, FILES_BY_RECORD_TYPE[SLEEP]),
            (ENERGY, FILES_BY_RECORD_TYPE[ENERGY]),
            (STEPS, None),
        ],
    }
    files = [
        make_upload(10 * subject_id + i, text, record_type, subject_id)
        for subject_id, uploads in uploads_by_subject.items()
        for i, (record_type, text) in enumerate(uploads)
    ]
    table_path = get_table_path(
        write_tables(folder, sample_files=files), "sample_files"
    )
    assert_same_rows(
        daily_jobs.daily_table_from_files(spark, table_path, folder),
        [(1, *EXPECTED_DAILY_ROW)],
    )
    report_df = spark.read.json(f"{folder}/reports/incomplete_subjects")
    expected_problems = [(3, HEART_RATE, "missing"), (3, STEPS, "rejected")]
    assert_same_rows(
        report_df.select("subject_id", "record_type", "problem"), expected_problems
    )
    assert_same_rows(ingest.incomplete_file_sets(spark, folder), expected_problems)


def test_samples_from_folders_match_reference(spark, small_data, tmp_path):
    expected = []
    for file in read_rows(small_data, "sample_files"):
        path = Path(tmp_path, str(file["file_id"]), str(file["subject_id"]))
        path.mkdir(parents=True)
        (path / f"{file['record_type']}.csv").write_bytes(
            (file["file_text"] or "").encode()
        )
        expected += [list(row.values())[1:] for row in brute_force.file_samples(file)]
    samples_df = localize_time(
        read_delimited(spark, str(tmp_path)).drop("received_at", "path")
    )
    assert_same_rows(
        samples_df.drop("file_id", "line_no", "has_end", "wall_sec"), expected
    )


def test_builds_daily_table_from_folders(spark, tmp_path):
    for record_type, text in FILES_BY_RECORD_TYPE.items():
        path = Path(tmp_path, "in", "42", f"{record_type}.csv")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    inferred_subject_df = daily_jobs.daily_table_from_folders(
        spark, input_dir, output_dir
    )
    assert_same_rows(inferred_subject_df, [(42, *EXPECTED_DAILY_ROW)])
    explicit_subject_df = daily_jobs.daily_table_from_folders(
        spark, input_dir, output_dir, subject_id=7
    )
    assert_same_rows(explicit_subject_df, [(7, *EXPECTED_DAILY_ROW)])
