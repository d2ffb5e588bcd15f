"""Catalog publishing and strict mode for export extraction."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightledger.plans import daily
from nightledger.plans.ingest import extract_exports
from nightledger.queries.data_folder import get_table_path
from nightledger.schemas import EXPORTS
from nightledger.sources import health_xml
from nightledger.sources.location import MissingInputError
from nightledger.sources.record_folders import (
    InvalidInputError,
    read_published,
    read_records,
    write_records,
)
from tests.builders import make_df, write_tables
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, crash_after_renames
from tests.test_exports import EDGE_CASE_DOCUMENTS, expected_samples, make_record_xml
from tests.test_plan_shapes import explain_plan
from tests.test_upload_folders import make_export


@pytest.fixture
def table() -> str:
    return f"records_{uuid.uuid4().hex}"


def write_exports(folder: str, *documents: str | None) -> str:
    rows = [make_export(export_id, text) for export_id, text in enumerate(documents)]
    return get_table_path(write_tables(folder, health_exports=rows), "health_exports")


def test_rerun_updates_table_location_and_keeps_old_files(
    spark, tiny_data, folder, table
):
    output = f"{folder}/it's out"
    first_run = extract_exports(
        spark, write_exports(folder, *EDGE_CASE_DOCUMENTS), output, table=table
    )
    assert_same_rows(first_run, expected_samples(folder))

    def rerun():
        return extract_exports(
            spark, get_table_path(tiny_data, "health_exports"), output, table=table
        )

    assert not crash_after_renames(0, rerun)
    published = health_xml.valid_records(read_published(spark.newSession(), table))
    assert_same_rows(published.select(first_run.columns), expected_samples(tiny_data))
    assert_same_rows(first_run, expected_samples(folder))
    filtered_by_type = read_published(spark, table, ["T"])
    assert "PartitionFilters: [isnotnull(record_type" in explain_plan(filtered_by_type)


def test_crash_before_catalog_update_leaves_table_unchanged(
    spark, folder, table, monkeypatch
):
    assert extract_exports(
        spark, write_exports(folder), folder, "parquet", table
    ).isEmpty()
    extract_exports(
        spark,
        write_exports(folder, make_record_xml('type="Old"')),
        folder,
        "parquet",
        table,
    )
    original_sql = SparkSession.sql

    def crash_on_alter(session, statement, *args):
        if statement.startswith("ALTER"):
            raise SimulatedCrash
        return original_sql(session, statement, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SparkSession, "sql", crash_on_alter)
        extract_exports(
            spark,
            write_exports(folder, make_record_xml('type="New"')),
            folder,
            "parquet",
            table,
        )
    assert spark.sql(f"SELECT record_type FROM {table}").collect() == [("Old",)]


def test_builds_daily_table_from_catalog(spark, tiny_data, folder, table):
    with pytest.raises(MissingInputError, match=table):
        daily.daily_table_from_catalog(spark, table, folder)
    for table_name in (None, table):
        extract_exports(
            spark, get_table_path(tiny_data, "health_exports"), folder, table=table_name
        )
    expected = daily.daily_table_from_records(
        spark, folder, f"{folder}/by_path"
    ).collect()
    assert expected
    assert_same_rows(daily.daily_table_from_catalog(spark, table, folder), expected)


def test_does_not_overwrite_unrelated_table(spark, folder, table):
    spark.range(3).write.option("path", f"{folder}/theirs").saveAsTable(table)
    with pytest.raises(ValueError, match="another origin"):
        extract_exports(
            spark,
            write_exports(folder, make_record_xml()),
            f"{folder}/out",
            table=table,
        )
    assert spark.table(table).count() == 3 and not Path(folder, "out").exists()


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        (
            f"<a>{make_record_xml()}{make_record_xml('')}{make_record_xml('')}</a>",
            '2 faults.*"record_no":2,.*no_type',
        ),
        (
            make_record_xml().replace("01-01", "02-30"),
            '1 faults.*"export_id":1.*bad_date',
        ),
        (f"<a>{make_record_xml()}", "ill_formed"),
    ],
)
def test_strict_mode_rejects_invalid_input_and_keeps_existing_output(
    spark, folder, text, fault
):
    assert extract_exports(spark, write_exports(folder), folder, strict=True).isEmpty()
    extract_exports(
        spark,
        write_exports(folder, make_record_xml('type="Old"'), "<a/>"),
        folder,
        strict=True,
    )
    with pytest.raises(InvalidInputError, match=fault):
        extract_exports(
            spark, write_exports(folder, make_record_xml(), text), folder, strict=True
        )
    assert {row.record_type for row in read_records(spark, folder).collect()} == {
        "Old",
        None,
    }


def test_strict_mode_parses_each_export_once(spark, folder):
    n_parsed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_parsed.add(len(batch))
            yield batch

    exports = make_df(
        spark, [make_export(n, make_record_xml()) for n in range(5)], EXPORTS
    )
    records = health_xml.parse_exports(exports.mapInArrow(count_rows, EXPORTS))
    assert (
        write_records(records, folder, refuse=health_xml.ERROR_STATUSES).count()
        == n_parsed.value
        == 5
    )
