"""Tests for XML export ingestion, using the standard library's tree parser as the reference."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from nightledger.operators.exports import MERGED_RECORDS
from nightledger.plans.ingest import (
    extract_export_files,
    extract_exports,
    merge_exports,
)
from nightledger.queries import days, ingest
from nightledger.queries.data_folder import get_table_path
from nightledger.schemas import EXPORTS
from nightledger.sources.health_xml import parse_exports
from nightledger.sources.record_folders import read_records, write_records
from tests import brute_force
from tests.builders import (
    ARRIVAL_TIME,
    make_df,
    with_sample_ids,
    read_rows,
    write_tables,
)
from tests.compare import assert_same_rows, run_reference_sql

DATE_ATTRIBUTES = (
    'startDate="2024-01-01 23:00:00 +0100" endDate="2024-01-01 21:00:00 +00:00"'
)


def make_record_xml(attributes: str = 'type="T"') -> str:
    return f"<Record {attributes} {DATE_ATTRIBUTES}/>"


# Synthetic documents, several of them intentionally malformed.
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    " ",
    "<HealthData/>",
    make_record_xml(),
    f"<a>{make_record_xml()}",
    f"<a>{make_record_xml()}</a><b/>",
    f"<a>{make_record_xml()}{make_record_xml()}</a>",
    f"<a><!-- {make_record_xml()} --><![CDATA[{make_record_xml()}]]><record type='T' {DATE_ATTRIBUTES}/></a>",
    f"<a><b><c><Record type='outer' {DATE_ATTRIBUTES}>{make_record_xml()}<m value='9'/></Record></c></b></a>",
    '<!DOCTYPE a [<!ENTITY w "Watch"><!ATTLIST Record x CDATA #REQUIRED>]><a>'
    + make_record_xml('type="T" sourceName="&w; &amp; &#x1F319;"')
    + "</a>",
    "<a>" * 5000 + make_record_xml('type="Deep"') + "</a>" * 5000,
    "<a>" + make_record_xml('type="T" value="&undefined;"') + "</a>",
    '\N{BOM}<?xml version="1.0" encoding="ISO-8859-1"?>'
    + make_record_xml('type="T" unit="µg"'),
    '<a><Record/><Record type="T" startDate="2024-02-30 00:00:00 +0100"/>'
    + make_record_xml('type=""')
    + "</a>",
    "<a>"
    + "".join(
        make_record_xml(
            f"type='{text}' value='{text}' sourceName='{text}' device='{text}'"
        )
        for text in [
            " padded ",
            "&#9;64&#10;",
            "a&#13;&#10;b",
            "a&#13;b",
            "cr&#13;",
            '"',
            '""',
            '\\", \\',
            "../up",
            "_other",
            "__HIVE_DEFAULT_PARTITION__",
            "007",
            "null",
            "#hash",
            "Spánek 🌙",
            "x" * 5000,
        ]
    )
    + "</a>",
    "<a>"
    + "".join(make_record_xml(f'type="T" value="{i}" unit="ř"') for i in range(25_000))
    + "</a>",
]


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory) -> str:
    exports = [
        {
            "export_id": i,
            "subject_id": i % 2,
            "received_at": ARRIVAL_TIME,
            "export_xml": text,
        }
        for i, text in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    return write_tables(str(tmp_path_factory.mktemp("exports")), health_exports=exports)


@pytest.fixture(params=["odd_data", "small_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def expected_samples(data_dir: str) -> list:
    exports = read_rows(data_dir, "health_exports")
    return [
        row.values() for export in exports for row in brute_force.valid_records(export)
    ]


def expected_merge(exports: list[dict]) -> list[tuple]:
    latest_by_key = {}
    export_ids_by_key = defaultdict(set)
    for export in sorted(exports, key=lambda e: (e["received_at"], e["export_id"])):
        for row in brute_force.valid_records(export):
            timestamps = row["timestamp_start"], row["timestamp_end"]
            key = (
                row["subject_id"],
                row["record_type"],
                *timestamps,
                row["source"] or "",
            )
            latest_by_key[key] = (
                row["value"],
                row["unit"],
                row["device"],
                row["export_id"],
            )
            export_ids_by_key[key].add(row["export_id"])
    return [
        (*key, *latest_by_key[key], len(export_ids_by_key[key]))
        for key in latest_by_key
    ]


def test_extracted_records_round_trip_through_csv(spark, data):
    assert_same_rows(ingest.extract_health_exports(spark, data), expected_samples(data))


def test_inventory_includes_every_export(spark, data):
    expected = []
    for export in read_rows(data, "health_exports"):
        elements, valid_rows = brute_force.parse_record_elements(
            export
        ), brute_force.valid_records(export)
        start_times = [row["timestamp_start"] for row in valid_rows]
        n_types = len({row["record_type"] for row in valid_rows})
        counts = len(valid_rows), len(elements or []) - len(valid_rows), n_types
        time_range = min(start_times, default=None), max(start_times, default=None)
        expected.append(
            (
                export["export_id"],
                export["subject_id"],
                elements is not None,
                *counts,
                *time_range,
            )
        )
    assert_same_rows(ingest.export_inventory(spark, data), expected)


def test_merge_keeps_latest_version_of_each_record(spark, data):
    expected = expected_merge(read_rows(data, "health_exports"))
    assert_same_rows(ingest.merge_repeated_exports(spark, data), expected)


def test_rejected_records_match_reference(spark, data):
    expected = []
    for export in read_rows(data, "health_exports"):
        elements = brute_force.parse_record_elements(export)
        empty_status = "ill_formed" if elements is None else "no_records"
        errors = [] if elements else [(None, None, empty_status)]
        for record_no, element in enumerate(elements or [], 1):
            if not element.get("type"):
                errors.append((record_no, None, "no_type"))
            elif None in (
                brute_force.parse_epoch_seconds(element.get(f"{prefix}Date"))
                for prefix in ("start", "end")
            ):
                errors.append((record_no, element["type"], "bad_date"))
        expected += [
            (export["export_id"], export["subject_id"], *error) for error in errors
        ]
    assert_same_rows(ingest.set_aside_records(spark, data), expected)


def test_daily_table_from_merged_exports_matches_reference(spark, small_data, folder):
    merged_rows = expected_merge(read_rows(small_data, "health_exports"))
    samples = [dict(zip(MERGED_RECORDS.names, row)) for row in merged_rows]
    samples.sort(key=lambda row: (row["timestamp_start"], row["source"]))
    expected = run_reference_sql(
        "build_daily_table",
        write_tables(folder, health_samples=with_sample_ids(samples)),
    )
    assert_same_rows(days.daily_table_from_merged_exports(spark, small_data), expected)


def test_parser_blocks_xxe_and_entity_expansion_attacks(spark, tmp_path):
    (tmp_path / "other.xml").write_text(make_record_xml('type="Leaked"'))
    xxe_doctype = f'<!DOCTYPE a [<!ENTITY x SYSTEM "file://{tmp_path}/other.xml">]>'
    nested_entities = "".join(
        f"<!ENTITY x{i + 1} '" + f"&x{i};" * 10 + "'>" for i in range(12)
    )
    xml_bomb = f'<!DOCTYPE a [<!ENTITY x0 "x">{nested_entities}]><a>&x12;</a>'
    texts = [f"{xxe_doctype}<a>&x;{make_record_xml()}</a>", xml_bomb]
    records_df = parse_exports(
        make_df(spark, ({"export_xml": text} for text in texts), EXPORTS)
    )
    expected = [("valid", "T"), ("ill_formed", None)]
    assert_same_rows(records_df.select("status", "record_type"), expected)


def test_merge_is_idempotent_and_order_independent(spark, folder):
    exports = [
        {
            "export_id": i,
            "subject_id": 1,
            "received_at": ARRIVAL_TIME - timedelta(days=i),
            "export_xml": "<a>"
            + make_record_xml(f'type="T" value="{i}"')
            + make_record_xml(f'type="T{i}"')
            + "</a>",
        }
        for i in range(3)
    ]
    for batch in ([1], [0, 1], [2], [2, 0]):
        merged_df = merge_exports(
            make_df(spark, [exports[i] for i in batch], EXPORTS), folder
        )
    assert_same_rows(merged_df, expected_merge(exports))


def test_rerun_overwrites_records_and_preserves_other_files(
    spark, odd_data, tiny_data, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    extract_exports(spark, get_table_path(odd_data, "health_exports"), str(tmp_path))
    rejected_by_status = (
        read_records(spark, str(tmp_path)).where("status != 'valid'").groupBy("status")
    )
    assert dict(rejected_by_status.count().collect()) == {
        "ill_formed": 6,
        "no_records": 2,
        "no_type": 2,
        "bad_date": 1,
    }

    samples_df = extract_exports(
        spark, get_table_path(tiny_data, "health_exports"), str(tmp_path)
    )
    assert_same_rows(samples_df, expected_samples(tiny_data))
    partition_names = {
        path.name for path in (tmp_path / "records/status=valid").iterdir()
    }
    assert partition_names == {
        f"record_type={row.record_type}" for row in samples_df.collect()
    }
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_samples_from_export_folders_match_reference(spark, small_data, tmp_path):
    expected = []
    for export in read_rows(small_data, "health_exports"):
        if brute_force.parse_record_elements(export) is not None:
            path = Path(
                tmp_path, "in", str(export["subject_id"]), f"{export['export_id']}.xml"
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(export["export_xml"], encoding="utf-8")
            expected += [
                list(row.values())[1:] for row in brute_force.valid_records(export)
            ]
    samples_df = extract_export_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(samples_df.drop("export_id"), expected)


def test_malformed_files_are_rejected_like_malformed_rows(spark, tmp_path):
    document = f"<a>{make_record_xml() * 12_000}</a>"
    well_formed = [
        document,
        f"{document}\n",
        f"\N{BOM}{document}",
        f"\N{BOM}{document}\n",
    ]
    malformed = [
        document[:-1],
        document[:-4],
        document[:-20],
        f"\N{BOM}{document[:-1]}",
    ]
    malformed += [f"{document}<b/>", f"{document}>"]
    for subject_id, text in enumerate(well_formed + malformed):
        Path(tmp_path, "in", str(subject_id)).mkdir(parents=True)
        Path(tmp_path, "in", str(subject_id), "export.xml").write_text(
            text, encoding="utf-8"
        )
    extract_export_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    counts_df = (
        read_records(spark, f"{tmp_path}/out").groupBy("subject_id", "status").count()
    )
    expected = [("valid", 12_000)] * len(well_formed) + [("ill_formed", 1)] * len(
        malformed
    )
    assert [row[1:] for row in sorted(counts_df.collect())] == expected


def test_large_export_records_are_numbered_sequentially_and_dropped_if_truncated(spark):
    document = f"<a>{make_record_xml() * 40_000}</a>"
    exports_df = make_df(
        spark, [{"export_xml": document}, {"export_xml": document[:-1]}], EXPORTS
    )
    records_df = parse_exports(exports_df)
    expected = [("ill_formed", None), *(("valid", n) for n in range(1, 40_001))]
    assert_same_rows(records_df.select("status", "record_no"), expected)


def test_writes_one_single_file_partition_per_record_type(spark, tmp_path):
    record_types = [
        "Heart Rate",
        "Heart+Rate",
        "Spánek",
        "Sp~C3~A1nek",
        "../*",
        "_other",
        "007",
        "7",
    ]
    record_types += ["x" * 300, "x" * 301, "ž" * 100]
    text = (
        "<a>"
        + "".join(make_record_xml(f'type="{name}"') for name in record_types)
        + "</a>"
    )
    exports_df = make_df(spark, [{"export_xml": text}] * 8, EXPORTS).repartition(8)
    write_records(parse_exports(exports_df), str(tmp_path))
    partition_dirs = list((tmp_path / "records/status=valid").iterdir())
    assert [len(list(path.glob("part-*"))) for path in partition_dirs] == [1] * len(
        record_types
    )
    selected_by_type = read_records(
        spark, str(tmp_path), record_types=record_types[1:]
    ).groupBy("record_type")
    assert dict(selected_by_type.count().collect()) == dict.fromkeys(
        record_types[1:], 8
    )
