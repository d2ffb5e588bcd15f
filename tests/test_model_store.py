"""Tests for saving, loading and corruption recovery in the model store."""

import struct
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightledger.plans import serving, training
from nightledger.queries.data_folder import get_table_path
from nightledger.schemas import BUNDLES
from nightledger.sources import partitioned
from nightledger.sources.model_store import (
    load_bundles,
    open_models,
    publish_bundles,
    save_bundles,
)
from tests.builders import (
    ARRIVAL_TIME,
    make_bundle,
    append_table_file,
    make_df,
    make_learnable_history,
    write_tables,
)
from tests.stops import list_data_files

CORRUPT_CONTENT = "damaged on purpose for this test"
SUBJECT_IDS = range(12)


def read_bundle_ids(spark, folder: str) -> dict[int, int]:
    return dict(load_bundles(spark, folder).select("subject_id", "bundle_id").collect())


def make_bundles_df(spark):
    return make_df(spark, [make_bundle(n, subject_id=n) for n in SUBJECT_IDS], BUNDLES)


@pytest.fixture
def store(spark, folder, monkeypatch) -> str:
    """Create a multi-partition model store where each bundle ID equals its subject ID."""
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "BUCKET_BYTES", 40_000)
        publish_bundles(make_bundles_df(spark), f"{folder}/my models")
    return f"{folder}/my models"


def corrupt_subject_file(store: str, subject_id: int) -> tuple[Path, set[int]]:
    for file in list_data_files(store, "bundles"):
        if subject_id in (
            affected_ids := set(pq.read_table(file)["subject_id"].to_pylist())
        ):
            file.write_text(CORRUPT_CONTENT)
            assert 0 < len(affected_ids) < len(SUBJECT_IDS)
            return file, affected_ids


def test_publish_is_idempotent_and_keeps_latest_bundle_regardless_of_order(
    spark, folder
):
    first_batch = [
        make_bundle(1, saved_at=ARRIVAL_TIME + timedelta(seconds=1)),
        make_bundle(5, subject_id=2),
    ]
    second_batch = [
        make_bundle(9),
        make_bundle(6, subject_id=2, model=None),
        make_bundle(7, subject_id=3),
    ]
    for bundles in (first_batch, second_batch):
        publish_bundles(make_df(spark, bundles, BUNDLES), folder)
    assert read_bundle_ids(spark, folder) == {1: 1, 2: 6, 3: 7}
    files_before = sorted(Path(folder).rglob("*"))
    publish_bundles(make_df(spark, first_batch + second_batch, BUNDLES), folder)
    assert sorted(Path(folder).rglob("*")) == files_before


def test_save_overwrites_one_partition_without_affecting_loaded_models(spark, store):
    files_before = list_data_files(store, "bundles")
    loaded_df = load_bundles(spark, store)
    save_bundles(make_df(spark, [make_bundle(99, subject_id=3)], BUNDLES), store)
    assert (
        len(files_before - list_data_files(store, "bundles")) == 1 < len(files_before)
    )
    assert read_bundle_ids(spark, store) == {n: n for n in SUBJECT_IDS} | {3: 99}
    assert sorted(row.bundle_id for row in loaded_df.collect()) == list(SUBJECT_IDS)


def test_healthy_store_loads_in_one_spark_job(spark, store):
    spark.sparkContext.setJobGroup(store, "loading")
    open_models(spark, store)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(store)) == 1


def test_missing_or_fully_corrupt_store_returns_no_models(spark, store):
    assert read_bundle_ids(spark, f"{store}/nowhere") == {}
    for file in list_data_files(store, "bundles"):
        file.write_text(CORRUPT_CONTENT)
    assert read_bundle_ids(spark, store) == {}


def test_store_recovers_from_corrupt_commit_marker_without_data_loss(spark, store):
    marker = max(Path(store, "_commits").glob("*.json"))
    marker.write_text(CORRUPT_CONTENT)
    assert open_models(spark, store).damaged == [str(marker)]
    assert read_bundle_ids(spark, store) == {n: n for n in SUBJECT_IDS}
    publish_bundles(make_bundles_df(spark), store)
    assert open_models(spark, store).damaged == []


def test_load_skips_corrupt_file_and_publish_repairs_store(spark, store):
    file, affected_ids = corrupt_subject_file(store, 3)
    assert (
        read_bundle_ids(spark, store).keys() == set(SUBJECT_IDS) - affected_ids
        and file.exists()
    )
    publish_bundles(make_bundles_df(spark), store)
    assert read_bundle_ids(spark, store) == {n: n for n in SUBJECT_IDS}
    assert open_models(spark, store).damaged == []
    assert [path.read_text() for path in list_data_files(store, "_damaged")] == [
        CORRUPT_CONTENT
    ]


@pytest.mark.parametrize("kind", ["store", "plain table"])
def test_detects_silent_corruption_in_readable_file(spark, folder, kind):
    original_value = 0.4123456789
    corrupt_value = 0.6987654321
    models_path = f"{folder}/models"
    bundles_df = make_df(
        spark, [make_bundle(1, threshold=original_value)], BUNDLES
    ).coalesce(1)
    if kind == "store":
        publish_bundles(bundles_df, models_path)
    else:
        bundles_df.write.parquet(models_path)
    for file in list_data_files(models_path):
        # Simulate corruption on an object store, where files have no sidecar checksum.
        packed_values = (
            struct.pack("<d", value) for value in (original_value, corrupt_value)
        )
        file.write_bytes(file.read_bytes().replace(*packed_values, 1))
        file.with_name(f".{file.name}.crc").unlink()
    loaded_df, corrupt_files = open_models(spark, models_path)
    assert loaded_df.select("threshold").collect() == [] and len(corrupt_files) == 1
    publish_bundles(bundles_df, models_path)
    assert load_bundles(spark, models_path).select("threshold").collect() == [
        (original_value,)
    ]


def test_scrub_quarantines_corrupt_file_once(spark, store):
    file, affected_ids = corrupt_subject_file(store, 3)
    ((quarantined_path,),) = serving.scrub_models(spark, store).collect()
    assert (
        Path(quarantined_path).name == file.name
        and serving.scrub_models(spark, store).isEmpty()
    )
    assert spark.read.parquet(f"{store}/bundles").count() == len(SUBJECT_IDS) - len(
        affected_ids
    )


def test_retraining_replaces_only_corrupt_models(spark, store, folder):
    file, affected_ids = corrupt_subject_file(store, 3)
    write_tables(
        folder,
        daily_history=[
            row for n in SUBJECT_IDS for row in make_learnable_history(n, 130)
        ],
    )
    outcomes_df = training.retrain_stale_models(
        spark, get_table_path(folder, "daily_history"), store, folder
    )
    assert {
        row.subject_id: (row.reason, row.outcome) for row in outcomes_df.collect()
    } == {
        n: ("missing", "retrained") if n in affected_ids else ("fresh", "kept")
        for n in SUBJECT_IDS
    }
    bundle_ids = read_bundle_ids(spark, store)
    assert (
        bundle_ids.keys() == set(SUBJECT_IDS)
        and {n for n in SUBJECT_IDS if bundle_ids[n] != n} == affected_ids
    )
    assert (
        Path(folder, "reports/damaged_models/files.txt").read_text() == f"file:{file}\n"
    )
    assert open_models(spark, store).damaged == []


def test_non_corruption_error_does_not_quarantine_or_commit(spark, store):
    for file in list_data_files(store, "bundles"):
        pq.write_table(
            pa.table({"bundle_id": ["not a number"]}), file.with_name("part-x.parquet")
        )
    files_before = list_data_files(store)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        save_bundles(make_df(spark, [make_bundle(99)], BUNDLES), store)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        serving.scrub_models(spark, store)
    assert list_data_files(store) == files_before


def test_corrupt_files_in_plain_table_are_skipped_and_reported(spark, folder):
    data_dir = f"{folder}/with a space"
    for rows in (
        [make_bundle(0, subject_id=0)],
        [make_bundle(1)],
        [make_bundle(2, subject_id=2)],
        [],
    ):
        table_path = append_table_file(data_dir, "model_bundles", rows)
    Path(table_path, "part-1.parquet").write_text(CORRUPT_CONTENT)
    # Leave this file's footer intact so that it fails only when its pages are decoded.
    corrupt_page_file = Path(table_path, "part-2.parquet")
    corrupt_page_file.write_bytes(
        b"PAR1" + bytes(40) + corrupt_page_file.read_bytes()[44:]
    )
    assert load_bundles(spark, table_path, folder).select("bundle_id").collect() == [
        (0,)
    ]
    reported_files = (
        Path(folder, "reports/damaged_models/files.txt").read_text().splitlines()
    )
    assert [Path(file).name for file in reported_files] == [
        "part-1.parquet",
        "part-2.parquet",
    ]
    save_bundles(make_df(spark, [make_bundle(9)], BUNDLES), table_path)
    assert (
        read_bundle_ids(spark, table_path) == {0: 0, 1: 9}
        and corrupt_page_file.exists()
    )


def test_unreachable_store_raises_instead_of_returning_no_models(spark):
    with pytest.raises(Exception, match="No FileSystem for scheme"):
        open_models(spark, "unknown://bucket/models")
