"""Tests for partitioned tables, commit markers and overwrites, with a crash injected at each step."""

from itertools import count
from pathlib import Path

import pytest

from nightledger.schemas import INT, STRING, struct
from nightledger.sources import partitioned
from nightledger.sources.journal import CommitLog
from nightledger.sources.partitioned import Table, TableFolder, open_for_update
from nightledger.sources.tables import read_table, write_table
from tests.builders import make_df_from_tuples
from tests.stops import list_data_files, crash_after_renames

PAIRS = Table("pairs", struct(key=INT, text=STRING), key="key")
INITIAL_PAIRS = {key: f"text {key}" for key in range(40)}


def make_pairs_df(spark, pairs: dict):
    return make_df_from_tuples(spark, pairs.items(), "key INT, text STRING").coalesce(1)


def upsert(store: TableFolder, pairs: dict[int, str | None]) -> None:
    df = make_pairs_df(store.spark, pairs)
    store.upsert(PAIRS, df.select("key"), df.where("text IS DISTINCT FROM 'gone'"))


def save(spark, folder: str, pairs: dict[int, str | None], **metadata) -> None:
    upsert(store := open_for_update(spark, folder), pairs)
    store.commit(**metadata)


def as_dict(rows) -> dict:
    rows = rows.select("key", "text").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def read_committed_pairs(spark, folder: str) -> dict:
    return as_dict(TableFolder(spark, folder).read(PAIRS))


def save_bucketed_pairs(spark, folder: str, monkeypatch) -> None:
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "BUCKET_BYTES", 400)
        save(spark, folder, INITIAL_PAIRS)


@pytest.mark.parametrize("is_cut", [False, True])
def test_upsert_updates_and_deletes_existing_rows(spark, folder, monkeypatch, is_cut):
    expected = dict(INITIAL_PAIRS) if is_cut else {}
    if is_cut:
        save_bucketed_pairs(spark, folder, monkeypatch)
    assert read_committed_pairs(spark, folder) == expected
    tombstones = dict.fromkeys(INITIAL_PAIRS, "gone")
    for changes in {1: "a", 2: "b"}, {1: "gone", 3: None}, tombstones, {1: "c"}, {}:
        save(spark, folder, changes)
        expected = {
            key: text for key, text in (expected | changes).items() if text != "gone"
        }
        assert read_committed_pairs(spark, folder) == expected
    assert as_dict(spark.read.parquet(f"{folder}/pairs")) == expected


def test_upsert_reads_and_overwrites_only_affected_partition(
    spark, folder, monkeypatch
):
    save_bucketed_pairs(spark, folder, monkeypatch)
    files_before = list_data_files(folder, "pairs")
    update_df = make_pairs_df(spark, {7: "new"})
    assert (
        len(files_before) > 3
        and len(TableFolder(spark, folder).read(PAIRS, update_df).inputFiles()) == 1
    )
    save(spark, folder, {7: "new"})
    (replaced_file,) = files_before - list_data_files(folder, "pairs")
    assert [file.name for file in list_data_files(folder, "_replaced")] == [
        replaced_file.name
    ]
    assert read_committed_pairs(spark, folder) == INITIAL_PAIRS | {7: "new"}


def test_upsert_rejects_rows_outside_target_partitions(spark, folder, monkeypatch):
    save_bucketed_pairs(spark, folder, monkeypatch)
    store = open_for_update(spark, folder)
    df = make_pairs_df(spark, dict.fromkeys(range(9), "new"))
    with pytest.raises(ValueError, match="untouched"):
        store.upsert(PAIRS, df.where("key = 7").select("key"), df)
    store.commit()
    assert read_committed_pairs(spark, folder) == INITIAL_PAIRS


def test_bucket_count_scales_with_table_size(spark, folder, monkeypatch):
    monkeypatch.setattr(partitioned, "BUCKET_BYTES", 10_000)
    n_partitions = []
    for size in (10, 3000, 20_000):
        save(spark, folder, pairs := {key: f"text {key}" for key in range(size)})
        n_partitions.append(
            len({file.parent for file in list_data_files(folder, "pairs")})
        )
        assert as_dict(spark.read.parquet(f"{folder}/pairs")) == pairs
    assert n_partitions[0] == 1 and 1 < n_partitions[1] < n_partitions[2] / 3


def test_crash_at_any_step_causes_no_data_loss_or_duplicates(
    spark, folder, monkeypatch
):
    save_bucketed_pairs(spark, folder, monkeypatch)
    expected = dict(INITIAL_PAIRS)
    for step in count():
        changes = {1: f"step {step}", 2: "gone", 5: f"step {step}"}
        if not crash_after_renames(
            step, lambda: save(spark, folder, changes, step=step)
        ):
            break
        if TableFolder(spark, folder).journal.marks.get("step") == step:
            expected = {
                key: text
                for key, text in (expected | changes).items()
                if text != "gone"
            }
        assert read_committed_pairs(spark, folder) == expected
        open_for_update(spark, folder)
        assert as_dict(spark.read.parquet(f"{folder}/pairs")) == expected
    assert step >= 5 and expected != INITIAL_PAIRS


def test_job_deletes_only_partitions_it_wrote(spark, folder):
    save(spark, folder, {1: "an earlier run"})
    files_before = list_data_files(folder, "pairs")
    store = open_for_update(spark, folder)
    Path(folder, "pairs/_notes.txt").write_text("mine")
    for text in "abc":
        upsert(store, {1: text})
        store.commit()
    assert {file.name for file in list_data_files(folder, "_replaced")} == {
        f.name for f in files_before
    }
    assert (
        read_committed_pairs(spark, folder) == {1: "c"}
        and Path(folder, "pairs/_notes.txt").exists()
    )


def test_conflicting_concurrent_commit_is_rejected(spark, folder):
    first_writer = open_for_update(spark, folder)
    second_writer = open_for_update(spark, folder)
    upsert(second_writer, {1: "too late"})
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert read_committed_pairs(spark, folder) == {}


def test_commit_log_finds_latest_marker(spark, folder):
    for version in range(20):
        commit_log = CommitLog(spark, folder)
        assert (commit_log.number, commit_log.marks.get("count", 0)) == (
            version,
            version,
        )
        commit_log.commit(count=version + 1)


def test_table_stays_readable_after_crash_at_any_overwrite_step(spark, folder):
    def write(text: str):
        return write_table(make_pairs_df(spark, {1: text}), folder, "pairs")

    observed_values = []
    for step in count():
        write("old")
        if not crash_after_renames(step, lambda: write("new")):
            break
        observed_values.append(
            as_dict(read_table(spark, f"{folder}/pairs", PAIRS.schema))[1]
        )
    assert observed_values == ["old", "old", "new"]
