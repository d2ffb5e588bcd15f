"""Session settings and the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nightledger.session import (
    CHECKPOINT_SETTING,
    get_session,
    read_with_settings,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from nightledger.sources.location import Location


def test_read_with_settings_inherits_existing_session_config(spark):
    get_session(
        settings={"spark.executor.memory": "3g", "fs.example.setting": "inherited"}
    )

    def read(session):
        values = map(session.conf.get, ("fs.example.setting", "mine"))
        return session.range(1).select(*map(F.lit, values))

    assert read_with_settings(spark, {"mine": "own"}, read).collect() == [
        ("inherited", "own")
    ]
    assert spark.conf.get("mine", None) is None


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert second.startswith(get_shared_folder(spark))


def test_scratch_scope_removes_only_its_own_folders_even_on_failure(spark):
    def check_paths_exist():
        return [Location(spark, path).exists() for path in scratch_paths]

    scratch_paths = [create_scratch_folder(spark)]
    with scratch_scope():
        scratch_paths.append(create_scratch_folder(spark))
        with pytest.raises(RuntimeError), scratch_scope():
            scratch_paths.append(create_scratch_folder(spark))
            raise RuntimeError("failed on purpose")
        scratch_paths.append(create_scratch_folder(spark))
        assert check_paths_exist() == [True, True, False, True]
    assert check_paths_exist() == [True, False, False, False]


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
