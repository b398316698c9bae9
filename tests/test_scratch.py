from threading import Event
from types import SimpleNamespace

import pytest

from gridlake import LakeConfig
from gridlake.concurrency import map_concurrently, run_concurrently
from gridlake.scratch import (
    CHECKPOINT_SETTING,
    write_and_clean_up,
    materialize,
    scratch_path,
)
from gridlake.sources import filesystem
from tests.rows import values


def test_materialize_writes_under_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert values(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_cleanup_removes_intermediate_files_and_preserves_input(spark, tmp_path):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    def compute():
        doubled = write_and_clean_up(
            lambda: materialize(input_df).selectExpr("id * 2 AS id")
        )
        intermediate_files.extend(doubled.inputFiles())
        return doubled.filter("id > 0")

    assert values(write_and_clean_up(compute)) == [(2,), (4,)]
    assert input_df.count() == 3 and not any(
        filesystem.exists(spark, path) for path in intermediate_files
    )
    with pytest.raises(PermissionError):
        filesystem.remove_temporary_subfolder(spark, str(tmp_path))


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_concurrent_steps_inherit_isolated_copies_of_local_properties(spark):
    def step(name):
        inherited = spark.sparkContext.getLocalProperty("owner")
        spark.sparkContext.setLocalProperty("owner", name)
        return name, inherited

    spark.sparkContext.setLocalProperty("owner", "caller")
    assert map_concurrently(spark, "abcdefghij", step) == [
        (name, "caller") for name in "abcdefghij"
    ]


def test_exception_propagates_only_after_other_steps_finish(spark):
    failed, finished = Event(), Event()

    def fail():
        failed.set()
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run_concurrently(spark, fail, lambda: failed.wait() and finished.set())
    assert finished.is_set()


@pytest.mark.parametrize(
    "arguments", [("a-b", "root", "landing"), ("racing", "", "landing")]
)
def test_invalid_config_is_rejected(arguments):
    with pytest.raises(ValueError, match="a lake"):
        LakeConfig(*arguments)
