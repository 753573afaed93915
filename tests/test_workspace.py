from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from bayledger import workspace


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df = workspace.materialise(spark.range(3), "test")
    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


def test_one_failing_action_does_not_stop_the_others(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_scratch_space_deletes_intermediate_tables_on_exit_and_keeps_results(spark):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with workspace.ScratchSpace(spark) as scratch:
        intermediate = scratch.table(spark.range(3), "step")
        result = scratch.result(intermediate.filter("id > 0"), "result")
        assert exists(intermediate)
    assert not exists(intermediate)
    assert result.count() == 2
